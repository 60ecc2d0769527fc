"""Products that are listed twice, found by the words of their titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sets are alike if they share at least 4 in 5 of all their words.
SHARED, OF = 4, 5


def title_words(title: Column) -> Column:
    """The different runs of letters and digits, lower-cased; case, order and punctuation don't matter."""
    return F.array_distinct(F.transform(F.regexp_extract_all(title, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower))


def similar_sets(sets: DataFrame) -> DataFrame:
    """(words_a, words_b, similarity) for the different sets in the column `words` (sorted arrays)
    that share at least 0.8 of their words, each pair once and no set with itself.

    Words are ordered from rare to frequent. Two similar sets of at most n words share one of the
    first n - ceil(0.8 n) + 1 of each, so only those words are joined, and frequent words hardly ever.
    """
    spread = sets.select("words", F.explode("words").alias("word"))
    uses = spread.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    ordered = spread.join(uses, "word").groupBy("words").agg(F.sort_array(F.collect_list(F.struct("uses", "word"))).alias("ordered"))
    size = F.size("words")
    first = F.slice("ordered", F.lit(1), size - F.ceil(size * SHARED / OF).cast("int") + 1)
    keys = ordered.select("words", F.explode(first["word"]).alias("word"))
    a, b = keys.withColumnRenamed("words", "words_a"), keys.withColumnRenamed("words", "words_b")
    both, either = F.size(F.array_intersect("words_a", "words_b")), F.size(F.array_union("words_a", "words_b"))
    small, large = F.least(F.size("words_a"), F.size("words_b")), F.greatest(F.size("words_a"), F.size("words_b"))
    met = a.join(b, "word").where((F.col("words_a") < F.col("words_b")) & (small * OF >= large * SHARED))
    return met.where(both * OF >= either * SHARED).select("words_a", "words_b", (both / either).alias("similarity")).distinct()


def twin_products(products: DataFrame) -> DataFrame:
    """One row per pair of skus whose titles are similar: sku_a, sku_b, title_a, title_b and
    similarity. Products without words in their title have no twins.

    Titles with the same words are compared once, however many products have them.
    """
    titled = products.select("sku", "title", F.array_sort(title_words(F.col("title"))).alias("words")).where(F.size("words") > 0)
    sets = titled.select("words").distinct()
    alike = similar_sets(sets)
    same = sets.select(F.col("words").alias("words_a"), F.col("words").alias("words_b"), F.lit(1.0).alias("similarity"))
    one = titled.select(F.col("sku").alias("sku_1"), F.col("title").alias("title_1"), F.col("words").alias("words_a"))
    two = titled.select(F.col("sku").alias("sku_2"), F.col("title").alias("title_2"), F.col("words").alias("words_b"))
    pairs = alike.unionByName(same).join(one, "words_a").join(two, "words_b")
    # Equal sets meet both ways round, different ones only once.
    kept = pairs.where((F.col("words_a") != F.col("words_b")) | (F.col("sku_1") < F.col("sku_2")))
    first = F.col("sku_1") < F.col("sku_2")
    pick = lambda a, b, name: F.when(first, F.col(a)).otherwise(F.col(b)).alias(name)
    return kept.select(
        pick("sku_1", "sku_2", "sku_a"), pick("sku_2", "sku_1", "sku_b"), pick("title_1", "title_2", "title_a"), pick("title_2", "title_1", "title_b"),
        "similarity",
    )
