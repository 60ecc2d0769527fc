"""Finding benchmark text in training documents through a positional inverted index.

Each benchmark item is covered by windows of consecutive words. A window can only
occur where its rarest word occurs, so the index stores postings (word, document,
position) for those anchor words alone, each with the words around it. Joining the
postings with the anchors of the items lines a document up with an item; the
neighbouring words, compared outward from the anchor, then give every occurrence of
a whole window.

How rare a word is comes from its count in all documents. Before any join, words that
the benchmark does not use are sifted out with a bit array of fixed size, so the join
sees a small share of the corpus whatever the size of either side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tackroom.llm.text import ascii_lower, row_key
from tackroom.sources.lake import Scratch

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SIFT_BITS = 1 << 20


def words(text: Column) -> Column:
    """Runs of digits, letters and characters outside ASCII, with A-Z lower-cased."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def count_words(text: Column) -> Column:
    """The size of `words(text)`, found without lower-casing."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS_ANY_CASE), "")).cast("long")


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SIFT_BITS)).cast("int")


def word_sift(terms: DataFrame) -> DataFrame:
    """One row with the bit array `sift`, in which the bit of every `word` of `terms` is set."""
    slots = terms.select(_slot(F.col("word")).alias("slot")).select(
        F.shiftright("slot", 6).alias("cell"), F.expr("shiftleft(1L, slot & 63)").alias("bit")
    )
    cells = slots.groupBy("cell").agg(F.bit_or("bit").alias("bits"))
    filled = cells.agg(F.map_from_entries(F.collect_list(F.struct("cell", "bits"))).alias("cells"))
    every = F.sequence(F.lit(0), F.lit(SIFT_BITS // 64 - 1))
    return filled.select(F.transform(every, lambda c: F.coalesce(F.try_element_at("cells", c), F.lit(0).cast("long"))).alias("sift"))


def sifted_words(docs: DataFrame, sift: DataFrame) -> DataFrame:
    """(doc_id, words, position, word) of the document words that pass the sift: all that
    it was made of, and few others."""
    word_rows = (
        docs.select("doc_id", words(F.col("text")).alias("words"))
        .crossJoin(F.broadcast(sift))
        .select("doc_id", "words", "sift", F.posexplode("words").alias("position", "word"))
    )
    slot = _slot(F.col("word"))
    return word_rows.where(F.getbit(F.get("sift", F.shiftright(slot, 6)), slot.bitwiseAND(F.lit(63))) == 1).drop("sift")


def around(array: Column, position: Column, reach: int) -> Column:
    """2 * reach + 1 elements with the one at `position` in the middle, null past the ends."""
    return F.array(*[F.get(array, position + k) for k in range(-reach, reach + 1)])


def item_anchors(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """(item_id, item_size, word, position, item_words) where each window of an item has
    its rarest word. Windows with a word that no document has are left out."""
    places = (
        items.select("item_id", "words", F.posexplode("words").alias("position", "word"))
        .join(counts, "word", "left")
        .withColumn("count", F.coalesce("count", F.lit(0).cast("long")))
    )
    rarity = F.struct("count", "word", "position")
    following = Window.partitionBy("item_id", "words").orderBy("position").rowsBetween(0, window - 1)
    starts = places.withColumn("rarest", F.min(rarity).over(following)).where(
        F.col("position") <= F.greatest(F.size("words") - window, F.lit(0))
    )
    return (
        starts.where(F.col("rarest.count") > 0)
        .select(
            "item_id",
            F.size("words").alias("item_size"),
            F.col("rarest.word").alias("word"),
            F.col("rarest.position").alias("item_position"),
            around(F.col("words"), F.col("rarest.position"), window - 1).alias("item_words"),
        )
        .distinct()
    )


def _run_length(doc: str, item: str, reach: int, step: int) -> Column:
    """How many words next to the anchor agree, going left (step -1) or right (1)."""
    agree = [F.coalesce(F.get(doc, F.lit(reach + step * k)) == F.get(item, F.lit(reach + step * k)), F.lit(False)) for k in range(1, reach + 1)]
    return reduce(lambda rest, same: F.when(same, rest + 1).otherwise(0), reversed(agree), F.lit(0))


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, item_id, first_word, last_word): stretches of a document in which every
    word lies inside an occurrence of a window of the item.

    A window is `window` consecutive words of an item; an item of fewer words is one
    window. Items and documents without words match nothing. Stretches of one item can
    overlap. The bounds count words from 0 and include both ends.
    """
    scratch = Scratch(docs.sparkSession)
    items = scratch.store(
        items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct(), "benchmark-words"
    )
    terms = items.select(F.explode("words").alias("word")).distinct()
    seen = sifted_words(docs, word_sift(terms)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    counts = scratch.store(seen.join(terms, "word", "left_semi"), "word-counts")
    anchors = scratch.store(item_anchors(items, counts, window), "anchors")

    reach = window - 1
    postings = sifted_words(docs, word_sift(anchors)).select(
        "doc_id", "word", "position", around(F.col("words"), F.col("position"), reach).alias("doc_words")
    )
    left, right = _run_length("doc_words", "item_words", reach, -1), _run_length("doc_words", "item_words", reach, 1)
    found = (
        postings.join(anchors, "word")
        .select("doc_id", "item_id", "item_size", "position", left.alias("left"), right.alias("right"))
        .where(F.col("left") + F.col("right") + 1 >= F.least(F.lit(window), "item_size"))
        .select("doc_id", "item_id", (F.col("position") - F.col("left")).alias("first_word"), (F.col("position") + F.col("right")).alias("last_word"))
    )
    matches = scratch.store(found, "phrase-matches")
    scratch.drop("benchmark-words", "word-counts", "anchors")
    return matches


def proximity_matches(docs: DataFrame, phrases: DataFrame, slack: int = 5) -> DataFrame:
    """(doc_id, item_id, position) where all words of a phrase stand close together, in any
    order: within the phrase's length plus `slack` words on either side of its rarest word.

    `position` is that of the rarest word, counted from 0. Meant for phrases of up to
    about 20 words; those without words match nothing.
    """
    scratch = Scratch(docs.sparkSession)
    items = phrases.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    terms = items.select(F.explode("words").alias("word")).distinct()
    counts = sifted_words(docs, word_sift(terms)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    ranked = items.select("item_id", "words", F.explode("words").alias("word")).join(counts, "word", "left")
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0).cast("long")).alias("count"), "word"))
    anchors = scratch.store(
        ranked.groupBy("item_id", "words").agg(rarest.alias("rarest")).where("rarest.count > 0")
        .select("item_id", F.col("words").alias("item_words"), "rarest.word"),
        "phrase-anchors",
    )
    postings = sifted_words(docs, word_sift(anchors)).join(anchors, "word")
    reach = F.size("item_words") - 1 + slack
    begin = F.greatest(F.col("position") - reach, F.lit(0))
    near = F.slice("words", begin + 1, F.col("position") + reach - begin + 1)
    return postings.where(F.size(F.array_except("item_words", near)) == 0).select("doc_id", "item_id", "position")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside a matched window), items
    (the item_ids matched, sorted as strings) and contaminated.

    A null text has no words. Each row is judged by its own text, also when rows share a doc_id.
    """
    matches = phrase_matches(docs.select(row_key().alias("doc_id"), "text"), items, window).withColumnRenamed("doc_id", "key")
    stretches = matches.groupBy("key", "first_word", "last_word").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    places = F.flatten(F.collect_list(F.sequence("first_word", "last_word")))
    hits = stretches.groupBy("key").agg(
        F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    counted = docs.select("doc_id", row_key().alias("key"), count_words(F.col("text")).alias("n_words"))
    return counted.join(hits, "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no window of any item, with all their columns."""
    matched = phrase_matches(docs.select(row_key().alias("doc_id"), "text"), items, window).select(F.col("doc_id").alias("_matched")).distinct()
    return docs.join(matched.hint("merge"), row_key() == F.col("_matched"), "left_anti").select(*docs.columns)
