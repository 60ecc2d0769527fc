"""Spelling variants of words: which rare word is a slip of which frequent one.

Near words differ by one inserted, deleted or replaced character. They are found with an index
of grams of variable length. At every character of a word begins one gram: the shortest one that
is rare enough among all words, so frequent beginnings are extended and no list of words gets
long unless its grams have their full length. A gram depends on its own characters alone, so one
edit can only change grams that cover one character. If `a` is the largest number of grams over
any character of a word, all but `a` of its grams also stand in each near word, and one of the
`a` + 1 rarest does. So only the lists of those grams are merged, and every pair met is checked.

Spark estimates a table of grams by the words it comes from, many times too small, and would
broadcast it. All joins are therefore merge joins, and no table passes through the driver.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tackroom.llm.text import ascii_lower
from tackroom.sources.lake import Scratch

SHORTEST_GRAM, LONGEST_GRAM = 3, 5
RARE_GRAM = 50  # a gram in more words than this is extended
MIN_LENGTH = 6
MIN_COUNT = 5
TIMES_MORE = 5


def text_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, word): every unbroken run of at least `min_length` Latin letters in the texts, A-Z
    lower-cased. A null text has none."""
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(f"[a-zÀ-ÿ]{{{min_length},}}+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def rarest_grams(words: DataFrame) -> DataFrame:
    """(word, n, letters, start, gram) for `words` (word, n): the grams that its near words can't all lack.

    Words are read in a circle with a space between end and beginning, so grams that begin at
    the end of a word can be extended too. `letters` has a bit for each letter of the word.
    """
    around = F.concat("word", F.lit(" "), F.substring(F.repeat("word", LONGEST_GRAM), 1, LONGEST_GRAM))
    starts = F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("start")
    sizes = F.explode(F.sequence(F.lit(SHORTEST_GRAM), F.lit(LONGEST_GRAM))).alias("size")
    grams = (
        words.select("word", "n", around.alias("around"), starts).select("*", sizes)
        .select("word", "n", "start", "size", F.substring("around", F.col("start"), F.col("size")).alias("gram"))
    )
    dictionary = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("uses"))
    chosen = (
        grams.join(dictionary.hint("merge"), "gram").where((F.col("uses") <= RARE_GRAM) | (F.col("size") == LONGEST_GRAM))
        .repartition("word")  # for both groups below
        .groupBy("word", "n", "start").agg(F.min(F.struct("size", "uses", "gram")).alias("g"))
        .groupBy("word", "n").agg(F.sort_array(F.collect_list(F.struct("start", "g.size", "g.uses", "g.gram"))).alias("grams"))
    )

    def deciding(own: Column) -> Column:
        """As many of the rarest grams as one edit can change, and one more."""
        covering = lambda place: reduce(add, [
            (own[F.pmod(place - k, F.size(own))]["size"] > k).cast("int") for k in range(LONGEST_GRAM)
        ])
        affected = F.array_max(F.transform(F.sequence(F.lit(0), F.size(own) - 1), covering))
        rarest = F.sort_array(F.transform(own, lambda g: F.struct(g["uses"].alias("uses"), g["gram"].alias("gram"), g["start"].alias("start"))))
        return F.slice(rarest, F.lit(1), affected + 1)

    bit = lambda letter: F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)
    letters = F.aggregate(F.split("word", ""), F.lit(0).cast("long"), lambda all_bits, letter: all_bits.bitwiseOR(bit(letter)))
    # As the argument of a lambda, the grams are evaluated once and not again for every place.
    kept = F.transform(F.array("grams"), deciding)[0]
    return chosen.select("word", "n", letters.alias("letters"), F.explode(kept).alias("g")).select("word", "n", "letters", "g.start", "g.gram")


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, near, near_n), both ways round, for `words` (word, n) that differ by one edit."""
    grams = scratch.store(rarest_grams(words), "rarest-grams")
    # An edit before a gram moves it by one character at most.
    moved = grams.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("letters").alias("near_letters"), "gram",
        F.explode(F.array(F.col("start") - 1, F.col("start"), F.col("start") + 1)).alias("start"),
    )
    # One edit takes away one letter at most and brings another one.
    alike = F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2
    pairs = (
        grams.join(moved.hint("merge"), ["gram", "start"])
        .where((F.col("word") < F.col("near")) & alike & (F.levenshtein("word", "near", 1) == 1))
        .select("word", "n", "near", "near_n").distinct()
    )
    other_way = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.array(F.struct("word", "near", "near_n"), other_way)).alias("pair")).select("pair.*")


def follow(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, root) for `forms` (word, form): the word at the end of the chain of forms.

    Every round doubles the steps taken. A form is several times as frequent as its word, so
    chains are short and never closed.
    """
    steps, number = scratch.store(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        taken = steps.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        number += 1
        taken = scratch.store(taken, f"roots-{number}")
        scratch.drop(f"roots-{number - 1}")
        if taken.where("moved").isEmpty():
            return taken.select("word", "root")
        steps = taken.select("word", "root")


def spelling_variants(occurrences: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of `occurrences` with at least 6
    characters and 5 occurrences.

    `occurrences` has a row per occurrence with a column `word`; null words and other columns
    don't matter. n counts a word's occurrences and n_near its near words. `form` is the most
    frequent near word (ties: the first in code-point order) if it is at least 5 times as
    frequent as the word, and form_n its occurrences; else both are null. `root` follows the
    forms to the last one and is the word itself if it has none.
    """
    scratch = Scratch(occurrences.sparkSession)
    counted = occurrences.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)
    words = scratch.store(counted, "words")
    near = near_words(words, scratch).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    known = words.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= TIMES_MORE * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("n"))).alias("best"),
    )
    known = scratch.store(known, "near-words")
    scratch.drop("words", "rarest-grams")
    roots = follow(known.where("best is not null").select("word", "best.form"), scratch)
    return known.join(roots.hint("merge"), "word", "left").select(
        "word", F.col("best.form").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("best.n").alias("form_n")
    )
