"""Dropping lines that an earlier document already holds.

Hashes of the lines seen so far are kept as sorted runs on levels, like the files of
a log-structured store. Each new batch of documents is reduced to one row per line
hash, merge-joined with the runs, and adds the hashes that none of them has as a run
of its own. When a level is full, its runs are merged into one run of the next level,
so a batch meets few runs however many batches came before it. Runs are bucketed by
hash: joining them moves only the new batch.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tackroom.llm.text import ascii_lower
from tackroom.sources.lake import Scratch, discard, scratch_path

WHITE_SPACE = " \t\n\x0b\f\r"
HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What makes two lines the same: the stripped line with A-Z lower-cased."""
    return ascii_lower(F.trim(line, F.lit(WHITE_SPACE)))


def text_lines(text: Column) -> Column:
    """The text split at line feeds; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Levelled sorted runs of line hashes.

    `fan_out` runs on a level are compacted into one run on the next. Runs live under
    the checkpoint directory until `close`.
    """

    def __init__(self, spark: SparkSession, fan_out: int = 3, buckets: int | None = None):
        self.spark = spark
        self.fan_out = fan_out
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: dict[int, list[tuple[str, str]]] = defaultdict(list)

    def _write(self, hashes: DataFrame, level: int) -> None:
        table, path = f"line_run_{uuid.uuid4().hex}", scratch_path(self.spark, "line-run")
        (
            hashes.select(*HASH).repartition(self.buckets, *HASH)
            .write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
            .option("path", path).saveAsTable(table)
        )
        self.levels[level].append((table, path))

    def _drop(self, runs: list[tuple[str, str]]) -> None:
        for table, path in runs:
            self.spark.sql(f"DROP TABLE {table}")
            discard(self.spark, path)

    def mark(self, hashes: DataFrame) -> DataFrame:
        """`hashes` with the column `seen`: whether an earlier batch had the hash."""
        seen = F.lit(False)
        for k, (table, _) in enumerate(run for level in self.levels.values() for run in level):
            run = self.spark.table(table).withColumn(f"in_{k}", F.lit(True))
            hashes = hashes.join(run.hint("merge"), HASH, "left")
            seen = seen | F.coalesce(F.col(f"in_{k}"), F.lit(False))
        marked = hashes.withColumn("seen", seen)
        return marked.drop(*[c for c in marked.columns if c.startswith("in_")])

    def add(self, fresh: DataFrame) -> None:
        """Add hashes that no run has yet, then compact the levels that are full."""
        self._write(fresh, 0)
        level = 0
        while len(self.levels[level]) >= self.fan_out:
            full = self.levels.pop(level)
            merged = self.spark.table(full[0][0])
            for table, _ in full[1:]:
                merged = merged.unionByName(self.spark.table(table))
            self._write(merged, level + 1)
            self._drop(full)
            level += 1

    def close(self) -> None:
        for runs in self.levels.values():
            self._drop(runs)
        self.levels.clear()


def repeated_lines(docs: DataFrame, runs: LineRuns, min_chars: int = 10, batches: int = 4, keep_runs: bool = True) -> DataFrame:
    """(doc_id, text_hash, line positions from 0 that an earlier document already holds).

    Documents are taken in batches of ascending doc_id, so the smallest doc_id holding
    a line keeps it, with every repeat of the line inside that document. Only lines
    whose key has at least `min_chars` code points count. Documents without a doc_id
    take no part. Documents without repeated lines have no row. Rows that share a doc_id count as
    one document for this, but each has its own positions: `text_hash` tells their texts apart.

    `runs` can be used again for a later delivery, whose documents then count as later than
    all of these. Without `keep_runs` the last batch is not added to them.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where(F.col("doc_id").isNotNull())
    shares = [k / batches for k in range(1, batches)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 10_000).alias("cuts")).first()["cuts"] or []
    batch = F.lit(0)
    for cut in cuts:
        batch = batch + F.when(F.col("doc_id") > cut, 1).otherwise(0)

    keys = (
        docs.select("doc_id", "text_hash", batch.alias("batch"), F.posexplode(text_lines(F.col("text"))).alias("line_no", "line"))
        .select("doc_id", "text_hash", "batch", "line_no", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
    )
    # Two hashes make 128 bits, enough to tell apart the lines of any corpus.
    lines = scratch.store(
        keys.select("doc_id", "text_hash", "batch", "line_no", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2")),
        "line-hashes",
    )

    found = []
    for k in range(batches):
        own = lines.where(F.col("batch") == k)
        holders = own.groupBy(*HASH).agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        marked = scratch.store(runs.mark(holders), f"batch-{k}")
        if keep_runs or k < batches - 1:
            runs.add(marked.where(~F.col("seen")))
        again = marked.where(F.col("seen") | (F.col("first_doc") < F.col("last_doc")))
        found.append(
            own.join(again, HASH).where(F.col("seen") | (F.col("doc_id") > F.col("first_doc"))).select("doc_id", "text_hash", "line_no")
        )
    repeats = found[0]
    for more in found[1:]:
        repeats = repeats.unionByName(more)
    repeats = scratch.store(repeats.groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("repeats")), "repeated-lines")
    scratch.drop("line-hashes", *[f"batch-{k}" for k in range(batches)])
    return repeats


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, counts: bool = True) -> DataFrame:
    """`docs` with repeated lines removed from `text`, and with `counts` the columns n_lines
    (before) and n_dropped.

    A null or empty text is one empty line and becomes an empty text. All other columns
    are kept, whatever their names; with `counts`, existing columns n_lines and n_dropped are
    replaced. The repeats are as many as the corpus makes them, so they are merge-joined at
    every size.
    """
    runs = LineRuns(docs.sparkSession)
    try:
        repeats = repeated_lines(docs, runs, min_chars, batches, keep_runs=False)
    finally:
        runs.close()
    own = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("own_hash"))
    same = (F.col("doc.doc_id") == F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash"))
    rows = own.join(repeats.hint("merge"), same, "left")
    rows = rows.select("doc", "repeats", text_lines(F.col("doc.text")).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("repeats"))
    text = F.when(F.col("repeats").isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda k: F.get("lines", k)), "\n")
    )
    new = {"text": text}
    if counts:
        new |= {"n_lines": F.size("lines").cast("long"), "n_dropped": F.greatest(F.size("repeats"), F.lit(0)).cast("long")}
    old = {c: F.col("doc")[c] for c in docs.columns}
    return rows.select(*[c.alias(name) for name, c in (old | new).items()])
