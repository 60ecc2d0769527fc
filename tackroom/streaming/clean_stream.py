"""Continuous cleaning of arriving export files.

Each micro-batch is tagged with the batch cleaning rules. Invalid rows go to the
quarantine with their reason; valid rows are reduced to one candidate per key
(the batch's best row) and written to the table under the batch's number. A
replayed batch after a restart overwrites its own folder, and the checkpoint
records which files were processed, so nothing is lost or counted twice.

The clean table is the best candidate per key over all batches. Because the
winner rule is a minimum, the best of the batch bests equals the winner over all
rows, whatever order rows arrived in; a line first seen valid and later joined
by a copy stays one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tackroom.operators.clean import REJECT_REASON, RULES, clean, pick_winners, tag
from tackroom.sources.entities import raw_schema
from tackroom.sources.lake import read_if_present, table_path

BATCH = "_batch"


def read_export_stream(spark: SparkSession, pattern: str, entity: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw rows from export files matching `pattern` (a folder or a glob)."""
    reader = spark.readStream.schema(raw_schema(entity))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def _writer(entity: str, table_root: str, quarantine_root: str):
    rule = RULES[entity]
    raw_cols = [f"_raw.{c}" for c in rule.raw_columns]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = tag(batch, rule)
        invalid = tagged.filter(F.col(REJECT_REASON).isNotNull()).select(*raw_cols, REJECT_REASON)
        invalid.write.mode("overwrite").parquet(table_path(quarantine_root, f"{BATCH}={batch_id}"))
        best = pick_winners(tagged.filter(F.col(REJECT_REASON).isNull()), rule, keep_raw=True)
        best.write.mode("overwrite").parquet(table_path(table_root, f"{BATCH}={batch_id}"))

    return write_batch


def start_clean_stream(
    spark: SparkSession,
    entity: str,
    pattern: str,
    table_root: str,
    quarantine_root: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start cleaning `entity` exports matching `pattern` into `table_root`.

    With available_now the query processes what has arrived and stops; otherwise
    it keeps running and picks up new files as they land.
    """
    stream = read_export_stream(spark, pattern, entity, files_per_batch)
    writer = stream.writeStream.foreachBatch(_writer(entity, table_root, quarantine_root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


UPTO = "_upto"


def _candidates(spark: SparkSession, table_root: str, base_root: str | None) -> DataFrame | None:
    """The newest compacted base (if any) plus the batch outputs written after it."""
    batches = read_if_present(spark, table_root)
    base = read_if_present(spark, base_root) if base_root else None
    if base is None:
        return None if batches is None else batches.drop(BATCH)
    upto = base.agg(F.max(UPTO)).first()[0]
    newest = base.filter(F.col(UPTO) == upto).drop(UPTO)
    if batches is None:
        return newest
    return newest.unionByName(batches.filter(F.col(BATCH) > upto).drop(BATCH))


def read_clean_table(spark: SparkSession, entity: str, table_root: str, base_root: str | None = None) -> DataFrame:
    """The clean table of a streamed entity: best candidate per key over the newest
    compacted base and all batches after it (or over all batches without a base)."""
    rule = RULES[entity]
    candidates = _candidates(spark, table_root, base_root)
    if candidates is None:
        return clean(spark.createDataFrame([], raw_schema(entity)), entity).rows
    return pick_winners(candidates, rule, keep_raw=True).select(*rule.output_columns())


def compact_clean_table(spark: SparkSession, entity: str, table_root: str, base_root: str) -> int | None:
    """Write the current best candidates as a new base version and return the last batch
    number it covers.

    Later reads start from this base and skip the batch folders it covers (the batch
    number is a partition column, so those folders are pruned, not read). Nothing is
    deleted: earlier bases and batch folders stay readable for readers that hold
    them. It may run while the stream runs: if a newer batch slips into the base it
    is read again later, and taking the best candidate twice changes nothing.
    """
    batches = read_if_present(spark, table_root)
    if batches is None:
        return None
    upto = batches.agg(F.max(BATCH)).first()[0]
    best = pick_winners(_candidates(spark, table_root, base_root), RULES[entity], keep_raw=True)
    best.write.mode("overwrite").parquet(table_path(base_root, f"{UPTO}={upto}"))
    return upto


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """Invalid rows quarantined so far, with reject_reason."""
    return spark.read.parquet(quarantine_root).drop(BATCH)
