"""Repairing quarantined rows whose only fault is how a price or date is written."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tackroom.operators.clean import REJECT_REASON, ROW_ID, clean
from tackroom.sources.exports import with_row_id
from tackroom.sources.lake import Scratch, read_layer, table_path, write_layer


@dataclass(frozen=True)
class Repair:
    """Which quarantined rows may be mended, and how their column is rewritten."""

    reason: str
    column: str
    rewrite: Callable[[Column], Column]


REPAIRS = {
    "products": Repair("bad_msrp", "msrp", lambda c: F.replace(c, F.lit("$"), F.lit(""))),
    "inventory_snapshots": Repair(
        "bad_date", "snapshot_date", lambda c: F.regexp_replace(c, r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})\z", "$1-$2-$3")
    ),
}


def reprocess_quarantine(spark: SparkSession, clean_root: str, quarantine_root: str, new_root: str) -> DataFrame:
    """Write new versions of the clean tables and quarantines under `new_root`/clean and
    `new_root`/quarantine, with the repaired rows moved from one to the other.

    Repaired rows are judged again by the cleaning rules. Those now valid are added, one per
    key, if the clean table lacks their key; rows that are already clean never change. All
    other rows stay in quarantine as they were landed, so another run over the new versions
    adds nothing. Returns per entity: quarantined_rows (those considered), repaired_rows
    (now valid) and added_rows.
    """
    report = []
    for entity, repair in REPAIRS.items():
        scratch = Scratch(spark)
        kept = read_layer(spark, clean_root, entity)
        held = with_row_id(read_layer(spark, quarantine_root, entity))
        taken = held.where(F.col(REJECT_REASON) == repair.reason).drop(REJECT_REASON)
        judged = clean(taken.withColumn(repair.column, repair.rewrite(F.col(repair.column))), entity)
        keys = list(judged.rule.keys)
        added = scratch.store(judged.winners.join(kept.select(*keys), keys, "left_anti"), "added")

        write_layer(kept.unionByName(added.drop(ROW_ID)), table_path(new_root, "clean"), entity)
        write_layer(held.join(added.select(ROW_ID), ROW_ID, "left_anti").drop(ROW_ID), table_path(new_root, "quarantine"), entity)
        counts = judged.tagged.agg(F.count(F.lit(1)).alias("taken"), F.count_if(F.col(REJECT_REASON).isNull()).alias("valid")).first()
        report.append((entity, counts["taken"], counts["valid"], added.count()))
        scratch.drop("added")
    return spark.createDataFrame(report, "entity string, quarantined_rows bigint, repaired_rows bigint, added_rows bigint")
