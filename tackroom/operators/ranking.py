"""Global ranking with running totals, without moving all rows to one task.

A window ordered over a whole table runs in a single task. Instead the rows are
range-partitioned on the ranking order, each partition computes its local
positions and running sums, and a table with one row per partition (a size bound
set by the partition count, not the data) supplies the offsets of the partitions
before it. The ranged rows are written once with their partition number, so both
uses see the same numbers even if an executor is lost and tasks rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tackroom.sources.lake import materialize


def rank_with_running_total(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    rank_col: str = "rank",
    running_col: str = "running_total",
    total_col: str = "grand_total",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based rank in `order` (a total order), the running sum of `value` up to and
    including each row, and the grand total of `value`."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    ranged = materialize(ranged, "ranked")

    local_w = Window.partitionBy("_part").orderBy(*order)
    local = ranged.withColumn("_pos", F.row_number().over(local_w)).withColumn(
        "_run", F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_part = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before"),
        F.sum("_s").over(everything).alias(total_col),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_pos") + F.col("_n_before")).cast("bigint"))
        .withColumn(running_col, F.col("_run") + F.col("_s_before"))
        .drop("_part", "_pos", "_run", "_n_before", "_s_before")
    )
