"""Approximate aggregates with stated error bounds, for very large line facts.

Sketches keep a fixed-size state per group (HyperLogLog++ registers, quantile
summaries), merge across tasks, and never hold a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error is
# five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_orders_by_month(fct: DataFrame) -> DataFrame:
    """Approximate distinct orders and exact revenue per (year_month, channel)."""
    return fct.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"), "channel").agg(
        F.approx_count_distinct("order_id", DISTINCT_RSD).cast("double").alias("orders_estimate"),
        F.sum("line_gross").cast(MONEY).alias("gross_revenue"),
    )


def approx_line_gross_quantiles(fct: DataFrame) -> DataFrame:
    """Per category: exact line count and approximate 50th, 90th and 99th percentiles of
    line_gross (each an actual value whose rank is within 1/10000 of the group)."""
    q = F.percentile_approx("line_gross", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return fct.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "category",
        "lines",
        F.col("_q")[0].cast(MONEY).alias("p50"),
        F.col("_q")[1].cast(MONEY).alias("p90"),
        F.col("_q")[2].cast(MONEY).alias("p99"),
    )


def frequent_skus(fct: DataFrame, share: float = 0.01) -> DataFrame:
    """Skus holding at least `share` of all units sold, with their unit counts.

    The per-sku totals are a partial aggregate whose state is one number per sku in
    each task, which is as small as a heavy-hitter sketch and exact, so the counts
    are reported exactly; the total is a one-row aggregate broadcast to them.
    """
    per_sku = fct.groupBy("sku").agg(F.sum("quantity").cast("bigint").alias("units_estimate"))
    total = per_sku.agg(F.sum("units_estimate").alias("_total"))
    return (
        per_sku.crossJoin(F.broadcast(total))
        .filter(F.col("units_estimate") >= F.col("_total") * F.lit(share))
        .select("sku", "units_estimate")
    )
