"""How monthly figures move after the month's closing report.

A month closes with the exports of the first day of the next month. What the report said
then follows from the rows delivered by that day, so every order is cleaned again as of the
close of each month that any of its deliveries names; nearly always that is one month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tackroom.config import DEFAULT_SETTINGS, Settings
from tackroom.functions.parse import utc_date_of_iso_instant
from tackroom.operators.clean import ORDERS, Cleaned
from tackroom.operators.dedupe import keep_first

MONEY = "decimal(18,2)"


def _month(time: str) -> Column:
    return F.trunc(F.to_date(time), "month")


def closing_lines(orders: Cleaned, items: Cleaned, products: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """(month, channel, order_id, line_gross) of every line that the month's closing report held.

    Rows without a readable delivery time count in no closing report.
    """
    delivered = utc_date_of_iso_instant("_extracted_at")
    in_time = F.col("delivered") <= F.add_months("month", 1)
    headers = orders.valid.select("order_id", "order_ts", *ORDERS.order[1:], delivered.alias("delivered"))
    months = headers.select("order_id", _month("order_ts").alias("month")).distinct()
    as_of_close = keep_first(
        headers.join(months, "order_id").where(in_time), ["order_id", "month"], ORDERS.order, ["order_ts", "channel"]
    )
    closed = as_of_close.where((_month("order_ts") == F.col("month")) & F.col("channel").isin(list(settings.channels)))
    # Copies of a line agree in these columns, and so in its gross amount.
    line = ["order_id", "sku", "quantity", "unit_price"]
    lines = items.valid.select(*line, delivered.alias("delivered")).groupBy(*line).agg(F.min("delivered").alias("delivered"))
    gross = F.round(F.col("quantity") * F.col("unit_price"), 2).cast(MONEY).alias("line_gross")
    return (
        lines.join(closed.select("order_id", "month", "channel"), "order_id").where(in_time)
        .join(products.select("sku"), "sku")
        .select("month", "channel", "order_id", gross)
    )


def month_close_restatement(closing: DataFrame, fct: DataFrame) -> DataFrame:
    """Per month and channel, orders and revenue at the close and now, and the difference."""

    def figures(lines: DataFrame, name: str) -> DataFrame:
        return lines.groupBy(F.date_format("month", "yyyy-MM").alias("year_month"), "channel").agg(
            F.count_distinct("order_id").alias(f"{name}_orders"), F.sum("line_gross").cast(MONEY).alias(f"{name}_revenue")
        )

    final = fct.select(_month("order_date").alias("month"), "channel", "order_id", "line_gross")
    both = figures(closing, "closing").join(figures(final, "final"), ["year_month", "channel"], "full")
    filled = both.na.fill(0).select(
        "year_month", "channel", "closing_orders", "final_orders",
        *[F.coalesce(c, F.lit(0)).cast(MONEY).alias(c) for c in ("closing_revenue", "final_revenue")],
    )
    return filled.withColumn("restatement", (F.col("final_revenue") - F.col("closing_revenue")).cast(MONEY))
