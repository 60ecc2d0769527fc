"""Marts kept current over streamed clean tables.

Order headers and lines stream into their own clean tables; a line may land
before or long after its order. Marts are recomputed from the clean tables, so a
late line updates the day and channel it belongs to, and repeated deliveries are
already collapsed by the streamed cleaning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tackroom.config import DEFAULT_SETTINGS, Settings
from tackroom.operators import marts, model
from tackroom.sources.lake import table_path
from tackroom.streaming.clean_stream import read_clean_table, start_clean_stream

MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class StreamLayout:
    """Where a streamed entity keeps its table, quarantine and checkpoint."""

    root: str

    def table(self, entity: str) -> str:
        return table_path(table_path(self.root, "tables"), entity)

    def quarantine(self, entity: str) -> str:
        return table_path(table_path(self.root, "quarantine"), entity)

    def checkpoint(self, entity: str) -> str:
        return table_path(table_path(self.root, "checkpoints"), entity)


def run_available(spark: SparkSession, layout: StreamLayout, patterns: dict[str, str]) -> None:
    """Process every export file that has arrived for each entity, then stop."""
    queries = [
        start_clean_stream(
            spark, entity, pattern, layout.table(entity), layout.quarantine(entity), layout.checkpoint(entity)
        )
        for entity, pattern in patterns.items()
    ]
    for q in queries:
        q.awaitTermination()


def streamed_fact(
    spark: SparkSession, layout: StreamLayout, products: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    items = read_clean_table(spark, "order_items", layout.table("order_items"))
    orders = read_clean_table(spark, "orders", layout.table("orders"))
    return model.fct_orders(items, orders, products, settings)


def channel_performance(
    spark: SparkSession, layout: StreamLayout, products: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Channel economics over everything streamed so far."""
    return marts.mart_channel_performance(streamed_fact(spark, layout, products, settings))


def daily_revenue(
    spark: SparkSession, layout: StreamLayout, products: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Lines, units and revenue per (order_date, channel) over everything streamed so far."""
    fct = streamed_fact(spark, layout, products, settings)
    return fct.groupBy("order_date", "channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_gross").cast(MONEY).alias("gross_revenue"),
    )


def latest_inventory(spark: SparkSession, layout: StreamLayout, products: DataFrame) -> DataFrame:
    """Latest stock per product over everything streamed so far."""
    inventory = read_clean_table(spark, "inventory_snapshots", layout.table("inventory_snapshots"))
    return marts.latest_inventory(model.fct_inventory_snapshot(inventory, products))
