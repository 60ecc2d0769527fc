"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tackroom.sources.lake import materialize


def bought_together(fct: DataFrame) -> DataFrame:
    """One row per pair of products that share an order, with the orders that hold both and
    each, and the lift: how much more often they meet than by chance.

    The different products of each order are stored once, as three aggregates read them.
    Pairs are counted before they are shuffled, so a best-seller's pairs collapse early.
    """
    baskets = materialize(fct.select("order_id", "sku").distinct(), "baskets")
    a = baskets.select("order_id", F.col("sku").alias("sku_a"))
    b = baskets.select("order_id", F.col("sku").alias("sku_b"))
    pairs = a.join(b, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_together"))
    holding = baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count_distinct("order_id").alias("baskets"))
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        pairs.join(holding.select(F.col("sku").alias("sku_a"), F.col("n").alias("orders_a")), "sku_a")
        .join(holding.select(F.col("sku").alias("sku_b"), F.col("n").alias("orders_b")), "sku_b")
        .crossJoin(F.broadcast(total))
        .select(
            "sku_a", "sku_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * F.col("baskets") / by_chance).alias("lift"),
        )
    )
