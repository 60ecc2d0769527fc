"""Staging projections: the clean entities as the star schema reads them.

Each is a plain projection over a clean table; Catalyst inlines it into whatever
reads it, so it costs nothing at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tackroom.functions.money import div_half_up


def stg_products(clean_products: DataFrame) -> DataFrame:
    """Products with gross_margin = 1 - unit_cost / msrp to 4 places (NULL without a cost
    or with a zero msrp)."""
    margin = div_half_up(F.col("msrp") - F.col("unit_cost"), F.col("msrp"), 4, 10)
    return clean_products.select(
        "sku", "category", "product_line", "title", "color", "size", "msrp", "unit_cost", margin.alias("gross_margin")
    )


def stg_orders(clean_orders: DataFrame) -> DataFrame:
    """Orders with their calendar date, without lineage."""
    return clean_orders.select(
        "order_id", "order_ts", F.to_date("order_ts").alias("order_date"), "channel", "customer_state", "ship_country"
    )


def stg_order_items(clean_items: DataFrame) -> DataFrame:
    """Order lines with a missing discount read as 0 (it is already inside unit_price)."""
    return clean_items.select(
        "order_id", "sku", "quantity", "unit_price",
        F.coalesce("discount_pct", F.lit(0).cast(DecimalType(6, 4))).alias("discount_pct"),
        "line_gross",
    )


def stg_inventory(clean_inventory: DataFrame) -> DataFrame:
    """Stock counts without lineage."""
    return clean_inventory.select("snapshot_date", "sku", "on_hand_units", "reorder_point")
