"""Star schema: product, channel and date dimensions, order-line and stock facts.

Join strategy. The line fact joins clean lines to clean orders on order_id (both
large, evenly spread keys: a shuffled join) and to the product dimension on sku.
Spark broadcasts the products if their size in bytes allows it; otherwise its adaptive
execution splits the partition of a best-seller over several tasks. The five-row channel table is not joined at all: fee rate and
the known-channel filter are a CASE expression on the line, so that step costs
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tackroom.config import DEFAULT_SETTINGS, Settings
from tackroom.functions.keys import order_line_key
from tackroom.functions.money import round_half_up
from tackroom.operators import staging

FEE_RATE_TYPE = DecimalType(6, 4)


def dim_product(clean_products: DataFrame) -> DataFrame:
    """Product master: the clean product columns plus gross_margin.

    gross_margin = 1 - unit_cost / msrp, half-up to 4 places; NULL without a cost
    (or a zero msrp); negative when the cost exceeds the price.
    """
    return staging.stg_products(clean_products)


def dim_channel(spark: SparkSession, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per marketplace: channel, fee_rate and channel_type (retail or wholesale)."""
    schema = StructType(
        [
            StructField("channel", StringType(), False),
            StructField("fee_rate", FEE_RATE_TYPE, False),
            StructField("channel_type", StringType(), False),
        ]
    )
    rows = [(name, rate, settings.channel_type(name)) for name, rate in settings.fee_rates]
    return spark.createDataFrame(rows, schema)


def fee_rate(channel: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Fee rate of a known channel, NULL for any other value."""
    expr = None
    for name, rate in settings.fee_rates:
        lit = F.lit(rate).cast(FEE_RATE_TYPE)
        expr = F.when(channel == name, lit) if expr is None else expr.when(channel == name, lit)
    return expr


def channel_type(channel: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """'wholesale' or 'retail' for a known channel, NULL otherwise."""
    known = channel.isin(list(settings.channels))
    wholesale = channel.isin(sorted(settings.wholesale_channels))
    return F.when(known, F.when(wholesale, "wholesale").otherwise("retail"))


def dim_date(clean_orders: DataFrame) -> DataFrame:
    """Every day from the first to the last order date, inclusive; empty without orders.

    The bounds are a one-row global aggregate; the day spine is generated from that
    single row, so its size is the calendar span, never the data size.
    """
    bounds = clean_orders.agg(
        F.min(F.to_date("order_ts")).alias("lo"), F.max(F.to_date("order_ts")).alias("hi")
    ).filter(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_day"))
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day"),
        (F.dayofweek("date_day") - 1).alias("day_of_week"),
        F.date_format("date_day", "yyyy-MM").alias("year_month"),
    )


def fct_orders(
    clean_items: DataFrame,
    clean_orders: DataFrame,
    products: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """One enriched row per clean order line whose order, product and channel are known.

    channel_fee = line_gross * fee_rate and line_cost = unit_cost * quantity, each
    half-up to cents; line_net_margin is computed from the unrounded parts, then
    rounded. A NULL unit_cost gives NULL cost and margin.
    """
    items = staging.stg_order_items(clean_items)
    orders = staging.stg_orders(clean_orders).select(
        "order_id", "order_ts", "order_date", "channel", "customer_state"
    ).filter(F.col("channel").isin(list(settings.channels)))
    prod = products.select("sku", "category", "unit_cost")
    lines = items.join(orders, "order_id").join(prod, "sku")
    rate = fee_rate(F.col("channel"), settings)
    fee = F.col("line_gross") * rate
    cost = F.col("unit_cost") * F.col("quantity")
    return lines.select(
        order_line_key(F.col("order_id"), F.col("sku"), F.col("quantity"), F.col("unit_price")).alias(
            "order_line_key"
        ),
        "order_id",
        "order_date",
        "order_ts",
        "channel",
        "customer_state",
        "sku",
        "category",
        "quantity",
        "unit_price",
        "discount_pct",
        "line_gross",
        round_half_up(fee, 2).alias("channel_fee"),
        round_half_up(cost, 2).alias("line_cost"),
        round_half_up(F.col("line_gross") - fee - cost, 2).alias("line_net_margin"),
    )


def fct_inventory_snapshot(clean_inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Daily stock of known products with category and below_reorder_point.

    below_reorder_point is on_hand_units <= reorder_point, false when either is NULL.
    """
    prod = products.select("sku", "category")
    return staging.stg_inventory(clean_inventory).join(prod, "sku").select(
        "snapshot_date",
        "sku",
        "category",
        "on_hand_units",
        "reorder_point",
        F.coalesce(F.col("on_hand_units") <= F.col("reorder_point"), F.lit(False)).alias("below_reorder_point"),
    )
