"""The two marts: SKU velocity with stockout risk, and channel performance.

Aggregations run before joins: line facts are reduced to one row per sku (or per
sku and day) with partial aggregation, so the hot best-seller collapses in each
map task, and only those small results meet the product dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tackroom.config import DEFAULT_SETTINGS, Settings
from tackroom.functions.money import div_half_up, round_half_up
from tackroom.sources.lake import materialize

MONEY = "decimal(18,2)"


def sku_daily_sales(fct: DataFrame) -> DataFrame:
    """Units and net margin per (sku, order_date); the margin sum is NULL if all are NULL."""
    return fct.groupBy("sku", "order_date").agg(
        F.sum("quantity").alias("units"), F.sum("line_net_margin").alias("margin")
    )


def trailing_sales(fct: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per selling sku: units in the 7 and 28 days up to the last order date, lifetime units
    and margin.

    The anchor is the greatest order_date over all lines. Windows are strict:
    order_date > anchor - 7 days (or 28). The per-day sales (at most one row per
    sku and calendar day) are written once, so the anchor, a one-row aggregate
    broadcast back to them, does not recompute the line fact.
    """
    daily = materialize(sku_daily_sales(fct), "sku_daily_sales")
    anchor = daily.agg(F.max("order_date").alias("anchor_date"))
    short_from = F.date_sub("anchor_date", settings.short_window_days)
    long_from = F.date_sub("anchor_date", settings.long_window_days)

    def units_after(start: Column) -> Column:
        return F.sum(F.when(F.col("order_date") > start, F.col("units")).otherwise(F.lit(0)))

    return (
        daily.crossJoin(F.broadcast(anchor))
        .groupBy("sku", "anchor_date")
        .agg(
            units_after(short_from).cast("bigint").alias("units_7d"),
            units_after(long_from).cast("bigint").alias("units_28d"),
            F.sum("units").cast("bigint").alias("units_lifetime"),
            round_half_up(F.sum("margin"), 2).alias("net_margin_lifetime"),
        )
        .select("sku", "anchor_date", "units_7d", "units_28d", "units_lifetime", "net_margin_lifetime")
    )


def latest_inventory(fct_inventory: DataFrame) -> DataFrame:
    """Each sku's row with the greatest snapshot_date, counts and flag as stored.

    A max over a (date, counts) struct is a partial aggregate, so no sku's history
    is ever gathered in one place.
    """
    latest = F.max(
        F.struct("snapshot_date", "on_hand_units", "reorder_point", "below_reorder_point")
    ).alias("l")
    return fct_inventory.groupBy("sku").agg(latest).select(
        "sku", "l.snapshot_date", "l.on_hand_units", "l.reorder_point", "l.below_reorder_point"
    )


def stockout_risk(units_28d: Column, on_hand: Column, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """First match: no sales in 28 days, cover under the lead time, under twice it, else healthy.

    Cover is compared exactly in integers: on_hand * 28 < lead * units_28d. A sku
    with sales but no stock record is 'healthy'.
    """
    window = settings.long_window_days
    lead = settings.lead_time_days
    stock = on_hand.cast("bigint") * window
    return (
        F.when(units_28d == 0, "no_recent_sales")
        .when(stock < F.lit(lead) * units_28d, "reorder_now")
        .when(stock < F.lit(2 * lead) * units_28d, "watch")
        .otherwise("healthy")
    )


def mart_sku_velocity(
    products: DataFrame,
    trailing: DataFrame,
    latest: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """One row per product: recent and lifetime units, margin, velocity, latest stock,
    days of cover and stockout risk. Missing sales become 0; missing stock stays NULL."""
    window = settings.long_window_days
    joined = (
        products.select("sku", "category", "title", "msrp")
        .join(trailing.drop("anchor_date"), "sku", "left")
        .join(latest.select("sku", "on_hand_units", "reorder_point"), "sku", "left")
    )
    u28 = F.coalesce(F.col("units_28d"), F.lit(0).cast("bigint"))
    cover = F.when(u28 > 0, div_half_up(F.col("on_hand_units").cast("bigint") * window, u28, 1, 12))
    return joined.select(
        "sku",
        "category",
        "title",
        "msrp",
        F.coalesce("units_7d", F.lit(0).cast("bigint")).alias("units_7d"),
        u28.alias("units_28d"),
        F.coalesce("units_lifetime", F.lit(0).cast("bigint")).alias("units_lifetime"),
        F.coalesce("net_margin_lifetime", F.lit(0).cast(MONEY)).alias("net_margin_lifetime"),
        div_half_up(u28, F.lit(window), 3, 10).alias("avg_daily_velocity_28d"),
        "on_hand_units",
        "reorder_point",
        cover.alias("days_of_cover"),
        stockout_risk(u28, F.col("on_hand_units"), settings).alias("stockout_risk"),
    )


def margin_pct(net_margin: Column, gross: Column) -> Column:
    """100 * margin / revenue, half-up to 1 place; NULL when revenue is 0."""
    return div_half_up(net_margin * 100, gross, 1, 6)


def economics(group: list[str]) -> list[Column]:
    """Revenue, fees, cost of goods and margin sums for a grouped line fact."""
    return [
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_gross").alias("gross_revenue"),
        F.sum("channel_fee").alias("marketplace_fees"),
        F.sum("line_cost").alias("cogs"),
        F.sum("line_net_margin").alias("net_margin"),
    ]


def mart_channel_performance(fct: DataFrame) -> DataFrame:
    """Per channel with sales: distinct orders, units, revenue, fees, cost of goods, margin
    and margin percentage, ordered by net margin descending."""
    agg = fct.groupBy("channel").agg(*economics(["channel"]))
    return agg.select(
        "channel",
        "orders",
        "units",
        round_half_up(F.col("gross_revenue"), 2).alias("gross_revenue"),
        round_half_up(F.col("marketplace_fees"), 2).alias("marketplace_fees"),
        round_half_up(F.col("cogs"), 2).alias("cogs"),
        round_half_up(F.col("net_margin"), 2).alias("net_margin"),
        margin_pct(F.col("net_margin"), F.col("gross_revenue")).alias("net_margin_pct"),
    ).orderBy(F.desc("net_margin"), "channel")
