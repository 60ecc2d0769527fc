"""Reports over the star schema: headline figures, rankings, calendars and policies.

All of them aggregate the line or stock fact first and join only the small
per-sku or per-day results. Where a report needs a calendar of days x channels,
the channels are generated next to each day rather than cross-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tackroom.config import DEFAULT_SETTINGS, RISK_CLASSES, Settings
from tackroom.functions.money import div_half_up, round_half_up
from tackroom.operators.marts import margin_pct, stockout_risk
from tackroom.operators.model import channel_type
from tackroom.operators.ranking import rank_with_running_total

MONEY = "decimal(18,2)"


def _zero(c: str, kind: str = "bigint") -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(kind)).alias(c)


def kpi_summary(products: DataFrame, fct: DataFrame, velocity: DataFrame) -> DataFrame:
    """Exactly one row: skus, distinct orders, revenue and margin to whole units, skus to
    reorder now. Three one-row aggregates are joined; each side has exactly one row."""
    skus = products.agg(F.count(F.lit(1)).alias("skus"))
    sales = fct.agg(
        F.count_distinct("order_id").alias("orders"),
        round_half_up(F.sum("line_gross"), 0).alias("gross_rev"),
        round_half_up(F.sum("line_net_margin"), 0).alias("net_margin"),
    )
    reorder = velocity.agg(F.count_if(F.col("stockout_risk") == "reorder_now").alias("reorder_now"))
    return skus.crossJoin(sales).crossJoin(reorder).select("skus", "orders", "gross_rev", "net_margin", "reorder_now")


def revenue_by_category(fct: DataFrame) -> DataFrame:
    """Gross revenue per category as stored, to whole units, largest first."""
    return (
        fct.groupBy("category")
        .agg(round_half_up(F.sum("line_gross"), 0).alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("category"))
    )


def risk_watchlist(velocity: DataFrame, risks: Sequence[str] = ("reorder_now", "watch")) -> DataFrame:
    """Velocity rows in the chosen risk classes (an empty list means all), fastest first."""
    chosen = list(risks) or list(RISK_CLASSES)
    return (
        velocity.filter(F.col("stockout_risk").isin(chosen))
        .select(
            "sku", "category", "title", "units_7d", "units_28d", "avg_daily_velocity_28d",
            "on_hand_units", "days_of_cover", "stockout_risk",
        )
        .orderBy(F.desc("units_28d"), F.asc("sku"))
    )


def units_per_sku(fct: DataFrame, products: DataFrame, name: str = "units_sold") -> DataFrame:
    """Every product with its total units sold (0 when it never sold)."""
    sold = fct.groupBy("sku").agg(F.sum("quantity").cast("bigint").alias(name))
    return products.select("sku").join(sold, "sku", "left").select("sku", _zero(name))


def calendar_days(calendar: DataFrame) -> DataFrame:
    """One row: how many days the calendar has, at least 1."""
    return calendar.agg(F.greatest(F.count(F.lit(1)), F.lit(1)).cast("bigint").alias("days"))


def reorder_point(units: Column, days: Column, lead: Column) -> Column:
    """Units sold in a lead time at the average pace of `units` in `days`, at least 5."""
    return F.greatest(F.lit(5).cast("bigint"), F.call_function("div", units * lead, days)).cast("bigint")


def order_up_to(units: Column, days: Column, lead: Column) -> Column:
    """The stock level to order up to: three reorder points, at least 20."""
    return F.greatest(reorder_point(units, days, lead) * 3, F.lit(20).cast("bigint"))


def reorder_policy(
    products: DataFrame, fct: DataFrame, calendar: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per product: average daily units over the calendar, a reorder point covering the lead
    time and an order-up-to level."""
    pace = F.col("units_sold"), F.col("days"), F.lit(settings.lead_time_days)
    return units_per_sku(fct, products).crossJoin(F.broadcast(calendar_days(calendar))).select(
        "sku",
        "units_sold",
        (F.col("units_sold") / F.col("days")).cast("double").alias("avg_daily_units"),
        reorder_point(*pace).alias("reorder_point"),
        order_up_to(*pace).alias("order_up_to"),
    )


def reorder_quantities(velocity: DataFrame, calendar: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """For skus at risk ('reorder_now' or 'watch'): order up to the policy level, which follows
    from the lifetime units that the velocity mart already has."""
    at_risk = velocity.filter(F.col("stockout_risk").isin("reorder_now", "watch"))
    level = order_up_to(F.col("units_lifetime"), F.col("days"), F.lit(settings.lead_time_days))
    return at_risk.crossJoin(F.broadcast(calendar_days(calendar))).withColumn("order_up_to", level).select(
        "sku",
        "stockout_risk",
        "units_28d",
        "on_hand_units",
        "order_up_to",
        F.greatest(F.lit(0).cast("bigint"), F.col("order_up_to") - F.col("on_hand_units")).alias("suggested_units"),
    )


def top_skus_by_units_28d(trailing: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The k best sellers of the last 28 days (ties by sku), ranked 1..k, with category.

    orderBy + limit is a distributed top-k: each task keeps its best k rows and only
    those meet in the final step, so the ranking window sees at most k rows.
    """
    top = trailing.filter(F.col("units_28d") > 0).orderBy(F.desc("units_28d"), F.asc("sku")).limit(k)
    ranked = top.withColumn(
        "sales_rank", F.row_number().over(Window.orderBy(F.desc("units_28d"), F.asc("sku"))).cast("int")
    )
    cats = products.select("sku", "category")
    return (
        ranked.join(cats, "sku", "left")
        .select("sales_rank", "sku", "category", "units_28d")
        .orderBy("sales_rank")
    )


def daily_channel_sales(fct: DataFrame, calendar: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per calendar day and channel with orders, lines, units, revenue and margin;
    days or channels without lines show zeros."""
    spine = calendar.select(
        "date_day", F.explode(F.array(*[F.lit(c) for c in settings.channels])).alias("channel")
    )
    per_day = fct.groupBy(F.col("order_date").alias("date_day"), "channel").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_gross").cast(MONEY).alias("gross_revenue"),
        F.sum("line_net_margin").cast(MONEY).alias("net_margin"),
    )
    return spine.join(per_day, ["date_day", "channel"], "left").select(
        "date_day", "channel", _zero("orders"), _zero("lines"), _zero("units"),
        _zero("gross_revenue", MONEY), _zero("net_margin", MONEY),
    )


def monthly_category_margin(fct: DataFrame) -> DataFrame:
    """Units, revenue, margin and margin percentage per (year_month, category)."""
    agg = fct.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"), "category").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_gross").alias("g"),
        F.sum("line_net_margin").alias("m"),
    )
    return agg.select(
        "year_month", "category", "units",
        F.col("g").cast(MONEY).alias("gross_revenue"),
        F.col("m").cast(MONEY).alias("net_margin"),
        margin_pct(F.col("m"), F.col("g")).alias("net_margin_pct"),
    )


def state_revenue_by_channel(fct: DataFrame) -> DataFrame:
    """Distinct orders, units and revenue per (customer_state, channel)."""
    return fct.groupBy("customer_state", "channel").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_gross").cast(MONEY).alias("gross_revenue"),
    )


def negative_margin_skus(fct: DataFrame) -> DataFrame:
    """Skus whose summed net margin is below zero, worst first."""
    agg = fct.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_gross").cast(MONEY).alias("gross_revenue"),
        F.sum("line_net_margin").cast(MONEY).alias("net_margin"),
    )
    return agg.filter(F.col("net_margin") < 0).orderBy(F.asc("net_margin"), F.asc("sku"))


def inventory_turnover(products: DataFrame, fct: DataFrame, fct_inventory: DataFrame) -> DataFrame:
    """Lifetime units sold over average stock on hand, per product."""
    units = units_per_sku(fct, products, "units_lifetime")
    stock = fct_inventory.groupBy("sku").agg(F.avg(F.col("on_hand_units").cast("double")).alias("avg_on_hand"))
    return units.join(stock, "sku", "left").select(
        "sku",
        "units_lifetime",
        "avg_on_hand",
        F.when(F.col("avg_on_hand") > 0, F.col("units_lifetime") / F.col("avg_on_hand")).alias("turnover"),
    )


def channel_type_margin(fct: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Retail against wholesale: orders, revenue, fees, cost of goods and margin per type."""
    agg = fct.groupBy(channel_type(F.col("channel"), settings).alias("channel_type")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("line_gross").alias("g"),
        F.sum("channel_fee").alias("f"),
        F.sum("line_cost").alias("c"),
        F.sum("line_net_margin").alias("m"),
    )
    return agg.select(
        "channel_type", "orders",
        F.col("g").cast(MONEY).alias("gross_revenue"),
        F.col("f").cast(MONEY).alias("marketplace_fees"),
        F.col("c").cast(MONEY).alias("cogs"),
        F.col("m").cast(MONEY).alias("net_margin"),
        margin_pct(F.col("m"), F.col("g")).alias("net_margin_pct"),
    )


def sku_abc_classes(products: DataFrame, fct: DataFrame) -> DataFrame:
    """Class A, B or C by cumulative share of gross revenue (A below 80% before the sku,
    B below 95%, else C); ranks by revenue descending, ties by sku."""
    revenue = fct.groupBy("sku").agg(F.sum("line_gross").alias("revenue"))
    per_sku = products.select("sku").join(revenue, "sku", "left").select(
        "sku", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue")
    )
    ranked = rank_with_running_total(
        per_sku, [F.desc("revenue"), F.asc("sku")], "revenue", "revenue_rank", "_cum", "_total"
    )
    share = F.when(F.col("_total") > 0, F.col("_cum").cast("double") / F.col("_total").cast("double"))
    # prior share < 0.80 (or 0.95), compared exactly in decimals: prior * 100 < 80 * total.
    prior = F.col("_cum") - F.col("revenue")
    cls = (
        F.when((F.col("_total") <= 0) | (F.col("revenue") <= 0), "C")
        .when(prior * 100 < F.col("_total") * 80, "A")
        .when(prior * 100 < F.col("_total") * 95, "B")
        .otherwise("C")
    )
    return ranked.select("sku", "revenue", "revenue_rank", share.alias("cumulative_share"), cls.alias("abc_class"))


def stockout_risk_history(fct: DataFrame, fct_inventory: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per stock count (sku, day): units sold in the 28 days up to and including that day,
    days of cover and the risk class the velocity mart would have shown on that day.

    Daily sales and stock counts of a sku are stacked into one series and a range
    window over the last 28 calendar days sums the sales; the window is per sku and
    holds at most two rows per calendar day, so no product's history grows with
    the number of order lines.
    """
    window = settings.long_window_days
    sales = fct.groupBy("sku", F.col("order_date").alias("day")).agg(F.sum("quantity").alias("units"))
    counts = fct_inventory.select(
        "sku", F.col("snapshot_date").alias("day"), "on_hand_units", "reorder_point", F.lit(True).alias("_count")
    )
    series = sales.select(
        "sku", "day", F.lit(None).cast("int").alias("on_hand_units"), F.lit(None).cast("int").alias("reorder_point"),
        F.lit(False).alias("_count"), "units",
    ).unionByName(counts.withColumn("units", F.lit(0).cast("bigint")))
    day_number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("sku").orderBy(day_number).rangeBetween(-(window - 1), 0)
    with_units = series.withColumn("units_28d", F.sum("units").over(trailing).cast("bigint")).filter("_count")
    cover = F.when(
        F.col("units_28d") > 0, div_half_up(F.col("on_hand_units").cast("bigint") * window, F.col("units_28d"), 1, 12)
    )
    return with_units.select(
        "sku",
        F.col("day").alias("snapshot_date"),
        "units_28d",
        "on_hand_units",
        "reorder_point",
        cover.alias("days_of_cover"),
        stockout_risk(F.col("units_28d"), F.col("on_hand_units"), settings).alias("stockout_risk"),
    )
