"""What to order from which supplier before the stock runs out."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tackroom.config import DEFAULT_SETTINGS, Settings
from tackroom.functions.money import div_half_up
from tackroom.functions.parse import trim_spaces
from tackroom.operators.ranking import rank_with_running_total
from tackroom.operators.reports import calendar_days, order_up_to


def supplier_terms(raw: DataFrame) -> DataFrame:
    """(sku, supplier, lead_time_days): the newest usable terms of each product.

    Terms need a sku, a supplier and a lead time of 1 to 9999 days in plain digits. Of terms
    delivered together, the shortest lead time counts, then the first supplier by name.
    """
    days = F.when(F.col("lead_time_days").rlike(r"\A[0-9]+\z"), F.col("lead_time_days").try_cast("int"))
    usable = raw.select(trim_spaces("sku").alias("sku"), "supplier", days.alias("lead_time_days"), "_extracted_at").where(
        F.col("sku").isNotNull() & F.col("supplier").isNotNull() & F.col("lead_time_days").between(1, 9999)
    )
    delivered = usable.groupBy("sku", "_extracted_at").agg(F.min(F.struct("lead_time_days", "supplier")).alias("terms"))
    newest = delivered.groupBy("sku").agg(F.max(F.struct("_extracted_at", "terms")).alias("last"))
    return newest.select("sku", "last.terms.supplier", "last.terms.lead_time_days")


def purchase_orders(
    velocity: DataFrame, products: DataFrame, calendar: DataFrame, terms: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """One row per product whose stock does not last its supplier's lead time at the pace of
    the last 28 days, with units up to the order level and their cost.

    Products without terms have no supplier and the usual lead time. Products that were never
    counted are left out.
    """
    lead = F.coalesce("lead_time_days", F.lit(settings.lead_time_days)).alias("lead_time_days")
    stock = (
        velocity.where("units_28d > 0").select("sku", "units_28d", "units_lifetime", "on_hand_units")
        .join(products.select("sku", "unit_cost"), "sku")
        .join(terms, "sku", "left")
        .select("sku", "supplier", lead, "units_28d", "units_lifetime", "on_hand_units", "unit_cost")
        .where(F.col("on_hand_units").cast("bigint") * settings.long_window_days < F.col("lead_time_days") * F.col("units_28d"))
    )
    level = order_up_to(F.col("units_lifetime"), F.col("days"), F.col("lead_time_days"))
    return (
        stock.crossJoin(F.broadcast(calendar_days(calendar)))
        .withColumn("order_units", level - F.col("on_hand_units"))
        .where("order_units > 0")
        .select(
            "supplier", "sku", "lead_time_days", "units_28d", "on_hand_units", "order_units",
            F.round(F.col("order_units") * F.col("unit_cost"), 2).try_cast("decimal(18,2)").alias("order_cost"),
        )
    )


def plan_in_budget(orders: DataFrame, velocity: DataFrame, products: DataFrame, budget: Decimal | None = None) -> DataFrame:
    """Which purchase orders to place when the money doesn't reach for all: those that earned most
    per amount spent on goods come first, until one exceeds the budget or earns nothing.

    Without a budget, half of what all orders cost is spent at most. Orders without a cost are left out.
    """
    known = velocity.select("sku", "units_lifetime", "net_margin_lifetime").join(products.select("sku", "unit_cost"), "sku")
    # Whole numbers, so that equal returns are equal doubles and the sku decides.
    spent = F.col("units_lifetime") * (F.col("unit_cost") * 10000).cast("double")
    rated = orders.where("order_cost > 0").join(known, "sku").select(
        "supplier", "sku", "order_units", "order_cost",
        ((F.col("net_margin_lifetime") * 10000).cast("double") / spent).alias("return_on_cost"),
    )
    ranked = rank_with_running_total(rated, [F.desc("return_on_cost"), F.asc("sku")], "order_cost", "plan_rank", "cumulative_cost")
    limit = div_half_up(F.col("grand_total"), F.lit(2), 2) if budget is None else F.lit(budget)
    return ranked.select(
        *rated.columns, "plan_rank", F.col("cumulative_cost").cast("decimal(18,2)").alias("cumulative_cost"),
        ((F.col("cumulative_cost") <= limit) & (F.col("return_on_cost") > 0)).alias("buy"),
    )


def write_purchase_orders(orders: DataFrame, path: str) -> DataFrame:
    """Write one folder per supplier under `path` and return the rows read back.

    Products without a supplier go to the folder 'unassigned'. A supplier with very many
    products gets several files.
    """
    addressed = orders.withColumn("purchase_order", F.coalesce(F.nullif("supplier", F.lit("")), F.lit("unassigned")))
    addressed.hint("rebalance", "purchase_order").write.partitionBy("purchase_order").parquet(path)
    return orders.sparkSession.read.schema(addressed.schema).parquet(path).select(*orders.columns)
