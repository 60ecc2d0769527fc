"""Controlled dirtying of clean orders and lines, to exercise cleaning and checks.

Rows are chosen by a stable hash of (seed, defect name, row key), so the same
input and seed always dirty the same rows, on any partitioning and after any
task retry. A line can get several defects; copies have all of them but the '$'
before the price, which only one copy gets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tackroom.functions.keys import decimal_text, stable_bucket
from tackroom.operators.clean import clean_order_items as clean_items_again
from tackroom.operators.clean import clean_orders as clean_orders_again
from tackroom.sources.entities import ENTITY_COLUMNS, LINEAGE

BUCKETS = 10000


@dataclass(frozen=True)
class DefectRates:
    """Share of rows receiving each defect."""

    null_state: float = 0.015
    padded_sku: float = 0.02
    bad_quantity: float = 0.006
    duplicate_line: float = 0.005
    dollar_price: float = 0.004


def _picked(seed: int, defect: str, key: list[Column], rate: float) -> Column:
    return stable_bucket(F.lit(str(seed)), F.lit(defect), *key, buckets=BUCKETS) < F.lit(int(round(rate * BUCKETS)))


def orders_as_text(clean_orders: DataFrame) -> DataFrame:
    """Clean orders rendered back to export text."""
    return clean_orders.select(
        "order_id",
        F.date_format("order_ts", "yyyy-MM-dd HH:mm:ss").alias("order_ts"),
        "channel",
        "customer_state",
        "ship_country",
        *LINEAGE,
    )


def items_as_text(clean_items: DataFrame) -> DataFrame:
    """Clean lines rendered back to export text (prices without trailing zeros)."""
    return clean_items.select(
        "order_id",
        "sku",
        F.col("quantity").cast("string").alias("quantity"),
        decimal_text(F.col("unit_price")).alias("unit_price"),
        decimal_text(F.col("discount_pct")).alias("discount_pct"),
        *LINEAGE,
    )


def inject_order_defects(clean_orders: DataFrame, seed: int = 42, rates: DefectRates = DefectRates()) -> DataFrame:
    """Orders as export text with a share of customer states set to NULL."""
    text = orders_as_text(clean_orders)
    hit = _picked(seed, "null_state", [F.col("order_id")], rates.null_state)
    return text.withColumn("customer_state", F.when(hit, F.lit(None).cast("string")).otherwise(F.col("customer_state")))


LINE_KEY = ("order_id", "sku", "quantity", "unit_price")
LINE_DEFECTS = ("padded_sku", "bad_quantity", "duplicate_line", "dollar_price")


def line_defects(seed: int = 42, rates: DefectRates = DefectRates()) -> dict[str, Column]:
    """Per defect, whether a line gets it; an expression over the clean line as text."""
    key = [F.col(c) for c in LINE_KEY]
    return {d: _picked(seed, d, key, getattr(rates, d)) for d in LINE_DEFECTS}


def inject_item_defects(clean_items: DataFrame, seed: int = 42, rates: DefectRates = DefectRates()) -> DataFrame:
    """Order lines as export text with padded skus, bad quantities, duplicated lines and
    '$' prices at the given rates. Of a duplicated line, one copy can get the '$'."""
    text = items_as_text(clean_items)
    hit = line_defects(seed, rates)
    bad = (stable_bucket(F.lit(str(seed)), F.lit("bad_quantity_value"), *LINE_KEY, buckets=3) - 2).cast("string")
    dirty = text.select(
        "order_id",
        F.when(hit["padded_sku"], F.concat(F.lit(" "), "sku", F.lit(" "))).otherwise(F.col("sku")).alias("sku"),
        F.when(hit["bad_quantity"], bad).otherwise(F.col("quantity")).alias("quantity"),
        "unit_price",
        "discount_pct",
        *LINEAGE,
        hit["dollar_price"].alias("_dollar"),
        F.explode(F.when(hit["duplicate_line"], F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("_first"),
    )
    price = F.when(F.col("_dollar") & F.col("_first"), F.concat(F.lit("$"), "unit_price")).otherwise(F.col("unit_price"))
    return dirty.withColumn("unit_price", price).select(*ENTITY_COLUMNS["order_items"], *LINEAGE)


def _come_back(dirtied: DataFrame, again: DataFrame) -> DataFrame:
    """(defect, dirtied_rows, restored_rows): how many dirtied clean rows, each with the list of
    its `defects`, are in `again` with every column equal."""
    found = again.select(*[F.col(c).alias(f"_{k}") for k, c in enumerate(again.columns)], F.lit(True).alias("_back"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{k}")) for k, c in enumerate(again.columns)])
    rows = dirtied.join(found, same, "left").select(F.explode("defects").alias("defect"), "_back")
    return rows.groupBy("defect").agg(F.count(F.lit(1)).alias("dirtied_rows"), F.count("_back").alias("restored_rows"))


def recovery_drill(clean_orders: DataFrame, clean_items: DataFrame, seed: int = 42, rates: DefectRates = DefectRates()) -> DataFrame:
    """Dirty clean orders and lines, clean them again and report, per defect, the rows that
    could get it, that got it, that came back unchanged and that were lost.

    Both tables are read several times, so they should be stored.
    """
    has_state = F.col("customer_state").isNotNull()
    orders = clean_orders.where(has_state & _picked(seed, "null_state", [F.col("order_id")], rates.null_state))
    orders_back = _come_back(
        orders.withColumn("defects", F.array(F.lit("null_state"))), clean_orders_again(inject_order_defects(clean_orders, seed, rates))
    )
    # The picks read the lines as text, so they are made beside the typed columns.
    typed = F.struct(*clean_items.columns).alias("_line")
    as_text = clean_items.select(
        typed, "order_id", "sku", F.col("quantity").cast("string").alias("quantity"), decimal_text(F.col("unit_price")).alias("unit_price")
    )
    defects = F.array_compact(F.array(*[F.when(hit, F.lit(d)) for d, hit in line_defects(seed, rates).items()]))
    lines = as_text.select("_line", defects.alias("defects")).where(F.size("defects") > 0).select("_line.*", "defects")
    lines_back = _come_back(lines, clean_items_again(inject_item_defects(clean_items, seed, rates)))
    eligible = clean_orders.agg(F.count_if(has_state).alias("eligible_rows")).select(F.lit("null_state").alias("of"), "eligible_rows").unionByName(
        clean_items.agg(F.count(F.lit(1)).alias("eligible_rows")).select(F.explode(F.array(*map(F.lit, LINE_DEFECTS))).alias("of"), "eligible_rows")
    )
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint"))
    return eligible.join(orders_back.unionByName(lines_back), F.col("of") == F.col("defect"), "left").select(
        F.col("of").alias("defect"), "eligible_rows", count("dirtied_rows").alias("dirtied_rows"), count("restored_rows").alias("restored_rows"),
        (count("dirtied_rows") - count("restored_rows")).alias("lost_rows"),
    )
