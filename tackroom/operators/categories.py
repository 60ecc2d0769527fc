"""Accepted categories for all products, and what departments, categories and products earn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tackroom.functions.parse import trim_spaces
from tackroom.operators.marts import margin_pct

UNASSIGNED = "unassigned"
LEVELS = ("total", "department", "category", "product")


def conform_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per sku its category, the accepted `new_category`, its department and the `rule` that chose it.

    An accepted category is 'kept'. Else one that differs only in case or outer spaces is taken
    ('spelling'), else the one of the product's line ('line'); 'none' leaves new_category NULL.
    The category list is a short reference table; a rule that finds several takes the first.
    """
    plain = lambda column: F.lower(trim_spaces(column))
    entry = F.min(F.struct("category", "department"))
    as_is = categories.groupBy(F.col("category").alias("as_is")).agg(entry.alias("kept"))
    spelt = categories.groupBy(plain("category").alias("spelt")).agg(entry.alias("spelling"))
    lined = categories.groupBy(plain("product_line").alias("lined")).agg(entry.alias("line"))
    found = (
        products.select("sku", "category", "product_line")
        .join(as_is, F.col("category") == F.col("as_is"), "left")
        .join(spelt, plain("category") == F.col("spelt"), "left")
        .join(lined, plain("product_line") == F.col("lined"), "left")
    )
    rules = ("kept", "spelling", "line")
    chosen = F.coalesce(*rules)
    rule = F.coalesce(*[F.when(F.col(r).isNotNull(), F.lit(r)) for r in rules], F.lit("none"))
    return found.select("sku", "category", chosen["category"].alias("new_category"), chosen["department"].alias("department"), rule.alias("rule"))


def margin_hierarchy(fct: DataFrame, conformed: DataFrame) -> DataFrame:
    """Orders, units, revenue and margin of all lines, per department, category and product.

    An order with several products counts once on every level, so orders don't add up. Lines are
    first reduced to one row per order and product. Sorted by department, category and product
    within their order, each row shows on which levels it is its order's first in the group; so
    products alone are summed from all rows, and the other levels from the products.
    """
    places = conformed.select(
        "sku", F.coalesce("new_category", F.lit(UNASSIGNED)).alias("category"), F.coalesce("department", F.lit(UNASSIGNED)).alias("department")
    )
    sums = lambda units, gross, margin: [F.sum(units).alias("units"), F.sum(gross).alias("gross"), F.sum(margin).alias("margin")]
    lines = fct.groupBy("order_id", "sku").agg(*sums("quantity", "line_gross", "line_net_margin")).join(places, "sku")
    columns = ["department", "category", "sku"]
    order = Window.partitionBy("order_id").orderBy(*columns)
    before = {c: F.lag(c).over(order) for c in ("department", "category")}
    marked = lines.select(*columns, "units", "gross", "margin", *[c.alias(f"{name}_before") for name, c in before.items()])
    new_order = F.col("department_before").isNull()
    new_department = new_order | (F.col("department_before") != F.col("department"))
    new_category = new_department | (F.col("category_before") != F.col("category"))
    firsts = dict(zip(LEVELS, (new_order, new_department, new_category, F.lit(True))))
    products = marked.groupBy(*columns).agg(*[F.count_if(first).alias(f"{level}_orders") for level, first in firsts.items()], *sums("units", "gross", "margin"))
    # The grouping id has a bit for each column left out, from the finest one.
    depth = len(columns) - F.bit_count(F.grouping_id())
    orders = F.coalesce(*[F.when(depth == k, F.sum(f"{level}_orders")) for k, level in enumerate(LEVELS)])
    level = F.element_at(F.array(*map(F.lit, LEVELS)), (depth + 1).cast("int"))
    groups = products.groupingSets([columns[:k] for k in range(len(LEVELS))], *columns).agg(
        level.alias("level"), orders.alias("orders"), *sums("units", "gross", "margin")
    )
    return groups.select(
        "level", *columns, "orders", F.col("units").cast("bigint").alias("units"),
        F.col("gross").cast("decimal(18,2)").alias("gross_revenue"), F.col("margin").cast("decimal(18,2)").alias("net_margin"),
        margin_pct(F.col("margin"), F.col("gross")).alias("net_margin_pct"),
    )
