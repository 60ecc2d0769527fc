"""Prices that can't be right, and how sales react to the prices that are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tackroom.functions.money import round_half_up

FACTOR = 10  # discounts and wholesale prices stay well within a tenth and ten times the list price


def misread(unit_price: Column, msrp: Column) -> Column:
    """Whether a price is over ten times the list price or under a tenth of it, as '28,03' taken for 2803."""
    return (unit_price > msrp * FACTOR) | (unit_price * FACTOR < msrp)


def mispriced_lines(fct: DataFrame, products: DataFrame) -> DataFrame:
    """The order lines whose price was probably misread, with what they'd bring at list price."""
    lines = fct.join(products.select("sku", "msrp"), "sku").where(misread(F.col("unit_price"), F.col("msrp")))
    return lines.select(
        "order_id", "sku", "quantity", "unit_price", "order_date", "channel", "msrp", "line_gross",
        round_half_up(F.col("quantity") * F.col("msrp"), 2).alias("expected_gross"),
    )


def price_response(fct: DataFrame, products: DataFrame) -> DataFrame:
    """Per sku, by how many per cent its units change when its price rises by one per cent.

    The slope of a least-squares line through the logarithms of weekly units and average price,
    with a level of its own for each channel. Lines with a misread price are left out. Slope and
    standard error are NULL if no channel ever changed its price; the error also if too few weeks
    are left to judge by. Lines are summed per week first, so a window holds a sku's weeks only.
    """
    weeks = (
        fct.join(products.select("sku", "msrp"), "sku").where(~misread(F.col("unit_price"), F.col("msrp")))
        .groupBy("sku", "channel", F.trunc("order_date", "week").alias("week"))
        .agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("unit_price")).alias("paid"))
    )
    # Whole numbers divide to the same double whenever two average prices are equal.
    price = (F.col("paid") * 10000).cast("double") / F.col("units")
    level, product = Window.partitionBy("sku", "channel"), Window.partitionBy("sku")
    centred = (
        weeks.withColumns({"price": price, "q": F.ln("units")}).withColumn("p", F.ln("price"))
        .withColumn("varies", F.min("price").over(level) < F.max("price").over(level))
        .withColumns({"q": F.col("q") - F.avg("q").over(level), "p": F.when(F.col("varies"), F.col("p") - F.avg("p").over(level)).otherwise(0.0)})
    )
    slope = F.try_divide(F.sum(F.col("p") * F.col("q")).over(product), F.sum(F.col("p") * F.col("p")).over(product))
    left_over = F.col("q") - F.col("slope") * F.col("p")
    fitted = centred.withColumn("slope", slope).groupBy("sku").agg(
        F.count(F.lit(1)).alias("observations"),
        F.first("slope").alias("slope"),
        (F.count(F.lit(1)) - F.count_distinct("channel") - 1).alias("freedom"),
        F.sum(left_over * left_over).alias("unexplained"),
        F.sum(F.col("p") * F.col("p")).alias("spread"),
    )
    error = F.when(F.col("freedom") > 0, F.sqrt(F.try_divide(F.col("unexplained"), F.col("freedom") * F.col("spread"))))
    rounded = lambda c: F.round(c, 4).try_cast("decimal(18,4)")
    return fitted.select("sku", "observations", rounded(F.col("slope")).alias("response"), rounded(error).alias("standard_error"))
