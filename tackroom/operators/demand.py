"""A product's sales as a series in time: days far from the usual, and how well forecasts did.

Lines are summed per product and day first. A series is then an array as long as the calendar
at most, with zeros where nothing was sold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_DAYS = 28
METHODS = ("last", "mean", "smoothed")  # of equally good forecasts the first named is best


def median(values: Column) -> Column:
    """The middle value of an array of numbers, or the mean of the two in the middle."""
    ordered, size = F.array_sort(values), F.size(values)
    at = lambda k: F.element_at(ordered, F.floor(k).cast("int"))
    return (at((size + 1) / 2) + at(size / 2 + 1)) / F.lit(2.0)


def unusual_sales_days(fct: DataFrame, calendar: DataFrame, times: int = 10) -> DataFrame:
    """Days on which a sku sold far more or less than usual on that weekday, days without sales included.

    Usual is the median over all days of the same weekday; far is over `times` the median distance
    from it, or over `times` units if that is more.
    """
    sold = fct.groupBy("sku", F.col("order_date").alias("day")).agg(F.sum("quantity").alias("units"))
    by_weekday = sold.groupBy("sku", F.dayofweek("day").alias("weekday")).agg(
        F.map_from_entries(F.collect_list(F.struct("day", "units"))).alias("sold")
    )
    # Seven rows that together hold each day of the calendar once.
    weekdays = calendar.groupBy(F.dayofweek("date_day").alias("weekday")).agg(F.collect_list("date_day").alias("days"))
    none = F.lit(0).cast("bigint")
    series = by_weekday.join(F.broadcast(weekdays), "weekday").select(
        "sku", F.transform("days", lambda d: F.struct(d.alias("day"), F.coalesce(F.try_element_at("sold", d), none).alias("units"))).alias("series")
    )
    usual = series.withColumn("usual_units", median(F.col("series.units")))
    spread = usual.withColumn("spread", median(F.transform("series.units", lambda u: F.abs(u - F.col("usual_units")))))
    far = lambda s: F.abs(s["units"] - F.col("usual_units")) > F.greatest("spread", F.lit(1.0)) * times
    return spread.select("sku", F.explode(F.filter("series", far)).alias("d"), "usual_units", "spread").select(
        "sku", F.col("d.day").alias("date_day"), "d.units", "usual_units", "spread"
    )


def _walk_forward(units: Column) -> Column:
    """Summed absolute errors of each method when every period but the first is forecast from those before it."""
    first = F.element_at(units, 1)
    zero = F.lit(0.0)
    start = F.struct(
        first.alias("last"), first.alias("total"), F.lit(1.0).alias("seen"), first.alias("level"),
        *[zero.alias(f"off_{m}") for m in METHODS],
    )

    def step(s: Column, u: Column) -> Column:
        forecasts = {"last": s["last"], "mean": s["total"] / s["seen"], "smoothed": s["level"]}
        return F.struct(
            u.alias("last"), (s["total"] + u).alias("total"), (s["seen"] + 1.0).alias("seen"), ((s["level"] + u) / 2.0).alias("level"),
            *[(s[f"off_{m}"] + F.abs(u - forecasts[m])).alias(f"off_{m}") for m in METHODS],
        )

    return F.aggregate(F.slice(units, F.lit(2), F.size(units)), start, step)


def forecast_backtest(daily: DataFrame) -> DataFrame:
    """Per sku and method, how far forecasts of the next 28 days were off on average, and which was best.

    `daily` holds units per sku and order_date, and is read twice. Periods are counted back from
    the last day; days before the first whole period are left out. 'last' repeats the period
    before, 'mean' averages all earlier ones, 'smoothed' halves the weight of each older period.
    """
    span = daily.agg(F.min("order_date").alias("from"), F.max("order_date").alias("to"))
    whole = F.floor((F.date_diff("to", "from") + 1) / PERIOD_DAYS)
    age = F.floor(F.date_diff("to", "order_date") / PERIOD_DAYS).cast("int")
    periods = (
        daily.crossJoin(F.broadcast(span)).withColumn("age", age).where(F.col("age") < whole)
        .groupBy("sku", "age").agg(F.sum("units").cast("double").alias("units"))
        .groupBy("sku").agg(F.map_from_entries(F.collect_list(F.struct("age", "units"))).alias("sold"), F.max("age").alias("first"))
        .where(F.col("first") > 0)
    )
    units = F.transform(F.sequence("first", F.lit(0), F.lit(-1)), lambda k: F.coalesce(F.try_element_at("sold", k), F.lit(0.0)))
    walked = periods.select("sku", F.col("first").cast("bigint").alias("periods"), _walk_forward(units).alias("w"))
    # Rounding twice mends sums of thirds and the like that should end in a five.
    mean = lambda m: F.round(F.round(F.col(f"w.off_{m}") / F.col("periods"), 9), 3).cast("decimal(18,3)")
    errors = F.array(*[F.struct(mean(m).alias("mean_abs_error"), F.lit(k).alias("place"), F.lit(m).alias("method")) for k, m in enumerate(METHODS)])
    scored = walked.withColumn("errors", errors)
    return scored.select("sku", "periods", F.array_min("errors").alias("least"), F.explode("errors").alias("e")).select(
        "sku", "e.method", "periods", "e.mean_abs_error", (F.col("e") == F.col("least")).alias("best")
    )
