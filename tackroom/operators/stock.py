"""What stock counts and sales say about each other: spells without stock, the sales they cost,
the stock that was there when a line was sold, and units that neither explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tackroom.config import DEFAULT_SETTINGS, Settings
from tackroom.functions.money import div_half_up
from tackroom.operators.asof import join_last_before

BIN_DAYS = 32


def stock_runs(fct_inventory: DataFrame) -> DataFrame:
    """Per sku, its out-of-stock spells and one row for all its other counts: sku, spell (NULL for
    the others), first_day, last_day, days and days_below.

    The out-of-stock days of a sku belong to one spell as long as date minus position stays the
    same, because a sku has one count per day at most. The window holds one row per calendar day.
    """
    out = F.coalesce(F.col("on_hand_units") <= 0, F.lit(False))
    position = F.count_if(out).over(Window.partitionBy("sku").orderBy("snapshot_date"))
    spell = F.when(out, F.date_sub("snapshot_date", position.cast("int")))
    return fct_inventory.withColumn("spell", spell).groupBy("sku", "spell").agg(
        F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.count_if("below_reorder_point").alias("days_below"),
    )


def stockout_days(fct_inventory: DataFrame) -> DataFrame:
    """Per sku: days counted, days out of stock, days below reorder point and the longest
    run of out-of-stock counts on consecutive days."""
    none = F.lit(0).cast("bigint")
    days_out = F.when(F.col("spell").isNotNull(), F.col("days"))
    return stock_runs(fct_inventory).groupBy("sku").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("days").alias("days_counted"),
        F.coalesce(F.sum(days_out), none).alias("days_out"),
        F.sum("days_below").alias("days_below"),
        F.coalesce(F.max(days_out), none).alias("longest_out_run"),
    )


def lost_sales(fct: DataFrame, fct_inventory: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per out-of-stock spell: the units and revenue missed if the pace of the 28 days before it
    had gone on, less what was sold all the same.

    Spells meet the daily sales of their sku in bins of 32 days, so each spell reads only the
    bins that it or the days before it touch.
    """
    window = settings.long_window_days
    spells = stock_runs(fct_inventory).where("spell IS NOT NULL").select(
        "sku", F.col("first_day").alias("out_from"), F.col("last_day").alias("out_to"), F.col("days").alias("days_out")
    )
    number = lambda day: F.floor(F.unix_date(day) / BIN_DAYS)
    daily = fct.groupBy("sku", F.col("order_date").alias("day")).agg(F.sum("quantity").alias("units"), F.sum("line_gross").alias("gross"))
    since = F.date_sub("out_from", window)
    binned = spells.withColumn("bin", F.explode(F.sequence(number(since), number("out_to"))))
    before = F.col("day") < F.col("out_from")
    sold = (
        binned.join(daily.withColumn("bin", number("day")), ["sku", "bin"]).where(F.col("day").between(since, F.col("out_to")))
        .groupBy("sku", "out_from").agg(
            F.sum(F.when(before, F.col("units"))).alias("units_before"),
            F.sum(F.when(before, F.col("gross"))).alias("gross_before"),
            F.sum(F.when(~before, F.col("units"))).alias("units_during"),
        )
    )
    none = F.lit(0).cast("bigint")
    counted = spells.join(sold, ["sku", "out_from"], "left").withColumns(
        {c: F.coalesce(c, none) for c in ("units_before", "units_during")}
    )
    # Lost units times the window's days, which is a whole number.
    missed = F.greatest(none, F.col("days_out") * F.col("units_before") - F.col("units_during") * window)
    revenue = div_half_up(missed * F.col("gross_before").cast("decimal(18,2)"), F.col("units_before") * window, 2)
    return counted.select(
        "sku", "out_from", "out_to", "days_out", "units_before", "units_during",
        div_half_up(missed, F.lit(window), 2).alias("lost_units"),
        F.coalesce(revenue, F.lit(0).cast("decimal(18,2)")).alias("lost_revenue"),
    )


def stock_at_sale(lines: DataFrame, fct_inventory: DataFrame) -> DataFrame:
    """Every order line with the last stock count before its day, the count's age in days, and
    whether the line asked for more than was there. Lines without an earlier count stay.

    A day's own count is taken after its sales and doesn't serve. `lines` is read twice.
    """
    counts = fct_inventory.where("on_hand_units IS NOT NULL").select("sku", F.col("snapshot_date").alias("count_date"), "on_hand_units")
    own = lines.select("order_id", "sku", "quantity", "unit_price", "order_date")
    return join_last_before(own, counts, "sku", "order_date", "count_date", ["on_hand_units"]).select(
        "*",
        F.date_diff("order_date", "count_date").alias("count_age_days"),
        (F.col("quantity") > F.col("on_hand_units")).alias("short"),
    )


def stock_reconciliation(fct_inventory: DataFrame, clean_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Every stock count against the one before it less the units sold since.

    Above 0, unexplained units came in without a booking; below 0 they are missing. A count is
    taken after its day's sales. Sales of unknown channels count too. Units are summed along each
    sku's days, so the sales between two counts are the difference of two sums.
    """
    days = clean_orders.select("order_id", F.to_date("order_ts").alias("day"))
    sold = clean_items.join(days, "order_id").groupBy("sku", "day").agg(F.sum("quantity").alias("units"))
    counted = fct_inventory.where("on_hand_units IS NOT NULL").select("sku", F.col("snapshot_date").alias("day"), "on_hand_units")
    along = Window.partitionBy("sku").orderBy("day")
    both = sold.unionByName(counted, allowMissingColumns=True)
    # By day, a window's sum takes in the sales and the count of the same day.
    counts = both.withColumn("sold_so_far", F.coalesce(F.sum("units").over(along), F.lit(0))).where("on_hand_units IS NOT NULL")
    before = {f"previous_{c}": F.lag(c).over(along) for c in ("day", "on_hand_units", "sold_so_far")}
    units_sold = F.col("sold_so_far") - F.col("previous_sold_so_far")
    return counts.withColumns(before).where("previous_day IS NOT NULL").select(
        "sku", F.col("day").alias("snapshot_date"), F.col("previous_day").alias("previous_date"),
        F.col("previous_on_hand_units").alias("previous_units"), units_sold.alias("units_sold"), "on_hand_units",
        (F.col("on_hand_units") - F.col("previous_on_hand_units").cast("bigint") + units_sold).alias("unexplained_units"),
    )
