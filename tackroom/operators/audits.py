"""Audits of the raw and clean layers: dropped lines, foreign keys, lateness, repeats.

Foreign-key counts pre-aggregate the child keys before joining, so a hot key (the
best-selling sku) reaches the join as one row per map task, not as all its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tackroom.config import DEFAULT_SETTINGS, Settings
from tackroom.functions.parse import local_timestamp, utc_date_of_iso_instant
from tackroom.sources.entities import LINEAGE

MONEY = "decimal(18,2)"


def orphan_count(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, ignore_nulls: bool = False) -> DataFrame:
    """One row, `violations`: child rows whose key has no equal parent key.

    A NULL child key violates unless ignore_nulls. Child keys are counted per value
    first; only distinct values meet the parent keys.
    """
    keys = child.select(F.col(child_col).alias("_k"))
    if ignore_nulls:
        keys = keys.filter(F.col("_k").isNotNull())
    per_key = keys.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_col).alias("_k")).distinct()
    return per_key.join(parents, "_k", "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")
    )


def staging_foreign_keys(
    clean_items: DataFrame, clean_orders: DataFrame, products: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Lines and orders the fact joins would silently drop, per missing parent."""
    channels = clean_orders.sparkSession.createDataFrame([(c,) for c in settings.channels], "channel string")
    checks = [
        ("order_items.order_id -> orders.order_id", orphan_count(clean_items, "order_id", clean_orders, "order_id")),
        ("order_items.sku -> dim_product.sku", orphan_count(clean_items, "sku", products, "sku")),
        ("orders.channel -> dim_channel.channel", orphan_count(clean_orders, "channel", channels, "channel")),
    ]
    out = None
    for i, (name, df) in enumerate(checks):
        row = df.select(F.lit(i).alias("_i"), F.lit(name).alias("expectation"), "violations")
        out = row if out is None else out.unionByName(row)
    return out.orderBy("_i").select("expectation", "violations", (F.col("violations") == 0).alias("success"))


def join_drop_audit(
    clean_items: DataFrame, clean_orders: DataFrame, products: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clean lines lost by the fact joins, by the first missing parent: 'no_order',
    'no_product', then 'no_channel'."""
    orders = clean_orders.select("order_id", F.col("channel").alias("_channel"), F.lit(True).alias("_has_order"))
    skus = products.select("sku").distinct().withColumn("_has_product", F.lit(True))
    lines = clean_items.select("order_id", "sku", "quantity", "line_gross")
    tagged = lines.join(orders, "order_id", "left").join(skus, "sku", "left")
    reason = (
        F.when(F.col("_has_order").isNull(), "no_order")
        .when(F.col("_has_product").isNull(), "no_product")
        .when(~F.coalesce(F.col("_channel").isin(list(settings.channels)), F.lit(False)), "no_channel")
    )
    return (
        tagged.select(reason.alias("reason"), "quantity", "line_gross")
        .filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("line_gross").cast(MONEY).alias("gross"),
        )
    )


def late_arrival_profile(raw_orders: DataFrame, raw_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Days from order date to the UTC date of the export that delivered each raw row.

    Orders: every raw header whose order_ts parses. Lines: every raw line whose
    order_id has a clean order, dated by that order. Repeats count each time.
    """
    exported = utc_date_of_iso_instant(F.col("_extracted_at"))
    order_rows = raw_orders.select(
        local_timestamp("order_ts").alias("_ts"), exported.alias("_exported")
    ).filter(F.col("_ts").isNotNull()).select(
        F.lit("orders").alias("entity"), F.datediff("_exported", F.to_date("_ts")).alias("lag_days")
    )
    dates = clean_orders.select("order_id", F.to_date("order_ts").alias("_order_date"))
    line_rows = raw_items.select("order_id", exported.alias("_exported")).join(dates, "order_id").select(
        F.lit("order_items").alias("entity"), F.datediff("_exported", "_order_date").alias("lag_days")
    )
    return (
        order_rows.unionByName(line_rows)
        .groupBy("entity", "lag_days")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("entity", F.col("lag_days").cast("int"), "rows")
    )


def delivery_counts(raw: DataFrame, table_name: str) -> DataFrame:
    """One row: rows_in, distinct_rows (all columns) and distinct_contents (without lineage).

    Two stacked partial aggregations: first per whole row, then per content. Exact
    copies collapse in the map tasks, so a content repeated many times is cheap; a
    small input is partitioned on its content first, so both run without another
    shuffle.
    """
    columns = [c for c in raw.columns if c != "_row_id"]
    content = [c for c in columns if c not in LINEAGE]
    per_row = raw.select(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    per_content = per_row.groupBy(*content).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    return per_content.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_contents"),
    )


def duplicate_delivery_audit(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table (name to frame): rows, distinct rows and distinct contents."""
    out = None
    for name, df in raw_tables.items():
        row = delivery_counts(df, name)
        out = row if out is None else out.unionByName(row)
    return out
