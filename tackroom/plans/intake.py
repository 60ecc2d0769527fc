"""Taking exports of new kinds into the raw layer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tackroom.operators.clean import clean_order_items, clean_orders
from tackroom.operators.profile import profile_columns
from tackroom.sources.entities import ENTITIES, ENTITY_COLUMNS, RAW_TABLE
from tackroom.sources.exports import read_export, read_exports, read_raw_tables, stamp_lineage, with_row_id
from tackroom.sources.landing import land_raw
from tackroom.sources.lake import Scratch, read_layer, table_path, write_layer

# Everything is read as text, so that numbers keep their digits.
ORDER_LINE = "sku string, quantity string, unit_price string, discount_pct string"
ORDER_PAYLOAD = (
    "order_id string, order_ts string, channel string, customer_state string, ship_country string, "
    f"lines array<struct<{ORDER_LINE.replace(' string', ': string')}>>, unreadable string"
)


def profile_csv_exports(spark: SparkSession, directory: str, raw_root: str, source: str, extracted_at: str) -> DataFrame:
    """Land a folder of CSV exports unaltered and describe every column of what was landed:
    entity, then the columns of `profile_columns`."""
    land_raw(spark, read_exports(spark, directory), raw_root, source, extracted_at)
    landed = read_raw_tables(spark, raw_root)
    return reduce(
        DataFrame.unionByName,
        [profile_columns(landed[e], ENTITY_COLUMNS[e]).select(F.lit(e).alias("entity"), "*") for e in ENTITIES],
    )


def import_order_lines(spark: SparkSession, export: str, raw_root: str, source: str, extracted_at: str) -> DataFrame:
    """Land a Parquet export of order lines, whose numbers may be typed, as text and clean it.

    Returns the clean lines without their lineage.
    """
    name = f"{RAW_TABLE['order_items']}.parquet"
    write_layer(stamp_lineage(read_export(spark, export, "order_items", fmt="parquet"), source, extracted_at), raw_root, name)
    landed = with_row_id(read_layer(spark, raw_root, name))
    return clean_order_items(landed).select(*ENTITY_COLUMNS["order_items"], "line_gross")


def import_order_payloads(spark: SparkSession, payloads: str, root: str, source: str, extracted_at: str) -> DataFrame:
    """Land orders that marketplaces deliver as JSON, one document per line of text, and clean them.

    A document holds an order's columns and a list `lines`. Orders and lines become raw tables
    under `root`, empty text as NULL; documents that can't be read go to its quarantine with a
    reason. Returns the clean lines with their order's columns. An order without lines is one row.
    """
    raw_root, scratch = table_path(root, "raw"), Scratch(spark)
    reader = spark.read.schema(ORDER_PAYLOAD).option("columnNameOfCorruptRecord", "unreadable")
    documents = scratch.store(reader.json(payloads), "payloads")
    unreadable = documents.where("unreadable IS NOT NULL").select(F.col("unreadable").alias("document"), F.lit("unreadable_document").alias("reject_reason"))
    write_layer(unreadable, table_path(root, "quarantine"), "order_payloads")
    orders = documents.where("unreadable IS NULL")
    delivered = {"orders": orders, "order_items": orders.select("order_id", F.explode("lines").alias("line")).select("order_id", "line.*")}
    landed = {}
    for entity, rows in delivered.items():
        name = f"{RAW_TABLE[entity]}.parquet"
        text = rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in ENTITY_COLUMNS[entity]])
        write_layer(stamp_lineage(text, source, extracted_at), raw_root, name)
        landed[entity] = with_row_id(read_layer(spark, raw_root, name))
    scratch.drop("payloads")
    # Spark takes the lines for much smaller than they are and would broadcast them.
    lines = clean_order_items(landed["order_items"]).select(*ENTITY_COLUMNS["order_items"], "line_gross")
    return clean_orders(landed["orders"]).select(*ENTITY_COLUMNS["orders"]).join(lines.hint("merge"), "order_id", "left")
