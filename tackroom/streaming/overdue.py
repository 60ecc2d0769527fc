"""Orders whose lines don't arrive, found while order headers and lines stream in.

Every micro-batch is reduced to the earliest delivery per order and written under its own number,
so a batch that is replayed after a stop overwrites itself. Earliest times can be combined in any
order: files may arrive late or twice, and no delivery is ever too late to count, as it would be
behind a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tackroom.sources.lake import read_if_present, table_path
from tackroom.streaming.clean_stream import BATCH, read_export_stream

DAYS_TO_WAIT = 7
DAY = 86_400_000_000  # in microseconds, in which all times are kept
# Where each stream keeps the earliest time it has seen of an order.
EARLIEST = {"orders": "first_order", "order_items": "first_line"}


def delivery_time(extracted_at: str) -> Column:
    """Microseconds since 1970 of ISO-8601 text with an offset; NULL for any other text."""
    return F.unix_micros(F.try_to_timestamp(F.col(extracted_at), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")))


def utc_timestamp(micros: Column) -> Column:
    """The time without zone that clocks showed in UTC."""
    seconds = (F.pmod(micros, F.lit(DAY)) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    midnight = F.date_from_unix_date(F.floor(micros / DAY).cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(secs=seconds)


def watch_deliveries(spark: SparkSession, patterns: dict[str, str], root: str, files_per_batch: int | None = None) -> None:
    """Take in the order headers and lines that have arrived since the last call, then stop.

    `patterns` names the export files of 'orders' and 'order_items'. Rows without an order_id or a
    readable delivery time don't count.
    """
    def start(entity: str):
        table = table_path(table_path(root, "deliveries"), entity)

        def write(batch: DataFrame, number: int) -> None:
            seen = batch.select("order_id", delivery_time("_extracted_at").alias("time")).where("order_id IS NOT NULL AND time IS NOT NULL")
            per_order = seen.groupBy("order_id").agg(F.min("time").alias(EARLIEST[entity]), F.max("time").alias("latest"))
            per_order.write.mode("overwrite").parquet(table_path(table, f"{BATCH}={number}"))

        stream = read_export_stream(spark, patterns[entity], entity, files_per_batch).select("order_id", "_extracted_at")
        checkpoint = table_path(table_path(root, "checkpoints"), entity)
        return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    for query in [start(entity) for entity in EARLIEST]:
        query.awaitTermination()


def overdue_orders(spark: SparkSession, root: str) -> DataFrame:
    """(order_id, first_delivered_at) of the orders without a line up to 7 days after their own
    first delivery, as far as those days have passed in what has arrived."""
    schema = "order_id string, first_order bigint, first_line bigint, latest bigint"
    seen = spark.createDataFrame([], schema)
    for entity in EARLIEST:
        batches = read_if_present(spark, table_path(table_path(root, "deliveries"), entity))
        if batches is not None:
            seen = seen.unionByName(batches.drop(BATCH), allowMissingColumns=True)
    now = seen.agg(F.max("latest").alias("now"))
    due = F.col("first_order") + DAYS_TO_WAIT * DAY
    return (
        seen.groupBy("order_id").agg(F.min("first_order").alias("first_order"), F.min("first_line").alias("first_line"))
        .where((F.col("first_line") > due) | F.col("first_line").isNull())
        .join(F.broadcast(now), due < F.col("now"))
        .select("order_id", utc_timestamp(F.col("first_order")).alias("first_delivered_at"))
    )


def write_overdue_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write the overdue orders as a new version of their table and return it.

    A version is named after the last batches it covers, so writing it again after a stop
    replaces it: no order is lost or listed twice.
    """
    covered = []
    for entity in EARLIEST:
        batches = read_if_present(spark, table_path(table_path(root, "deliveries"), entity))
        covered.append("none" if batches is None else str(batches.agg(F.max(BATCH)).first()[0]))
    path = table_path(table_path(root, "overdue"), "-".join(covered))
    overdue_orders(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
