"""Exports and values that are legal but unusual, and what happens to them on the way to clean rows."""

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tackroom.functions import parse
from tackroom.functions.money import div_half_up
from tackroom.operators.clean import clean_order_items, clean_products
from tackroom.plans import refresh
from tackroom.sources.exports import read_export
from tackroom.sources.publish import publish_tables
from tackroom.streaming.clean_stream import read_clean_table
from tests.helpers import raw_frame, worked_case


def one(spark, column):
    return spark.range(1).select(column.alias("v")).first()["v"]


def test_typed_parquet_prices_land_as_exact_text(spark, scratch):
    rows = [("o1", "A", 1, 1e7, ""), ("o2", "A", 2, 0.0005, None), ("o3", "A", 3, float("nan"), "0.1")]
    spark.createDataFrame(rows, "order_id string, sku string, quantity int, unit_price double, discount_pct string").write.parquet(f"{scratch}/items")
    landed = read_export(spark, f"{scratch}/items", "order_items", "parquet")
    assert {r["order_id"]: (r["unit_price"], r["discount_pct"]) for r in landed.collect()} == {
        "o1": ("10000000.0", None), "o2": ("0.0005", None), "o3": (None, "0.1"),
    }
    raw = landed.withColumns({"_extracted_at": F.lit("2024-04-01T06:00:00+00:00"), "_source": F.lit("csv")})
    prices = {r["order_id"]: r["unit_price"] for r in clean_order_items(raw).collect()}
    assert prices == {"o1": Decimal("10000000"), "o2": Decimal("0.0005")}


def test_quoted_line_breaks_stay_in_their_field(spark, scratch):
    with open(f"{scratch}/products.csv", "w", encoding="utf-8") as file:
        file.write('sku,title,category,product_line,color,size,msrp,unit_cost\nA,"Halter,\nsoft ""felt""",Halters,HAL,Red,M,40.00,16.00\nB,Rein,Reins,REI,,L,20.00,8.00\n')
    landed = read_export(spark, f"{scratch}/products.csv", "products")
    raw = landed.withColumns({"_extracted_at": F.lit("2024-04-01T06:00:00+00:00"), "_source": F.lit("csv")})
    assert {r["sku"]: (r["title"], r["color"]) for r in clean_products(raw).collect()} == {"A": ('Halter,\nsoft "felt"', "Red"), "B": ("Rein", None)}


def test_text_that_only_looks_right_is_not_parsed(spark):
    assert one(spark, parse.local_timestamp(F.lit("2024-03-01 10:00:60"))) is None
    assert one(spark, parse.local_timestamp(F.lit("2024-03-01 10:00:59\n"))) is None
    assert one(spark, parse.plain_decimal(F.lit("41.99\n"))) is None
    assert one(spark, parse.iso_date(F.lit("2024-03-01\n"))) is None
    assert one(spark, parse.utc_date_of_iso_instant(F.lit("2025-03-02T23:14:00.123456-02:00"))) == date(2025, 3, 3)


def test_a_ratio_that_does_not_fit_is_null(spark):
    assert one(spark, div_half_up(F.lit(12000), F.lit(Decimal("0.01")), 4, 6)) is None
    assert one(spark, div_half_up(F.lit(1), F.lit(8), 2, 6)) == Decimal("0.13")


def test_a_stream_table_can_be_read_before_its_first_batch(spark, scratch):
    empty = read_clean_table(spark, "order_items", f"{scratch}/nothing")
    assert empty.count() == 0 and "line_gross" in empty.columns


def test_republishing_replaces_the_columns(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS republished")
    publish_tables(spark, {"boxes": spark.createDataFrame([(1,)], "a int")}, f"{scratch}/one", "republished")
    publish_tables(spark, {"boxes": spark.createDataFrame([(1, 2), (3, 4)], "b int, c int")}, f"{scratch}/two", "republished")
    assert spark.table("republished.boxes").columns == ["b", "c"] and spark.table("republished.boxes").count() == 2


def test_a_failed_rerun_leaves_the_published_tables_alone(spark, scratch):
    from tackroom.config import Settings

    spark.sql("CREATE DATABASE IF NOT EXISTS rerun")
    exports = {e: t.drop("_extracted_at", "_source") for e, t in worked_case(spark).items()}
    categories = spark.createDataFrame([("Halters",), ("Reins",), ("Bridles",)], "category string")
    settings = Settings(min_products=1, min_order_lines=2)
    when = datetime(2024, 4, 1, 6, tzinfo=timezone.utc)
    run = lambda tables: refresh.refresh_lakehouse(spark, tables, categories, f"{scratch}/lake", "csv", when, settings, "rerun").first()["passed"]
    assert run(exports)
    before = spark.table("rerun.fct_orders").count()
    assert before > 1
    short = raw_frame(spark, "order_items", [("o1", "A", "1", "40.00", "0")]).drop("_extracted_at", "_source")
    assert not run({**exports, "order_items": short})
    assert spark.table("rerun.fct_orders").count() == before
