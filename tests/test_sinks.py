import json
import os
from datetime import datetime, timezone

from tackroom.config import Settings
from tackroom.operators.defects import inject_item_defects
from tackroom.operators.clean import clean
from tackroom.plans import warehouse
from tackroom.plans.refresh import clean_conform, refresh_lakehouse, write_quarantine
from tackroom.sources.exports import read_export, read_exports
from tackroom.sources.lake import Scratch
from tackroom.sources.landing import land_raw
from tackroom.sources.publish import publish_tables
from tests.helpers import worked_case


def test_csv_export_by_column_name(spark, scratch):
    path = os.path.join(scratch, "products.csv")
    with open(path, "w") as f:
        f.write("unit_cost,sku,extra,msrp,category,product_line,title,color,size\n")
        f.write('4.00,007,x,"10.00",Reins,REI,"Rein, long",Red,\n')
    row = read_export(spark, path, "products").first()
    assert (row.sku, row.msrp, row.unit_cost, row.title, row.size) == ("007", "10.00", "4.00", "Rein, long", None)
    missing = read_export(spark, os.path.join(scratch, "absent.csv"), "orders")
    assert missing.count() == 0 and missing.columns == ["order_id", "order_ts", "channel", "customer_state", "ship_country"]


def test_land_raw_stamps_one_run_time(spark, scratch):
    exports = {e: df.drop("_extracted_at", "_source") for e, df in worked_case(spark).items()}
    counts = {r.entity: r.rows for r in land_raw(spark, exports, os.path.join(scratch, "raw"), "csv", "2024-04-01T06:00:00+00:00").collect()}
    assert counts == {"products": 6, "orders": 5, "order_items": 11, "inventory_snapshots": 5}
    landed = spark.read.parquet(os.path.join(scratch, "raw", "order_items.parquet"))
    assert {(r._extracted_at, r._source) for r in landed.collect()} == {("2024-04-01T06:00:00+00:00", "csv")}
    again = read_exports(spark, os.path.join(scratch, "raw"), fmt="parquet")
    assert again["orders"].count() == 5


def test_publish_replaces_whole_tables(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    first = publish_tables(spark, {"published_probe": df}, os.path.join(scratch, "run1")).collect()
    assert [tuple(r) for r in first] == [("published_probe", 2)]
    old = spark.table("published_probe")
    publish_tables(spark, {"published_probe": df.limit(1)}, os.path.join(scratch, "run2"))
    assert spark.table("published_probe").count() == 1
    # The earlier version stays complete for a reader that still holds it.
    assert old.count() == 2


def test_passing_gate_publishes_models(spark, scratch):
    exports = {e: df.drop("_extracted_at", "_source") for e, df in worked_case(spark).items()}
    categories = spark.createDataFrame([("Halters",), ("Reins",), ("Bridles",)], "category string")
    run = datetime(2024, 4, 1, 6, 0, tzinfo=timezone.utc)
    lenient = Settings(min_products=1, min_order_lines=1)
    spark.sql("CREATE DATABASE IF NOT EXISTS gate_pass")
    lake = os.path.join(scratch, "lake")
    for _ in range(2):
        rows = refresh_lakehouse(spark, exports, categories, lake, "csv", run, lenient, database="gate_pass").collect()
        assert {r.passed for r in rows} == {True}
    assert spark.table("gate_pass.fct_orders").count() == 6
    assert spark.table("gate_pass.mart_channel_performance").count() == 3


def test_failed_gate_publishes_nothing(spark, scratch):
    exports = {e: df.drop("_extracted_at", "_source") for e, df in worked_case(spark).items()}
    categories = spark.createDataFrame([("Halters",), ("Reins",), ("Bridles",)], "category string")
    run = datetime(2024, 4, 1, 6, 0, tzinfo=timezone.utc)
    spark.sql("CREATE DATABASE IF NOT EXISTS gate_probe")
    rows = refresh_lakehouse(spark, exports, categories, os.path.join(scratch, "lake"), "csv", run, database="gate_probe").collect()
    assert {r.passed for r in rows} == {False}
    assert {r.table_name: r.row_count for r in rows}["fct_orders"] == 6
    assert spark.catalog.listTables("gate_probe") == []
    reports = [os.path.join(dp, f) for dp, _, fs in os.walk(os.path.join(scratch, "lake")) for f in fs if f.endswith(".json")]
    documents = [json.loads(line) for p in reports for line in open(p)]
    assert len(documents) == 1 and len(documents[0]["results"]) == 17
    assert documents[0]["generated_at"] == "2024-04-01T06:00:00+00:00"


def test_defects_round_trip(spark):
    items = clean(worked_case(spark)["order_items"], "order_items").rows
    dirty = inject_item_defects(items, seed=3)
    assert sorted(map(tuple, inject_item_defects(items, seed=3).collect())) == sorted(map(tuple, dirty.collect()))
    recleaned = clean(dirty, "order_items").rows
    # Cleaning undoes padding, '$' prices and copies; only lines given a bad quantity go.
    assert set(map(tuple, recleaned.collect())) <= set(map(tuple, items.collect()))
    assert recleaned.count() == items.count() - clean(dirty, "order_items").rejects.filter("reject_reason = 'bad_quantity'").count()


def test_load_source_by_name(spark, scratch):
    import pytest
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType
    from tackroom.sources.exports import load_source

    typed = spark.createDataFrame(
        [("S1", 1e7, float("nan")), ("S2", 12.3, None)],
        StructType([StructField("sku", StringType()), StructField("msrp", DoubleType()), StructField("unit_cost", DoubleType())]),
    )
    cols = ["category", "product_line", "title", "color", "size"]
    for c in cols:
        typed = typed.withColumn(c, typed.sku)
    tables = {e: df.drop("_extracted_at", "_source") for e, df in worked_case(spark).items()}
    tables["products"] = typed
    got = load_source(spark, "Tables", tables=tables)
    assert sorted((r.sku, r.msrp, r.unit_cost) for r in got["products"].collect()) == [
        ("S1", "10000000.0", None), ("S2", "12.3", None)]
    with pytest.raises(ValueError):
        load_source(spark, "ftp", directory=scratch)
    with pytest.raises(ValueError):
        load_source(spark, "tables", tables={"products": typed})


def test_names_move_together_or_not_at_all(spark, scratch, monkeypatch):
    from tackroom.sources import publish

    spark.sql("CREATE DATABASE IF NOT EXISTS together")
    read = lambda: [[tuple(r) for r in spark.table(f"together.{name}").collect()] for name in ("boxes", "rods")]
    one, two = spark.createDataFrame([(1, "x")], "n int, kind string"), spark.createDataFrame([(2.5,)], "n double")
    publish_tables(spark, {"boxes": one, "rods": one}, os.path.join(scratch, "one"), "together")

    prepare, seen = publish.prepare_table, []

    def stop_at_second(spark, name, *rest):
        seen.append(name)
        if len(seen) == 2:
            raise KeyboardInterrupt
        prepare(spark, name, *rest)

    monkeypatch.setattr(publish, "prepare_table", stop_at_second)
    try:
        publish_tables(spark, {"boxes": one.limit(0), "rods": one.limit(0)}, os.path.join(scratch, "two"), "together")
    except KeyboardInterrupt:
        pass
    assert seen == ["boxes", "rods"] and read() == [[(1, "x")], [(1, "x")]]

    monkeypatch.setattr(publish, "prepare_table", prepare)
    publish_tables(spark, {"boxes": two}, os.path.join(scratch, "three"), "together")
    assert read() == [[(2.5,)], [(1, "x")]]


def test_clean_conform_reads_each_raw_row_once(spark, scratch):
    from pyspark.sql import functions as F

    from tackroom.plans.refresh import clean_conform

    read = spark.sparkContext.accumulator(0)

    def note(_):
        read.add(1)
        return True

    raw = {e: df.where(F.udf(note, "boolean")(df[df.columns[0]])) for e, df in worked_case(spark).items()}
    report = {r.entity: tuple(r)[1:] for r in clean_conform(spark, raw, os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")).collect()}
    assert report == {"products": (6, 5, 1), "orders": (5, 4, 1), "order_items": (11, 8, 3), "inventory_snapshots": (5, 5, 0)}
    assert read.value == 6 + 5 + 11 + 5


def landed_case(spark, scratch):
    """The worked case as a raw layer in files."""
    land_raw(spark, worked_case(spark), os.path.join(scratch, "raw"), "csv", "2024-04-01T06:00:00+00:00")
    return warehouse.Warehouse.from_raw_layer(spark, os.path.join(scratch, "raw"))


def stored_names(monkeypatch):
    """The names of the intermediate tables that are written from now on."""
    names, store = [], Scratch.store
    monkeypatch.setattr(Scratch, "store", lambda self, df, name: names.append(name) or store(self, df, name))
    return names


def test_clean_conform_writes_no_parsed_copy_of_raw_files(spark, scratch, monkeypatch):
    raw, names = landed_case(spark, scratch).raw, stored_names(monkeypatch)
    report = clean_conform(spark, raw, os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine"))
    assert {r.entity: (r.rows_in, r.rows_out, r.rows_rejected) for r in report.collect()}["order_items"] == (11, 8, 3)
    assert names == [f"winners-{entity}" for entity in raw]


def test_quarantine_of_raw_files_writes_only_the_rejects(spark, scratch, monkeypatch):
    items, names = landed_case(spark, scratch).cleaned["order_items"], stored_names(monkeypatch)
    counts = write_quarantine(items, os.path.join(scratch, "quarantine"))
    assert {r.reject_reason: r.rejected_rows for r in counts.collect()} == {"bad_price": 1, "bad_quantity": 1, "duplicate": 1}
    assert names == []


def test_marts_are_built_from_the_written_facts(spark, scratch, monkeypatch):
    read, write = {}, warehouse.write_layer
    monkeypatch.setattr(warehouse, "write_layer", lambda df, root, name: read.update({name: df.inputFiles()}) or write(df, root, name))
    built, root = landed_case(spark, scratch), os.path.join(scratch, "run")
    locations = warehouse.write_models(built, root)
    assert list(locations) == list(warehouse.MODELS)
    assert spark.read.parquet(locations["mart_channel_performance"]).count() == 3
    assert read["mart_channel_performance"] and all(f"{root}/fct_orders/" in f for f in read["mart_channel_performance"])
