"""Daily refreshes, repairs, record-level failures, column profiles and the recovery drill."""

import os

import pytest
from pyspark.sql import functions as F

from tackroom.operators.clean import clean
from tackroom.operators.defects import DefectRates, recovery_drill
from tackroom.operators.profile import profile_columns
from tackroom.plans import incremental, intake, queries, reprocess
from tackroom.quality import suites
from tackroom.quality.expectations import Check, evaluate
from tackroom.quality.failures import failures
from tackroom.sources.entities import ENTITIES
from tackroom.sources.exports import read_raw_tables
from tackroom.sources.lake import write_layer
from tests.helpers import raw_frame, worked_case


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_exports_add_up_to_the_full_clean_tables(spark, data_dir, scratch, folder):
    raw = read_raw_tables(spark, os.path.join(data_dir, folder))
    log = incremental.incremental_refresh(spark, raw, scratch)
    added = {r["entity"]: r["n"] for r in log.groupBy("entity").agg(F.sum("rows_added").alias("n")).collect()}
    for entity in ENTITIES:
        full = clean(raw[entity], entity).rows
        assert rows(incremental.read_clean(spark, entity, scratch)) == rows(full)
        assert added[entity] == full.count()


def stock(spark, *days):
    """Stock counts, each with the day of its export; a made-up export without a date comes last."""
    return raw_frame(spark, "inventory_snapshots", [(d, sku, n, "5", f"{day}T06:00:00+00:00", "csv") for day, d, sku, n in days])


def test_days_are_applied_once_in_order_and_after_a_stop(spark, scratch):
    first = [("2025-01-02", "2025-01-01", "A", "7"), ("2025-01-02", "2025-01-01", "A", "7"), ("2025-01-02", "junk", "A", "7")]
    later = [("2025-01-03", "2025-01-01", "A", "4"), ("2025-01-04", "2025-01-01", "A", "9"), ("soon", "2025-01-01", "B", "1")]
    apply = lambda *days: {str(r[0]): tuple(r[1:]) for r in incremental.apply_exports(spark, stock(spark, *days), "inventory_snapshots", scratch).collect()}
    assert apply(*first) == {"2025-01-02": (3, 1, 0)}
    # A run that stopped before its log leaves a version that does not count.
    broken = os.path.join(scratch, "clean", "inventory_snapshots", "_run=1")
    stock(spark, ("2025-01-03", "x", "y", "z")).write.parquet(broken)
    expected = {"2025-01-02": (3, 1, 0), "2025-01-03": (1, 0, 1), "2025-01-04": (1, 0, 0), "None": (1, 1, 0)}
    assert apply(*first, *later) == expected
    assert apply(*first, *later) == expected
    # More rows without a readable date arrive later: they count by what they say.
    later += [("soon", "2025-01-01", "C", "2"), ("late", "2025-01-01", "A", "1"), ("late", "junk", "A", "1")]
    expected["None"] = (4, 2, 1)
    assert apply(*first, *later) == expected
    assert apply(*first, *later) == expected
    full = clean(stock(spark, *first, *later), "inventory_snapshots").rows
    assert rows(incremental.read_clean(spark, "inventory_snapshots", scratch)) == rows(full)


def test_repaired_rows_move_to_the_clean_table_once(spark, scratch):
    lineage = ("2025-01-02T06:00:00+00:00", "csv")
    product = lambda sku, msrp: (sku, "Reins", "REI", "Rein", "Black", "M", msrp, "4.00", *lineage)
    products = raw_frame(spark, "products", [
        product("A", "10.00"), product("A", "$12.00"), product("B", "$9.50"), product(" B ", "$9.50"), product("C", "N/A"), product("D", None),
    ])
    counts = raw_frame(spark, "inventory_snapshots", [
        ("2025-01-01", "A", "3", "5"), ("2025/01/01", "A", "8", "5"), ("2025/01/02", "A", "2", "5"), ("2025/02/31", "A", "2", "5"), ("2025/01/03", None, "2", "5"),
    ])
    paths = [os.path.join(scratch, f"v{k}") for k in range(3)]
    for entity, raw in (("products", products), ("inventory_snapshots", counts)):
        done = clean(raw, entity)
        write_layer(done.rows, os.path.join(paths[0], "clean"), entity)
        write_layer(done.rejects, os.path.join(paths[0], "quarantine"), entity)
    run = lambda k: rows(reprocess.reprocess_quarantine(spark, f"{paths[k]}/clean", f"{paths[k]}/quarantine", paths[k + 1]))
    assert run(0) == [("inventory_snapshots", 4, 2, 1), ("products", 5, 3, 1)]
    assert [r[-1] for r in run(1)] == [0, 0]
    prices = spark.read.parquet(f"{paths[1]}/clean/products").select("sku", F.col("msrp").cast("double"))
    assert rows(prices) == [("A", 10.0), ("B", 9.5)]
    assert spark.read.parquet(f"{paths[1]}/quarantine/products").count() == 4


def test_failures_name_as_many_records_as_the_suites_count(spark, data_dir):
    models = queries._checked_models(spark, os.path.join(data_dir, "odd"))
    checks = suites.publishing_checks()
    found = {r["expectation"]: r["count"] for r in failures(models, checks, suites.record_keys()).groupBy("expectation").count().collect()}
    assert found == {r["expectation"]: r["violations"] for r in evaluate(models, checks).collect() if r["violations"]}


def test_failures_show_the_value_at_fault(spark):
    tables = {
        "lines": spark.createDataFrame([("a", "1.50", "x"), ("a", "-3.00", None), (None, "0.1250", "y")], "id string, price string, kind string")
        .withColumn("price", F.col("price").cast("decimal(18,4)")),
        "kinds": spark.createDataFrame([("x",)], "kind string"),
    }
    checks = [
        Check("lines", "positive", "price"), Check("lines", "range", "price", (1, 9)), Check("lines", "unique", "id"), Check("lines", "min_rows", bound=4),
        Check("lines", "parent", "kind", ("kinds", "kind")), Check("lines", "in_set", "kind", ("kinds", "kind")),
    ]
    found = failures(tables, checks, {"lines": F.col("id")})
    assert {(r[0], r[2], r[3]) for r in found.collect()} == {
        ("lines.price > 0", "a", "-3"), ("lines.price in [1, 9]", "a", "-3"), ("lines.price in [1, 9]", None, "0.125"),
        ("lines unique on (id)", "a", "a"), ("lines row count >= 4", None, "3"),
        ("lines.kind -> kinds.kind", "a", None), ("lines.kind -> kinds.kind", None, "y"), ("lines.kind in set", None, "y"),
    }
    assert {r["severity"] for r in found.collect()} == {"error", "warn"}


def test_profile_measures_every_column(spark):
    df = spark.createDataFrame([("1.5", "é\n"), ("1.5", None), ("+2", "a"), ("2.", "A"), (None, "a")], "n string, t string")
    assert rows(profile_columns(df, ["n", "t"])) == [("n", 5, 4, 3, 10, 3), ("t", 5, 4, 3, 5, 0)]
    assert rows(profile_columns(df.limit(0), ["n"])) == [("n", 0, 0, 0, 0, 0)]


def test_csv_exports_land_unaltered(spark, scratch):
    # Made-up titles with everything that CSV has to quote.
    titles = ['a "b", c', "line\nbreak", "carriage\r\nreturn", "back\\slash\\", "  outer  ", '"', "\\\"", "007"]
    quoted = "".join('s{},"{}"\n'.format(k, t.replace('"', '""')) for k, t in enumerate(titles))
    with open(os.path.join(scratch, "products.csv"), "w", newline="") as file:
        file.write("sku,title\n" + quoted + "s9,\n")
    profile = intake.profile_csv_exports(spark, scratch, os.path.join(scratch, "raw"), "csv", "2025-01-02T06:00:00+00:00")
    found = {(r[0], r[1]): tuple(r[2:]) for r in profile.collect()}
    assert found["products", "title"] == (9, 8, 8, sum(map(len, titles)), 1)
    assert found["orders", "order_id"] == (0, 0, 0, 0, 0)
    landed = spark.read.parquet(os.path.join(scratch, "raw", "products.parquet"))
    assert {r["title"] for r in landed.collect()} == {*titles, None}


def test_typed_order_lines_keep_their_values(spark, scratch):
    export = spark.createDataFrame(
        [("o1", "A", 2, 1e7, 0.0005), ("o2", "", 1, 5.0, None), ("o3", "B", 3, 2.5, None)],
        "order_id string, sku string, quantity int, unit_price double, discount_pct double",
    )
    export.write.parquet(os.path.join(scratch, "export"))
    lines = intake.import_order_lines(spark, os.path.join(scratch, "export"), os.path.join(scratch, "raw"), "shop", "2025-01-02T06:00:00+00:00")
    assert [tuple(map(str, r)) for r in lines.orderBy("order_id").collect()] == [
        ("o1", "A", "2", "10000000.0000", "0.0005", "20000000.00"), ("o3", "B", "3", "2.5000", "None", "7.50"),
    ]


def test_drill_reports_what_cleaning_brings_back(spark):
    case = worked_case(spark)
    tables = clean(case["orders"], "orders").rows, clean(case["order_items"], "order_items").rows
    every = DefectRates(null_state=1, padded_sku=1, bad_quantity=0, duplicate_line=1, dollar_price=1)
    lines = tables[1].count()
    found = {r[0]: tuple(r[1:]) for r in recovery_drill(*tables, rates=every).collect()}
    assert found == {
        "null_state": (3, 3, 0, 3), "bad_quantity": (lines, 0, 0, 0),
        **{d: (lines, lines, lines, 0) for d in ("padded_sku", "duplicate_line", "dollar_price")},
    }
    spoilt = {r[0]: tuple(r[1:]) for r in recovery_drill(*tables, rates=DefectRates(padded_sku=1, bad_quantity=1)).collect()}
    assert spoilt["padded_sku"] == spoilt["bad_quantity"] == (lines, lines, 0, lines)


def test_json_orders_keep_every_value(spark, scratch):
    documents = [  # made up for the test
        '{"order_id": " 7\\n\\"x\\" ", "order_ts": "2025-01-02T06:00:00", "channel": "ebay", "customer_state": "", "ship_country": null, "lines": ['
        '{"sku": "A", "quantity": 2, "unit_price": 12345678901234.5678, "discount_pct": null}, {"sku": "", "quantity": 1, "unit_price": 1, "discount_pct": 0}]}',
        '{"order_id": "Größe 🐎", "order_ts": "2025-01-02T06:00:00", "channel": "etsy", "lines": []}',
        '{"order_id": "", "order_ts": "2025-01-02T06:00:00", "channel": "etsy", "lines": [{"sku": "A", "quantity": 1, "unit_price": 1}]}',
        '{"order_id": "cut off',
        "",
    ]
    folder, root = os.path.join(scratch, "payloads"), os.path.join(scratch, "marketplace")
    spark.createDataFrame([(d,) for d in documents], "value string").write.text(folder)
    rows = intake.import_order_payloads(spark, folder, root, "api", "2025-01-02T06:00:00+00:00").orderBy("order_id").collect()
    assert [(r.order_id, r.customer_state, r.sku, r.quantity, r.unit_price and str(r.unit_price)) for r in rows] == [
        (' 7\n"x" ', None, "A", 2, "12345678901234.5678"), ("Größe 🐎", None, None, None, None),
    ]
    rejected = spark.read.parquet(os.path.join(root, "quarantine", "order_payloads"))
    assert [r.document for r in rejected.collect()] == ['{"order_id": "cut off']
