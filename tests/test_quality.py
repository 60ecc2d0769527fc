import pytest
from pyspark.sql import functions as F

from tackroom.plans.warehouse import Warehouse
from tackroom.quality import suites
from tackroom.quality.expectations import Check, evaluate
from tests.helpers import worked_case


@pytest.fixture()
def stable(spark):
    """Boxes of a made-up stable, with something wrong in every column."""
    boxes = [
        ("north-1", 14.5, "mare", "Ada"), ("north-2", 12.0, "gelding", "Ada"), ("north-2", 0.0, "mare", None),
        (None, -3.5, "zebra", "Cleo"), (None, None, None, "Bo"), ("south-1", 40.0, "stallion", "Bo"),
    ]
    tables = {
        "boxes": spark.createDataFrame(boxes, "box string, square_metres double, horse string, groom string"),
        "staff": spark.createDataFrame([("Ada",), ("Bo",), ("Bo",)], "name string"),
        "kinds": spark.createDataFrame([("mare",), ("gelding",)], "kind string"),
    }
    tables["boxes"].createOrReplaceTempView("checked_boxes")
    yield tables
    spark.catalog.dropTempView("checked_boxes")


@pytest.mark.parametrize(
    ("check", "label", "violations", "severity"),
    [
        (Check("boxes", "not_null", "box"), "boxes.box not null", 2, "error"),
        (Check("boxes", "positive", "square_metres"), "boxes.square_metres > 0", 3, "error"),
        (Check("boxes", "range", "square_metres", (0, 20)), "boxes.square_metres in [0, 20]", 2, "warn"),
        (Check("boxes", "in_set", "horse", ["mare", "gelding"]), "boxes.horse in set", 2, "error"),
        (Check("boxes", "in_set", "horse", ("kinds", "kind")), "boxes.horse in set", 2, "error"),
        (Check("boxes", "parent", "groom", ("staff", "name")), "boxes.groom -> staff.name", 2, "error"),
        (Check("boxes", "parent", "groom", ("staff", "name"), skip_nulls=True), "boxes.groom -> staff.name", 1, "error"),
        (Check("boxes", "unique", "box"), "boxes unique on (box)", 2, "error"),
        (Check("boxes", "unique", "box", skip_nulls=True), "boxes unique on (box)", 1, "error"),
        (Check("boxes", "unique", ("box", "horse")), "boxes unique on (box, horse)", 0, "error"),
        (Check("boxes", "min_rows", bound=6), "boxes row count >= 6", 0, "error"),
        (Check("boxes", "min_rows", bound=9), "boxes row count >= 9", 1, "error"),
        (Check("boxes", "none_where", bound="horse = 'zebra'", name="no zebras"), "no zebras", 1, "error"),
        (Check("boxes", "sql", bound="SELECT count(*) AS violations FROM checked_boxes WHERE groom = 'Bo'", name="Bo rests", severity="warn"), "Bo rests", 2, "warn"),
    ],
)
def test_each_rule_counts_its_violations(stable, check, label, violations, severity):
    row = evaluate(stable, [check]).first()
    assert (row["expectation"], row["violations"], row["success"], row["severity"]) == (label, violations, not violations, severity)


def test_results_keep_the_order_and_details_of_the_checks(stable):
    checks = [Check("boxes", "unique", "box", detail="one horse a box"), Check("boxes", "not_null", "box"), Check("staff", "min_rows", bound=1)]
    rows = evaluate(stable, checks).collect()
    assert [(r["check_order"], r["detail"], r["violations"]) for r in rows] == [(0, "one horse a box", 2), (1, "", 2), (2, "", 0)]
    with pytest.raises(ValueError):
        evaluate(stable, [Check("boxes", "tidy", "box")])


def test_gate_and_report_on_worked_case(spark):
    wh = Warehouse(spark, worked_case(spark))
    categories = spark.createDataFrame([("Halters",), ("Reins",), ("Bridles",)], "category string")
    tables = {name: wh.model(name) for name in ("dim_product", "fct_orders", "fct_inventory_snapshot")}
    results = evaluate({**tables, "category_list": categories}, suites.publishing_checks())
    rows = results.collect()
    assert len(rows) == 17
    failed = {r.expectation for r in rows if not r.success}
    assert failed == {"dim_product row count >= 100", "fct_orders row count >= 1000"}
    gate = suites.quality_gate(results).first()
    assert (gate.passed, gate.total, gate.failed, gate.error_failures) == (False, 17, 2, 2)
    report = suites.quality_report(results, "2024-04-01T06:00:00+00:00")
    assert {(r.passed, r.total, r.failed, r.generated_at) for r in report.collect()} == {(False, 17, 2, "2024-04-01T06:00:00+00:00")}
    import os
    import tempfile
    import json
    path = suites.write_quality_report(report, os.path.join(tempfile.mkdtemp(), "report"))
    files = [f for f in os.listdir(path) if f.endswith(".json")]
    documents = [json.loads(line) for f in files for line in open(os.path.join(path, f))]
    assert len(documents) == 1 and documents[0]["passed"] is False and len(documents[0]["results"]) == 17
    back = suites.read_quality_report(spark, path).collect()
    assert [r.expectation for r in back] == [r.expectation for r in rows]


def test_checks_fail_on_dirty_facts(spark):
    wh = Warehouse(spark, worked_case(spark))
    dirty = wh.fct_orders.withColumn("channel", F.when(F.col("sku") == "A", "kiosk").otherwise(F.col("channel")))
    dirty = dirty.unionByName(dirty.limit(1))
    got = {r.expectation: r.violations for r in evaluate({"fct_orders": dirty, "dim_product": wh.dim_product}, suites.sales_checks()).collect()}
    assert got["fct_orders.channel in set"] >= 2
    assert got["fct_orders unique on (order_line_key)"] == 1


def test_model_contracts_pass_on_worked_case(spark):
    wh = Warehouse(spark, worked_case(spark))
    categories = spark.createDataFrame([("Halters",), ("Reins",), ("Bridles",)], "category string")
    models = {n: wh.model(n) for n in ("dim_product", "dim_channel", "dim_date", "fct_orders",
                                        "fct_inventory_snapshot", "mart_sku_velocity", "mart_channel_performance")}
    rows = suites.model_contracts(models, categories).collect()
    assert len(rows) == 24 and all(r.passed for r in rows)
