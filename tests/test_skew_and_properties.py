import random

import pandas as pd
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tackroom.operators.clean import clean
from tackroom.operators.dedupe import candidate, candidate_value, keep_first
from tackroom.plans.warehouse import Warehouse
from tests.helpers import raw_frame


def hot_key_case(spark, lines=600):
    """One sku holds a third of all lines; the rest spread over many skus."""
    rng = random.Random(11)
    products = [(f"S{i:03d}", "Reins", "REI", f"Rein {i}", "Red", "M", "20.00", "8.00") for i in range(60)]
    orders, items = [], []
    for n in range(lines):
        oid = f"o{n:05d}"
        orders.append((oid, f"2025-03-{1 + n % 28:02d} 10:00:00", rng.choice(["amazon", "etsy", "faire"]), "TX", "US"))
        sku = "S000" if n % 3 == 0 else f"S{rng.randint(1, 59):03d}"
        items.append((oid, sku, str(rng.randint(1, 3)), "20.00", "0"))
        if n % 50 == 0:
            items.append((oid, sku, items[-1][2], "$20.00", "0"))
    inventory = [("2025-03-28", f"S{i:03d}", "10", "5") for i in range(60)]
    return {
        "products": raw_frame(spark, "products", products),
        "orders": raw_frame(spark, "orders", orders),
        "order_items": raw_frame(spark, "order_items", items),
        "inventory_snapshots": raw_frame(spark, "inventory_snapshots", inventory),
    }


def test_hot_sku_same_results_with_shuffled_joins(spark):
    raw = hot_key_case(spark)
    broadcast = {tuple(r) for r in Warehouse(spark, raw).mart_sku_velocity.collect()}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wh = Warehouse(spark, raw)
        shuffled = {tuple(r) for r in wh.mart_sku_velocity.collect()}
        hot = wh.fct_orders.filter(F.col("sku") == "S000").count()
        assert hot == wh.fct_orders.count() // 3 or abs(hot - wh.fct_orders.count() / 3) <= 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert shuffled == broadcast


def test_dedup_plan_has_no_window(spark):
    raw = hot_key_case(spark, lines=60)
    plan = clean(raw["order_items"], "order_items").rows._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "partial_min" in plan


values = st.sampled_from([None, "a", "b", "B", " a"])
numbers = st.sampled_from([None, 1, 2, 3])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(values, numbers, values, numbers), min_size=1, max_size=25))
def test_keep_first_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, a int, b string, c int")
    got = sorted((tuple(r) for r in keep_first(df, ["k"], ["a", "b", "c"], ["a", "b", "c"]).collect()), key=repr)
    pdf = pd.DataFrame(rows, columns=["k", "a", "b", "c"], dtype=object)
    expected = []
    for _, group in pdf.groupby("k", dropna=False):
        # Ascending on each column with NULLs last, first column first.
        best = sorted(group.itertuples(index=False), key=lambda r: tuple((v is None or v != v, v if v is not None and v == v else 0) for v in (r.a, r.b, r.c)))[0]
        expected.append(tuple(None if (v is None or v != v) else v for v in best))
    assert got == sorted(expected, key=repr)


def test_cleaning_plans_start_no_job(spark):
    from tackroom.operators.clean import clean

    rows = hot_key_case(spark)["order_items"].repartition(3)
    spark.sparkContext.setJobGroup("cleaning-plan", "building a cleaning plan")
    clean(rows, "order_items").rows
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("cleaning-plan")


def test_candidates_hold_every_column_once(spark):
    best = spark.createDataFrame([(1, "x", None)], "a int, b string, c int").select(candidate(["a", "b"], ["b", "c"]).alias("best"))
    assert best.schema["best"].dataType.fieldNames() == ["_n0", "_v0", "_n1", "_v1", "row"]
    assert best.schema["best"].dataType["row"].dataType.fieldNames() == ["c"]
    assert best.select(*[candidate_value("best", ["a", "b"], n) for n in "bc"]).first().asDict() == {"b": "x", "c": None}
