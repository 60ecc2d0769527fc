import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from tackroom.operators import approx, forecast, reports, stock
from tackroom.operators.ranking import rank_with_running_total
from tackroom.plans import queries


def test_rank_with_running_total_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(f"s{i:03d}", Decimal(rng.choice([0, 0, 5, 7, 7, 100, rng.randint(1, 50)]))) for i in range(300)]
    df = spark.createDataFrame(rows, "sku string, revenue decimal(18,2)")
    got = rank_with_running_total(df, [F.desc("revenue"), F.asc("sku")], "revenue", partitions=6).collect()
    pdf = pd.DataFrame(rows, columns=["sku", "revenue"]).sort_values(["revenue", "sku"], ascending=[False, True])
    pdf["rank"] = range(1, len(pdf) + 1)
    pdf["running"] = pdf["revenue"].cumsum()
    expect = {r.sku: (r.rank, r.running) for r in pdf.itertuples()}
    assert {r.sku: (r["rank"], r.running_total) for r in got} == expect
    assert {r.grand_total for r in got} == {sum(v for _, v in rows)}


def test_stockout_runs_brute_force(spark):
    days = pd.date_range("2025-01-01", periods=12).date
    counts = [0, 0, 3, -1, None, 0, 0, 0, 5, 0, None, 0]
    rows = [(d, "S", c, 2, c is not None and c <= 2) for d, c in zip(days, counts) if d.day != 10]
    fct = spark.createDataFrame(rows, "snapshot_date date, sku string, on_hand_units int, reorder_point int, below_reorder_point boolean")
    r = stock.stockout_days(fct).first()
    assert (r.days_counted, r.days_out, r.longest_out_run) == (11, 7, 3)


def test_approximations_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    fct = queries.warehouse(spark, folder).fct_orders
    exact = {(r.year_month, r.channel): r.n for r in fct.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"), "channel").agg(F.count_distinct("order_id").alias("n")).collect()}
    for r in approx.approx_distinct_orders_by_month(fct).collect():
        assert abs(r.orders_estimate - exact[(r.year_month, r.channel)]) <= 0.05 * exact[(r.year_month, r.channel)]
    values = {}
    for r in fct.select("category", "line_gross").collect():
        values.setdefault(r.category, []).append(r.line_gross)
    for r in approx.approx_line_gross_quantiles(fct).collect():
        v = sorted(values[r.category])
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(v))
    units = {r.sku: r.u for r in fct.groupBy("sku").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    got = {r.sku: r.units_estimate for r in approx.frequent_skus(fct).collect()}
    assert {s for s, u in units.items() if u >= 0.01 * total} <= set(got)
    assert all(units[s] >= 0.005 * total and abs(got[s] - units[s]) <= 0.001 * total for s in got)


def test_forecast_brute_force(spark, data_dir):
    wh = queries.warehouse(spark, f"{data_dir}/sf0.001")
    days = wh.dim_date.count()
    velocity = {r.sku: r for r in wh.mart_sku_velocity.collect()}
    for r in forecast.sku_demand_forecast(wh.mart_sku_velocity, wh.dim_date).collect():
        v = velocity[r.sku]
        rate = 0.5 * v.units_7d / 7 + 0.3 * v.units_28d / 28 + 0.2 * v.units_lifetime / days
        assert abs(r.forecast_units_28d - round(rate * 28, 1)) < 0.051
        if v.on_hand_units is None or rate == 0:
            assert r.days_until_stockout is None


def test_reorder_policy_has_floors(spark):
    """60 days of calendar and 21 of lead time; at least 5 and 20 units, also for unsold products."""
    calendar = spark.range(60)
    products = spark.createDataFrame([("slow",), ("fast",), ("unsold",), ("edge",)], "sku string")
    fct = spark.createDataFrame([("slow", 3), ("fast", 100), ("fast", 20), ("edge", 20), ("unknown", 9)], "sku string, quantity int")
    got = {r.sku: tuple(r)[1:] for r in reports.reorder_policy(products, fct, calendar).collect()}
    assert got == {"slow": (3, 0.05, 5, 20), "fast": (120, 2.0, 42, 126), "unsold": (0, 0.0, 5, 20), "edge": (20, 20 / 60, 7, 21)}
