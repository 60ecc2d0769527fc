"""Prices, series of sales, budgets, stock between counts and withdrawn exports on small rows."""

import math
import os
from datetime import date, timedelta
from decimal import Decimal

from tackroom.operators import demand, pricing, purchasing, stock
from tackroom.operators.clean import clean
from tackroom.plans.withdraw import withdraw_exports
from tests.helpers import raw_frame

MONDAY = date(2024, 1, 1)


def fact(spark, rows):
    """(order_id, sku, channel, day after MONDAY, quantity, unit_price)"""
    full = [(o, s, c, MONDAY + timedelta(days=d), q, Decimal(p), Decimal(p) * q) for o, s, c, d, q, p in rows]
    return spark.createDataFrame(full, "order_id string, sku string, channel string, order_date date, quantity int, unit_price decimal(18,4), line_gross decimal(18,2)")


def test_only_prices_beyond_ten_times_are_misread(spark):
    products = spark.createDataFrame([("A", Decimal("20.0000"))], "sku string, msrp decimal(18,4)")
    lines = fact(spark, [(p, "A", "ebay", 0, 2, p) for p in ("200", "200.0001", "2", "1.9999", "20")])
    got = {r.order_id: r.expected_gross for r in pricing.mispriced_lines(lines, products).collect()}
    assert got == {"200.0001": Decimal("40.00"), "1.9999": Decimal("40.00")}


def test_price_response_keeps_channels_apart(spark):
    products = spark.createDataFrame([(s, Decimal(10)) for s in "ABC"], "sku string, msrp decimal(18,4)")
    # Units fall with the square of the price on both channels, which sell at different levels.
    exact = [("o", "A", c, 7 * w, level // p**2, str(p)) for c, level in (("ebay", 3600), ("faire", 360000)) for w, p in enumerate((1, 2, 3))]
    # One price per channel says nothing; 999 is misread and left out.
    flat = [("o", "B", "ebay", 0, 5, "8"), ("o", "B", "ebay", 7, 9, "8"), ("o", "B", "faire", 7, 90, "4"), ("o", "B", "faire", 7, 1, "999")]
    noisy = [("o", "C", "ebay", 7 * w, q, p) for w, (q, p) in enumerate([(10, "10"), (14, "8"), (15, "9"), (30, "5")])]
    got = {r.sku: tuple(r)[1:] for r in pricing.price_response(fact(spark, exact + flat + noisy), products).collect()}
    assert got["A"] == (6, Decimal("-2.0000"), Decimal("0.0000")) and got["B"] == (3, None, None)

    x, y = [math.log(p) for p in (10, 8, 9, 5)], [math.log(q) for q in (10, 14, 15, 30)]
    mx, my = sum(x) / 4, sum(y) / 4
    sxx = sum((a - mx) ** 2 for a in x)
    slope = sum((a - mx) * (b - my) for a, b in zip(x, y)) / sxx
    error = math.sqrt(sum((b - my - slope * (a - mx)) ** 2 for a, b in zip(x, y)) / 2 / sxx)
    assert [float(v) for v in got["C"][1:]] == [round(slope, 4), round(error, 4)]


def test_days_without_sales_can_be_unusual(spark):
    calendar = spark.createDataFrame([(MONDAY + timedelta(days=d),) for d in range(35)], "date_day date")
    steady = [("o", "A", "ebay", 7 * w, q, "1") for w, q in enumerate((20, 21, 20, 0, 22)) if q]
    bulk = [("o", "B", "ebay", 2, 11, "1"), ("o", "B", "ebay", 3, 10, "1")]
    got = {tuple(r) for r in demand.unusual_sales_days(fact(spark, steady + bulk), calendar).collect()}
    assert got == {("A", MONDAY + timedelta(days=21), 0, 20.0, 1.0), ("B", MONDAY + timedelta(days=2), 11, 0.0, 0.0)}


def test_forecasts_see_earlier_periods_only(spark):
    # Periods end with day 115, so the first 4 days make up no whole period.
    rows = [("A", 0, 1000), ("A", 4, 8), ("A", 40, 4), ("A", 115, 5), ("B", 100, 7), ("C", 70, 6)]
    daily = spark.createDataFrame([(s, MONDAY + timedelta(days=d), q) for s, d, q in rows], "sku string, order_date date, units bigint")
    got = {(r.sku, r.method): (r.periods, float(r.mean_abs_error), r.best) for r in demand.forecast_backtest(daily).collect()}
    # A sold 8, 4, 0 and 5 units: forecasts 8, 4, 0; 8, 6, 4; 8, 6, 3. B has a single period.
    assert got == {
        ("A", "last"): (3, 4.333, False), ("A", "mean"): (3, 3.667, True), ("A", "smoothed"): (3, 4.0, False),
        ("C", "last"): (1, 6.0, True), ("C", "mean"): (1, 6.0, False), ("C", "smoothed"): (1, 6.0, False),
    }


def test_budget_goes_to_the_best_returns(spark):
    sold = [("A", 10, "50"), ("B", 10, "100"), ("C", 10, "50"), ("D", 10, "-5"), ("E", 10, "500")]
    velocity = spark.createDataFrame([(s, u, Decimal(m)) for s, u, m in sold], "sku string, units_lifetime bigint, net_margin_lifetime decimal(18,2)")
    products = spark.createDataFrame([(s, Decimal(1)) for s in "ABCD"] + [("E", None)], "sku string, unit_cost decimal(18,4)")
    costs = [("A", "30"), ("B", "20"), ("C", "30"), ("D", "1"), ("E", None)]
    orders = spark.createDataFrame([("x", s, 3, c and Decimal(c)) for s, c in costs], "supplier string, sku string, order_units bigint, order_cost decimal(18,2)")

    def bought(budget=None):
        rows = purchasing.plan_in_budget(orders, velocity, products, budget).orderBy("plan_rank").collect()
        assert [(r.sku, r.cumulative_cost) for r in rows] == [("B", 20), ("A", 50), ("C", 80), ("D", 81)]
        return "".join(r.sku for r in rows if r.buy)

    # Half of 81 is 40.50, so A no longer fits; a product sold at a loss is never bought.
    assert [bought(), bought(Decimal(50)), bought(Decimal(1000))] == ["B", "BA", "BAC"]


def test_units_between_counts_are_explained(spark):
    at = lambda d: MONDAY + timedelta(days=d)
    counts = spark.createDataFrame([("A", at(0), 10), ("A", at(2), None), ("A", at(3), 4), ("A", at(9), -1), ("B", at(1), 5)], "sku string, snapshot_date date, on_hand_units int")
    orders = spark.createDataFrame([(f"o{d}", at(d)) for d in range(12)], "order_id string, order_ts date")
    items = spark.createDataFrame([("o0", "A", 90), ("o1", "A", 2), ("o3", "A", 3), ("o11", "A", 70), ("o2", "Z", 1), (None, "A", 50), ("x", "A", 50)], "order_id string, sku string, quantity int")
    got = sorted(tuple(r) for r in stock.stock_reconciliation(counts, items, orders).collect())
    assert got == [("A", at(3), at(0), 10, 5, 4, -1), ("A", at(9), at(3), 4, 0, -1, -5)]


def test_withdrawn_exports_never_arrived(spark, scratch):
    def row(order, when, state, exported):
        return (order, when, "ebay", state, "US", exported, "api")

    rows = [
        row("kept", "2024-03-01T10:00:00", "TX", "2024-04-01T06:00:00+00:00"),
        row("gone", "2024-03-01T10:00:00", "TX", "2024-04-02T06:00:00+00:00"), row("gone", "2024-03-01T10:00:00", "TX", "2024-04-02T06:00:00+00:00"),
        row("changed", "2024-03-01T10:00:00", "AZ", "2024-04-02T23:59:59-01:00"), row("changed", "2024-03-01T10:00:00", "AL", "2024-04-03T01:00:00+02:00"),
        row("undated", "2024-03-01T10:00:00", None, "soon"), row(None, "2024-03-01T10:00:00", "TX", "2024-04-02T06:00:00+00:00"), row("bad", "x", "TX", "2024-04-02T06:00:00Z"),
    ]
    raw, root, day = raw_frame(spark, "orders", rows), os.path.join(scratch, "withdrawal"), date(2024, 4, 2)
    assert [tuple(r) for r in withdraw_exports(spark, {"orders": raw}, day, day, root).collect()] == [("orders", 5, 1, 1, 3)]
    left = spark.read.parquet(os.path.join(root, "raw", "order_headers.parquet"))
    table = spark.read.parquet(os.path.join(root, "clean", "orders"))
    assert sorted(map(repr, table.collect())) == sorted(map(repr, clean(left, "orders").rows.collect())) and left.count() == 3
    again = withdraw_exports(spark, {"orders": left}, day, day, os.path.join(scratch, "again")).collect()
    assert [tuple(r) for r in again] == [("orders", 0, 0, 0, 3)]
