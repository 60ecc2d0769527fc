from datetime import date
from decimal import Decimal
import hashlib

from pyspark.sql import functions as F

from tackroom.operators import reports
from tackroom.plans.warehouse import Warehouse
from tests.helpers import worked_case

D = Decimal


def test_cleaning_counts(spark):
    wh = Warehouse(spark, worked_case(spark))
    counts = {r.entity: (r.rows_in, r.rows_out, r.rows_rejected)
              for e in wh.cleaned for r in wh.cleaned[e].report().collect()}
    assert counts == {"products": (6, 5, 1), "orders": (5, 4, 1), "order_items": (11, 8, 3),
                      "inventory_snapshots": (5, 5, 0)}
    reasons = {(r.entity, r.reject_reason): r.rejected_rows
               for e in wh.cleaned for r in wh.cleaned[e].reason_counts().collect()}
    assert reasons == {("products", "bad_msrp"): 1, ("orders", "bad_order_ts"): 1,
                       ("order_items", "duplicate"): 1, ("order_items", "bad_quantity"): 1,
                       ("order_items", "bad_price"): 1}


def test_calendar(spark):
    days = Warehouse(spark, worked_case(spark)).dim_date.orderBy("date_day").collect()
    assert len(days) == 29
    assert days[0].date_day == date(2024, 3, 3) and days[0].day_of_week == 0 and days[0].year_month == "2024-03"


def test_line_fact(spark):
    fct = Warehouse(spark, worked_case(spark)).fct_orders
    got = {(r.order_id, r.sku): (r.line_gross, r.channel_fee, r.line_cost, r.line_net_margin) for r in fct.collect()}
    assert got == {
        ("o1", "A"): (D("80.00"), D("12.00"), D("32.00"), D("36.00")),
        ("o1", "B"): (D("80.00"), D("12.00"), D("32.00"), D("36.00")),
        ("o1", "E"): (D("210.00"), D("31.50"), D("84.00"), D("94.50")),
        ("o2", "A"): (D("77.00"), D("5.01"), D("32.00"), D("40.00")),
        ("o2", "D"): (D("50.00"), D("3.25"), D("20.00"), D("26.75")),
        ("o3", "C"): (D("18.00"), D("2.70"), D("12.00"), D("3.30")),
    }
    first = fct.filter((F.col("order_id") == "o1") & (F.col("sku") == "A")).first()
    assert first.order_line_key == hashlib.md5(b"o1|A|2|40.0").hexdigest()
    assert fct.filter(F.col("sku") == "B").first().discount_pct == D("0")


def test_channel_mart_and_order(spark):
    rows = Warehouse(spark, worked_case(spark)).mart_channel_performance.collect()
    assert [tuple(r) for r in rows] == [
        ("amazon", 1, 13, D("370.00"), D("55.50"), D("148.00"), D("166.50"), D("45.0")),
        ("etsy", 1, 3, D("127.00"), D("8.26"), D("52.00"), D("66.75"), D("52.6")),
        ("faire", 1, 3, D("18.00"), D("2.70"), D("12.00"), D("3.30"), D("18.3")),
    ]


def test_velocity_mart_all_risk_classes(spark):
    rows = {r.sku: r for r in Warehouse(spark, worked_case(spark)).mart_sku_velocity.collect()}
    expect = {
        "A": (2, 4, 4, D("76.00"), D("0.143"), 2, D("14.0"), "reorder_now"),
        "B": (4, 4, 4, D("36.00"), D("0.143"), 3, D("21.0"), "watch"),
        "C": (0, 0, 3, D("3.30"), D("0.000"), 9, None, "no_recent_sales"),
        "D": (0, 1, 1, D("26.75"), D("0.036"), None, None, "healthy"),
        "E": (7, 7, 7, D("94.50"), D("0.250"), 11, D("44.0"), "healthy"),
    }
    got = {s: (r.units_7d, r.units_28d, r.units_lifetime, r.net_margin_lifetime, r.avg_daily_velocity_28d,
               r.on_hand_units, r.days_of_cover, r.stockout_risk) for s, r in rows.items()}
    assert got == expect


def test_headline_reports(spark):
    wh = Warehouse(spark, worked_case(spark))
    kpi = reports.kpi_summary(wh.dim_product, wh.fct_orders, wh.mart_sku_velocity).collect()
    assert [tuple(r) for r in kpi] == [(5, 3, D("515"), D("237"), 1)]
    cats = [tuple(r) for r in reports.revenue_by_category(wh.fct_orders).collect()]
    assert cats == [("Bridles", D("260")), ("Halters", D("157")), ("Reins", D("98"))]
    watch = [r.sku for r in reports.risk_watchlist(wh.mart_sku_velocity).collect()]
    assert watch == ["A", "B"]
    assert len(reports.risk_watchlist(wh.mart_sku_velocity, []).collect()) == 5


def test_laws_on_marts(spark):
    wh = Warehouse(spark, worked_case(spark))
    for r in wh.trailing_sales.collect():
        assert r.units_7d <= r.units_28d <= r.units_lifetime
    total = wh.fct_orders.agg(F.sum("line_gross")).first()[0]
    assert wh.mart_channel_performance.agg(F.sum("gross_revenue")).first()[0] == total
