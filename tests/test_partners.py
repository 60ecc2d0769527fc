"""Fee statements, supplier terms, baskets and month closes on small hand-worked rows."""

import os
from datetime import date
from decimal import Decimal

from tackroom.operators import baskets, billing, purchasing, restatement
from tackroom.operators.clean import clean
from tests.helpers import raw_frame

EARLY, LATE = "2025-02-01T06:00:00+00:00", "2025-02-09T06:00:00+00:00"


def test_statements_keep_the_last_delivery_and_name_what_is_unusable(spark):
    # Made-up statements: a correction, an exact copy, a credit and four faulty rows.
    rows = [
        ("S1", "2025-01", " Etsy ", "$1,049.215", EARLY), ("S1", "2025-01", "etsy", "900", LATE), ("S1", "2025-01", "etsy", "900", LATE),
        ("S1-CR", "2025-01", "etsy", "-35.785", EARLY), (None, "2025-01", "etsy", "1", EARLY), ("S2", "2025-01", None, "1", EARLY),
        ("S3", "2025-01", "etsy", "pending", EARLY), ("S4", "2025/01", "etsy", "1", EARLY), ("S5", None, "etsy", "1", EARLY),
    ]
    tagged = billing.tag_statements(
        spark.createDataFrame(rows, "statement_id string, statement_month string, channel string, fee_amount string, _extracted_at string")
    )
    reasons = sorted(r.reject_reason for r in tagged.collect() if r.reject_reason)
    assert reasons == ["bad_amount", "bad_month", "bad_month", "missing_channel", "missing_statement_id"]
    fct = spark.createDataFrame([(date(2025, 1, 3), "ebay", Decimal("5.00"))], "order_date date, channel string, channel_fee decimal(18,2)")
    found = {(r.year_month, r.channel): r[2:] for r in billing.reconcile_fees(fct, billing.current_statements(tagged)).collect()}
    assert found == {("2025-01", "etsy"): (2, None, Decimal("864.21"), None), ("2025-01", "ebay"): (0, Decimal("5.00"), None, None)}


def test_newest_usable_terms_win_and_ties_take_the_shortest_lead_time(spark):
    rows = [
        (" A ", "S1", "5", EARLY), ("A", "S3", "9", LATE), ("A", "S2", "9", LATE), ("A", "S0", "10", LATE), ("A", "S0", "0", LATE),
        ("B", None, "5", LATE), (None, "S1", "5", LATE), ("C", "S1", "21 days", LATE), ("D", "S1", "99999999999", LATE),
    ]
    terms = purchasing.supplier_terms(spark.createDataFrame(rows, "sku string, supplier string, lead_time_days string, _extracted_at string"))
    assert [tuple(r) for r in terms.collect()] == [("A", "S2", 9)]


def test_one_purchase_order_per_supplier(spark, scratch):
    orders = spark.createDataFrame([("S1", "A", 1), ("S1", "B", 2), ("7", "C", 3), (None, "D", 4), ("", "E", 5)], "supplier string, sku string, order_units int")
    path = os.path.join(scratch, "orders")
    written = purchasing.write_purchase_orders(orders, path)
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, orders.collect()), key=repr)
    folders = {f.partition("=")[2] for f in os.listdir(path) if "=" in f}
    assert folders == {"S1", "7", "unassigned"}


def test_repeated_lines_count_once_in_a_basket(spark):
    lines = [("o1", "A"), ("o1", "A"), ("o1", "B"), ("o2", "B"), ("o2", "A"), ("o3", "A"), ("o4", "C")]
    pairs = baskets.bought_together(spark.createDataFrame(lines, "order_id string, sku string")).collect()
    assert [tuple(r) for r in pairs] == [("A", "B", 2, 3, 2, 2 * 4 / 6)]


def test_late_lines_and_orders_change_a_closed_month(spark):
    headers = [("o1", "2025-01-31 10:00:00", "etsy", None, "US", EARLY, "csv"), ("o2", "2025-01-05 10:00:00", "etsy", None, "US", LATE, "csv"),
               ("o3", "2025-01-06 10:00:00", "etsy", None, "US", "soon", "csv")]
    lines = [("o1", "A", "1", "10", "0", EARLY, "csv"), ("o1", "A", "2", "10", "0", LATE, "csv"), ("o2", "A", "1", "5", "0", EARLY, "csv"),
             ("o3", "A", "1", "1", "0", EARLY, "csv")]
    products = spark.createDataFrame([("A",)], "sku string")
    closing = restatement.closing_lines(
        clean(raw_frame(spark, "orders", headers), "orders"), clean(raw_frame(spark, "order_items", lines), "order_items"), products
    )
    final = [(date(2025, 1, 31), "etsy", "o1", Decimal(30)), (date(2025, 1, 5), "etsy", "o2", Decimal(5)), (date(2025, 1, 6), "etsy", "o3", Decimal(1))]
    fct = spark.createDataFrame(final, "order_date date, channel string, order_id string, line_gross decimal(18,2)")
    row, = restatement.month_close_restatement(closing, fct).collect()
    assert tuple(row) == ("2025-01", "etsy", 1, 3, Decimal(10), Decimal(36), Decimal(26))
