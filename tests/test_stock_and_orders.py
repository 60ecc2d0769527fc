"""As-of joins, spells without stock, twin products, categories and overdue orders on small rows."""

import os
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tackroom.operators import categories, stock, twins
from tackroom.operators.asof import join_last_before
from tackroom.streaming import overdue
from tests.helpers import raw_frame

START = date(2024, 11, 20)


def day(k):
    return START + timedelta(days=k)


def test_last_row_before_equals_a_search(spark):
    draw = random.Random(4)
    left = [(draw.choice(["a", "b", "c", None]), day(draw.randint(0, 120)), k) for k in range(400)] + [("a", None, -1)]
    right = [(draw.choice(["a", "a", "b", None]), day(draw.randint(0, 120)), draw.choice([None, 1, 2])) for _ in range(30)]

    def last_before(key, when):
        rows = [(d, -1 if v is None else v) for k, d, v in right if None not in (key, when) and k == key and d < when]
        return max(rows, default=(None, None))

    got = join_last_before(
        spark.createDataFrame(left, "key string, day date, id int"), spark.createDataFrame(right, "key string, seen date, n int"), "key", "day", "seen", ["n"]
    )
    found = {r.id: (r.seen, -1 if r.seen and r.n is None else r.n) for r in got.collect()}
    assert len(found) == got.count() == 401 and found == {i: last_before(k, d) for k, d, i in left}


def inventory(spark, counts):
    rows = [("A", day(k), n, n is not None and n < 3) for k, n in counts.items()]
    return spark.createDataFrame(rows, "sku string, snapshot_date date, on_hand_units int, below_reorder_point boolean")


def test_spells_end_with_a_missing_day_or_count(spark):
    counts = inventory(spark, {0: 0, 1: -2, 2: None, 3: 0, 5: 0, 6: 0, 7: 0, 8: 4})
    assert [tuple(r) for r in stock.stockout_days(counts).collect()] == [("A", day(0), day(8), 8, 6, 6, 3)]
    sold = [("A", day(-29), 50, 5), ("A", day(-28), 7, 70), ("A", day(-1), 7, 71), ("A", day(1), 1, 10), ("A", day(4), 28, 28), ("B", day(0), 9, 9)]
    fct = spark.createDataFrame([(s, d, q, Decimal(g)) for s, d, q, g in sold], "sku string, order_date date, quantity int, line_gross decimal(18,2)")
    got = [tuple(r)[1:] for r in stock.lost_sales(fct, counts).orderBy("out_from").collect()]
    # 2 days at 14 units in 28 days, less the unit sold; then 15 units, and 43 in the 28 days before day 5.
    assert got == [
        (day(0), day(1), 2, 14, 1, Decimal("0.00"), Decimal("0.00")),
        (day(3), day(3), 1, 8, 0, Decimal("0.29"), Decimal("2.89")),
        (day(5), day(7), 3, 36, 0, Decimal("3.86"), Decimal("11.68")),
    ]


def test_a_days_own_count_does_not_serve(spark):
    lines = spark.createDataFrame([("o1", "A", 3, 1, day(2)), ("o2", "A", 1, 1, day(0)), ("o3", "A", 3, 1, day(90))], "order_id string, sku string, quantity int, unit_price int, order_date date")
    got = stock.stock_at_sale(lines, inventory(spark, {0: 2, 1: None, 2: 9})).orderBy("order_id").collect()
    assert [tuple(r)[5:] for r in got] == [(day(0), 2, 2, True), (None, None, None, None), (day(2), 9, 88, False)]


def test_twins_equal_all_pairs(spark):
    draw = random.Random(8)
    titles = [" ".join(draw.choices(["Halter", "rope", "Größe", "XL", "red", "blue", "cotton", "8ft", "soft"], k=draw.randint(1, 9))) for _ in range(120)]
    titles += ["Crème-Halter, 5°", "5 CRÈME halter", None, "--", "", "x" * 5000, "x" * 5000]
    products = [(f"S{k:03d}", t) for k, t in enumerate(titles)]

    def words(title):
        return set("".join(c.lower() if c.isalnum() else " " for c in title or "").split())

    expected = set()
    for i, (a, left) in enumerate(products):
        for b, right in products[i + 1 :]:
            both, either = words(left) & words(right), words(left) | words(right)
            if both and 5 * len(both) >= 4 * len(either):
                expected.add((a, b, left, right, len(both) / len(either)))
    got = [tuple(r) for r in twins.twin_products(spark.createDataFrame(products, "sku string, title string")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_categories_and_their_margins(spark):
    accepted = spark.createDataFrame([("Reins", "REI", "horse"), ("Leads", "LEA", "dog"), ("Bowls", "LEA", "dog")], "category string, product_line string, department string")
    products = [("A", "Reins", "LEA"), ("B", " reins", "LEA"), ("C", None, "lea "), ("D", "Misc", None)]
    conformed = categories.conform_categories(spark.createDataFrame(products, "sku string, category string, product_line string"), accepted)
    assert sorted(tuple(r)[2:] for r in conformed.collect() if r.new_category) == [("Bowls", "dog", "line"), ("Reins", "horse", "kept"), ("Reins", "horse", "spelling")]
    lines = [("o1", "A", 1, 10, 5), ("o1", "A", 2, 10, None), ("o1", "B", 1, 10, 1), ("o2", "C", 1, 20, -3), ("o1", "D", 1, 0, 0)]
    fct = spark.createDataFrame(
        [(o, s, q, Decimal(g), None if m is None else Decimal(m)) for o, s, q, g, m in lines],
        "order_id string, sku string, quantity int, line_gross decimal(18,2), line_net_margin decimal(18,2)",
    )
    got = {tuple(r)[:4]: tuple(r)[4:] for r in categories.margin_hierarchy(fct, conformed).collect()}
    assert len(got) == 1 + 3 + 3 + 4
    assert got["total", None, None, None] == (2, 6, Decimal(50), Decimal(3), Decimal("6.0"))
    assert got["category", "horse", "Reins", None] == (1, 4, Decimal(30), Decimal(6), Decimal("20.0"))
    assert got["product", "unassigned", "unassigned", "D"] == (1, 1, Decimal(0), Decimal(0), None)


def test_margins_copy_no_order_for_every_level(spark, capsys):
    fct = spark.createDataFrame([], "order_id string, sku string, quantity int, line_gross decimal(18,2), line_net_margin decimal(18,2)")
    places = spark.createDataFrame([], "sku string, new_category string, department string")
    margins = categories.margin_hierarchy(fct, places)
    assert margins.count() == 0
    margins.explain("simple")
    copies = [line for line in capsys.readouterr().out.splitlines() if "Expand" in line]
    assert not any("order_id" in line for line in copies)


def deliver(spark, folder, entity, name, rows):
    width = {"orders": 5, "order_items": 5}[entity]
    full = [(order, *[None] * (width - 1), at, "api") for order, at in rows]
    raw_frame(spark, entity, full).coalesce(1).write.parquet(os.path.join(folder, f"{entity}-{name}"))


def test_overdue_orders_follow_what_arrives(spark, scratch):
    root, patterns = os.path.join(scratch, "watch"), {e: os.path.join(scratch, f"{e}-*") for e in overdue.EARLIEST}
    deliver(spark, scratch, "orders", 1, [("late", "2025-01-02T06:00:00+00:00"), ("late", "2025-01-05T06:00:00+00:00"), ("paid", "2025-01-02T08:00:00+02:00"),
                                          ("new", "2025-01-03T06:00:01+00:00"), (None, "2025-03-01T00:00:00+00:00"), ("odd", "soon")])
    deliver(spark, scratch, "order_items", 1, [("paid", "2025-01-09T06:00:00Z"), ("late", "2025-01-09T06:00:00.5+00:00"), ("x", "2025-01-10T06:00:01+00:00")])

    def watch():
        overdue.watch_deliveries(spark, patterns, root, files_per_batch=1)
        return sorted(map(tuple, overdue.write_overdue_orders(spark, root).collect()))

    late = ("late", datetime(2025, 1, 2, 6))
    assert watch() == [late] == watch()
    # A later file moves time on, delivers an order again and brings a line that was early after all.
    deliver(spark, scratch, "orders", 2, [("late", "2025-01-02T06:00:00+00:00"), ("early", "2024-12-31T23:59:59.25+00:00"), ("now", "2025-01-11T06:00:00+00:00")])
    assert watch() == [("early", datetime(2024, 12, 31, 23, 59, 59, 250000)), late, ("new", datetime(2025, 1, 3, 6, 0, 1))]
    deliver(spark, scratch, "order_items", 2, [("late", "2024-12-24T06:00:00+00:00")])
    assert [order for order, _ in watch()] == ["early", "new"]
