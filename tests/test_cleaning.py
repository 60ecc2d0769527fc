from decimal import Decimal

from pyspark.sql import functions as F

from tackroom.operators.clean import clean
from tackroom.operators.defects import items_as_text, orders_as_text
from tests.helpers import raw_frame, worked_case


def test_valid_row_wins_over_invalid_twin(spark):
    raw = raw_frame(spark, "products", [
        ("P1", "Hay Nets", "HNT", "Net", "Sage", "M", "0", "5.00"),
        ("P1", "Hay Nets", "HNT", "Net", "Sage", "M", "12.00", "5.00"),
        ("P1 ", "Hay Nets", "HNT", "Net", "Sage", "M", "-1.00", "5.00"),
        (None, "Hay Nets", "HNT", "Net", "Sage", "M", "12.00", "5.00"),
        (None, "Hay Nets", "HNT", "Net", "Sage", "M", "12.00", "5.00"),
    ])
    result = clean(raw, "products")
    rows = result.rows.collect()
    assert [(r.sku, r.msrp) for r in rows] == [("P1", Decimal("12.0000"))]
    reasons = sorted((r.reject_reason) for r in result.rejects.collect())
    assert reasons == ["bad_msrp", "bad_msrp", "missing_sku", "missing_sku"]


def test_winner_order_nulls_last(spark):
    raw = raw_frame(spark, "orders", [
        ("o1", "2025-01-02 10:00:00", "etsy", "TX", "US", "2025-01-03T06:00:00+00:00", "csv"),
        ("o1", "2025-01-02 10:00:00", "etsy", None, "US", "2025-01-02T06:00:00+00:00", "csv"),
        ("o1", "2025-01-02 10:00:00", "etsy", "tx", "US", "2025-01-04T06:00:00+00:00", "api"),
    ])
    rows = clean(raw, "orders").rows.collect()
    assert [(r.customer_state, r._source) for r in rows] == [("TX", "csv")]


def test_padded_inventory_twin_joins_its_row(spark):
    raw = raw_frame(spark, "inventory_snapshots", [
        ("2025-03-02", "SPD-1", "7", "5"),
        ("2025-03-02", " SPD-1", "4", "5"),
        ("2025/03/02", "SPD-1", "4", "5"),
        ("2025-03-03", "SPD-1", None, None),
    ])
    result = clean(raw, "inventory_snapshots")
    rows = sorted((str(r.snapshot_date), r.sku, r.on_hand_units) for r in result.rows.collect())
    assert rows == [("2025-03-02", "SPD-1", 4), ("2025-03-03", "SPD-1", None)]
    assert sorted(r.reject_reason for r in result.rejects.collect()) == ["bad_date", "duplicate"]


def test_exact_copies_keep_one_and_reject_the_rest(spark):
    line = ("o1", "SKU", "2", "10.00", "0")
    result = clean(raw_frame(spark, "order_items", [line] * 5), "order_items")
    assert result.rows.count() == 1
    assert [r.reject_reason for r in result.rejects.collect()] == ["duplicate"] * 4


def test_in_equals_out_plus_rejected_and_partitioning(spark):
    raw = worked_case(spark)
    for entity, frame in raw.items():
        base = clean(frame, entity)
        n_in, n_out, n_rej = frame.count(), base.rows.count(), base.rejects.count()
        assert n_in == n_out + n_rej, entity
        spread = clean(frame.repartition(7).orderBy(F.rand(3)), entity)
        assert sorted(map(tuple, spread.rows.collect())) == sorted(map(tuple, base.rows.collect())), entity


def test_cleaning_clean_output_rejects_nothing(spark):
    raw = worked_case(spark)
    items = clean(raw["order_items"], "order_items").rows
    again = clean(items_as_text(items), "order_items")
    assert again.rejects.count() == 0
    assert sorted(map(tuple, again.rows.collect())) == sorted(map(tuple, items.collect()))
    orders = clean(raw["orders"], "orders").rows
    assert clean(orders_as_text(orders), "orders").rejects.count() == 0


def test_cleaning_is_idempotent_for_every_entity(spark, data_dir):
    from tackroom.sources.exports import clean_as_export, read_raw_tables

    raw = read_raw_tables(spark, f"{data_dir}/odd")
    for entity, frame in raw.items():
        first = clean(frame, entity).rows
        second = clean(clean_as_export(first, entity), entity)
        assert second.rejects.count() == 0, entity
        assert sorted(map(tuple, second.rows.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr), entity
