import os

from tackroom.operators.clean import clean
from tackroom.streaming.clean_stream import read_clean_table, read_quarantine, start_clean_stream
from tests.helpers import raw_frame


def _deliver(spark, folder, name, rows):
    raw_frame(spark, "order_items", rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_stream_matches_batch_in_any_arrival_order_and_restart(spark, scratch):
    arrivals = os.path.join(scratch, "arrivals")
    table, quarantine, checkpoint = (os.path.join(scratch, p) for p in ("table", "quarantine", "checkpoint"))
    early = "2025-01-02T06:00:00+00:00"
    late = "2025-01-20T06:00:00+00:00"
    deliveries = [
        [("o2", "B", "1", "10.00", "0", late, "api"), ("o1", "A", "2", "40.00", "0", late, "csv")],
        [("o1", " A ", "2", "$40.00", "0", early, "csv"), ("o3", "C", "0", "5.00", "0", early, "csv")],
        [("o1", "A", "2", "40.00", None, early, "api"), ("o2", "B", "1", "free", "0", early, "csv")],
    ]
    every_row = [r for d in deliveries for r in d]
    pattern = os.path.join(arrivals, "export-*")

    _deliver(spark, arrivals, "export-1", deliveries[0])
    start_clean_stream(spark, "order_items", pattern, table, quarantine, checkpoint, files_per_batch=1).awaitTermination()
    first = read_clean_table(spark, "order_items", table).collect()
    assert len(first) == 2

    # A restart over the same checkpoint picks up only the files that arrived since.
    _deliver(spark, arrivals, "export-2", deliveries[1])
    _deliver(spark, arrivals, "export-3", deliveries[2])
    start_clean_stream(spark, "order_items", pattern, table, quarantine, checkpoint, files_per_batch=1).awaitTermination()
    start_clean_stream(spark, "order_items", pattern, table, quarantine, checkpoint, files_per_batch=1).awaitTermination()

    streamed = sorted(map(tuple, read_clean_table(spark, "order_items", table).collect()))
    batch = sorted(map(tuple, clean(raw_frame(spark, "order_items", every_row), "order_items").rows.collect()))
    assert streamed == batch
    reasons = sorted(r.reject_reason for r in read_quarantine(spark, quarantine).collect())
    assert reasons == ["bad_price", "bad_quantity"]


def test_compaction_keeps_the_same_table(spark, scratch):
    from tackroom.streaming.clean_stream import compact_clean_table

    arrivals = os.path.join(scratch, "arrivals")
    table, base, quarantine, checkpoint = (os.path.join(scratch, p) for p in ("table", "base", "quarantine", "checkpoint"))
    pattern = os.path.join(arrivals, "export-*")
    rows = [
        [("o1", "A", "2", "40.00", "0.10", "2025-01-02T06:00:00+00:00", "csv"), ("o2", "B", "1", "9.99", "0", "2025-01-02T06:00:00+00:00", "csv")],
        [("o1", "A", "2", "$40.00", "0.05", "2025-01-03T06:00:00+00:00", "api")],
        [("o1", "A", "2", "40.0", None, "2025-01-01T06:00:00+00:00", "csv"), ("o3", "C", "3", "1.00", "0", "2025-01-04T06:00:00+00:00", "csv")],
    ]
    for i, batch in enumerate(rows[:2]):
        _deliver(spark, arrivals, f"export-{i}", batch)
    start_clean_stream(spark, "order_items", pattern, table, quarantine, checkpoint, files_per_batch=1).awaitTermination()
    assert compact_clean_table(spark, "order_items", table, base) == 1
    _deliver(spark, arrivals, "export-2", rows[2])
    start_clean_stream(spark, "order_items", pattern, table, quarantine, checkpoint, files_per_batch=1).awaitTermination()
    compacted = sorted(map(tuple, read_clean_table(spark, "order_items", table, base).collect()))
    plain = sorted(map(tuple, read_clean_table(spark, "order_items", table).collect()))
    batch = sorted(map(tuple, clean(raw_frame(spark, "order_items", [r for b in rows for r in b]), "order_items").rows.collect()))
    assert compacted == plain == batch
