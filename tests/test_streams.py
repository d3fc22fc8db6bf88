import datetime as dt
import json

from pyspark.sql import functions as F

from tillpoint.functions.codec import money
from tillpoint.operators import sales_log as SL
from tillpoint.session import new_work_dir
from tillpoint.streaming import sales_stream as SS

LOG_SCHEMA = SS.LOG_SCHEMA


def sale(sale_id, date="2024-01-15", total=10.0, qty=3):
    """A sale payload made up for the test."""
    return json.dumps({"sale_id": sale_id, "sale_date": date, "customer_id": 731, "seller_id": 48, "product_id": 916,
                       "sale_quantity": qty, "sale_total_price": total, "store_name": "Shop",
                       "store_location": "Main St", "store_city": "Town", "store_country": "Land",
                       "store_phone": "+1 555", "store_email": "shop@example.com"}).encode()


def _messages():
    # (sale_id, partition, offset, value): updates, a delete across months, a
    # re-create, a lone tombstone, a corrupt value and a future-dated row.
    return [
        (1, 0, 0, sale(1, total=1.005)), (1, 0, 3, sale(1, date="2024-02-01", total=2.5)),
        (2, 1, 0, sale(2, date="2024-01-10")), (2, 1, 1, sale(2, date="2024-03-10")), (2, 1, 2, None),
        (3, 0, 1, sale(3)), (3, 0, 4, b""), (3, 0, 6, sale(3, total=9.0, qty=1)),
        (4, 1, 3, b"null"), (5, 0, 2, sale(5)), (5, 0, 5, b"{bad"), (6, 1, 4, sale(6, date="2031-01-01")),
    ]


def _frame(spark, rows):
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(s.to_bytes(8, "big"), v, "sales", p, o, ts, 0) for s, p, o, v in rows],
                                 LOG_SCHEMA)


def _land(spark, rows, folder):
    # Later offsets land first, so the stream sees messages out of order.
    for part in ([r for r in rows if r[2] >= 3], [r for r in rows if r[2] < 3]):
        _frame(spark, part).coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stage_stream_equals_batch(spark):
    rows = _messages()
    landing = new_work_dir(spark, "landing-test")
    _land(spark, rows, landing)
    stage, ckpt = new_work_dir(spark, "stage-test"), new_work_dir(spark, "ckpt-test")
    SS.run_stage_ingest(SS.log_stream(spark, landing, max_files_per_trigger=1), stage, ckpt)
    batch = SL.stage_rows(SL.classify_messages(_frame(spark, rows)))
    assert _same(SS.read_stage(spark, stage), batch.select(*SL.STAGE_COLUMNS))
    assert sorted(r["sale_id"] for r in batch.collect()) == [1, 1, 3, 5, 6]
    # A second run over the same checkpoint adds nothing.
    SS.run_stage_ingest(SS.log_stream(spark, landing, max_files_per_trigger=1), stage, ckpt)
    assert _same(SS.read_stage(spark, stage), batch.select(*SL.STAGE_COLUMNS))


def test_running_stage_stream_picks_up_new_files(spark):
    landing, stage = new_work_dir(spark, "landing-test"), new_work_dir(spark, "stage-test")
    _frame(spark, [(1, 0, 0, sale(1))]).write.parquet(landing)
    query = SS.start_stage_ingest(SS.log_stream(spark, landing), stage, new_work_dir(spark, "ckpt-test"),
                                  every="1 second")
    try:
        query.processAllAvailable()
        _frame(spark, [(2, 0, 1, sale(2))]).write.mode("append").parquet(landing)
        query.processAllAvailable()
        assert query.isActive
        assert sorted(r["sale_id"] for r in SS.read_stage(spark, stage).collect()) == [1, 2]
    finally:
        query.stop()


def test_state_stream_equals_batch(spark):
    rows = _messages()
    landing = new_work_dir(spark, "landing-test")
    _land(spark, rows, landing)
    state, ckpt = new_work_dir(spark, "state-test"), new_work_dir(spark, "ckpt-test")
    SS.run_current_sales(SS.log_stream(spark, landing, max_files_per_trigger=1), state, ckpt)
    current = SL.current_sales(SL.classify_messages(_frame(spark, rows)))
    assert _same(SS.read_current_sales(spark, state), current)
    assert sorted(r["sale_id"] for r in current.collect()) == [1, 3, 5]
    monthly = current.groupBy(F.year("sale_date").alias("sale_year"), F.month("sale_date").alias("sale_month")).agg(
        F.sum(money(F.col("sale_total_price"), "decimal(25,2)")).cast("decimal(25,2)").alias("revenue"),
        F.sum("sale_quantity").cast("bigint").alias("quantity"), F.count(F.lit(1)).alias("sales"))
    assert _same(SS.read_live_revenue(spark, state), monthly)


def test_compacted_change_log_reads_the_same(spark):
    rows = _messages()
    landing = new_work_dir(spark, "landing-test")
    _frame(spark, rows[:6]).coalesce(1).write.mode("append").parquet(landing)
    state, ckpt = new_work_dir(spark, "state-test"), new_work_dir(spark, "ckpt-test")
    SS.run_current_sales(SS.log_stream(spark, landing), state, ckpt)
    compacted = new_work_dir(spark, "compacted-test")
    SS.compact_changes(spark, state, compacted)
    _frame(spark, rows[6:]).coalesce(1).write.mode("append").parquet(landing)
    SS.run_current_sales(SS.log_stream(spark, landing), state, ckpt)
    assert _same(SS.read_current_sales(spark, state, compacted), SS.read_current_sales(spark, state))
    assert _same(SS.read_live_revenue(spark, state, compacted), SS.read_live_revenue(spark, state))
    current = SL.current_sales(SL.classify_messages(_frame(spark, rows)))
    assert _same(SS.read_current_sales(spark, state, compacted), current)


def test_sale_changes_are_found_behind_folds(spark, monkeypatch):
    """Retractions must reach changes that lie several folds back."""
    monkeypatch.setattr(SS, "FOLD", 2)
    rows = [(1, 0, 0, sale(1, total=1.0)), (2, 0, 1, sale(2)), (1, 0, 2, sale(1, date="2024-02-01")), (2, 0, 3, None),
            (1, 0, 4, sale(1, date="2024-03-01", total=7.0))]
    state = new_work_dir(spark, "state-test")
    for number, row in enumerate(rows):
        SS.write_changes_batch(_frame(spark, [row]), number, state)
    SS.write_changes_batch(_frame(spark, rows[-1:]), len(rows) - 1, state)  # as after a crash
    assert SS._blocks(5) == ["folds/0-4", "changes/_batch=4"]
    assert [tuple(r) for r in SS.read_live_revenue(spark, state).collect()] == [(2024, 3, 7, 3, 1)]
    assert [(r["sale_id"], r["offset"]) for r in SS.read_current_sales(spark, state).collect()] == [(1, 4)]
