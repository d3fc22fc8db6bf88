"""Repaired log messages land once, and a refresh after requests adds up."""

from test_sales_log import log_df, sale
from tillpoint.operators import sales_log as SL
from tillpoint.plans import logs


def test_first_usable_repair_lands_once(spark, tmp_path):
    log = log_df(spark, [(1, 0, 0, b"{bad"), (2, 0, 1, sale(2)), (2, 0, 2, b"{bad"), (3, 0, 3, b"{bad"),
                         (4, 1, 0, b"{bad"), (4, 1, 1, None)])
    stage, first, second = (str(tmp_path / n) for n in ("stage", "first", "second"))
    logs.write_stage(SL.classify_messages(log), stage)
    # Made up: a useless repair before two sound ones, a deletion, one of a sound message, one unknown.
    repairs = spark.createDataFrame(
        [(10, 0, 0, b"still bad"), (11, 0, 0, sale(9, total=5.0)), (12, 0, 0, sale(1, total=6.0)), (13, 0, 2, None),
         (14, 0, 1, sale(2, total=1.0)), (15, 7, 7, sale(7)), (16, 1, 0, sale(4))],
        "repair_id bigint, partition int, offset bigint, value binary")
    got = logs.replay_quarantine(spark, stage, repairs, first)
    rows = [(r["sale_id"], r["sale_total_price"], r["repair_id"]) for r in got.collect()]
    assert rows == [(1, 5.0, 11)]
    assert [r["offset"] for r in spark.read.parquet(f"{first}/quarantine").collect()] == [3]
    again = logs.replay_quarantine(spark, first, repairs, second)
    assert again.collect() == got.collect() and spark.read.parquet(f"{second}/landed").count() == 0
