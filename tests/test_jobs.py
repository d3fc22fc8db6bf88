import datetime as dt

from pyspark.sql import functions as F

from tillpoint.operators import warehouse as W
from tillpoint.plans import extracts, logs, reporting
from tillpoint.plans.storage import read_stored
from tillpoint.plans.warehouse_load import load_warehouse
from tillpoint.session import new_work_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reload_keeps_ids_and_refresh_is_repeatable(spark, small_dir):
    wdir = new_work_dir(spark, "warehouse-test")
    load_warehouse(spark, small_dir, wdir)
    first = {t: spark.createDataFrame(read_stored(spark, wdir, t).collect(), read_stored(spark, wdir, t).schema)
             for t in ("dim_store", "product_categories", "fact_sales")}
    load_warehouse(spark, small_dir, wdir)
    for t, df in first.items():
        assert _same(df, read_stored(spark, wdir, t)), t
    stores = read_stored(spark, wdir, "dim_store")
    assert stores.where("store_id <= 0").count() == 0
    assert stores.select("store_id").distinct().count() == stores.count()
    for t in W.WAREHOUSE_TABLES:
        df = read_stored(spark, wdir, t)
        assert df.where(" OR ".join(f"`{c}` IS NULL" for c in df.columns)).count() == 0, t

    mdir = new_work_dir(spark, "marts-test")
    a = reporting.refresh_marts(spark, wdir, mdir).collect()
    b = reporting.refresh_marts(spark, wdir, mdir).collect()
    assert sorted(a) == sorted(b)
    fact_total = read_stored(spark, wdir, "fact_sales").agg(F.sum("total_amount")).first()[0]
    assert {r["mart_name"]: r["total_revenue"] for r in a}["sales_by_time"] == fact_total


def test_stage_compaction_is_idempotent(spark, small_dir):
    stage = new_work_dir(spark, "stage-test")
    logs.write_stage(logs.decoded_log(spark, small_dir), stage)
    first_dir = new_work_dir(spark, "stage-once")
    once = logs.compact_stage(spark, stage, first_dir)
    twice = logs.compact_stage(spark, first_dir, new_work_dir(spark, "stage-twice"))
    assert _same(once, logs.read_stage(spark, stage))
    assert _same(once, twice)
    assert once.join(logs.read_stage(spark, stage).select("partition", "offset"),
                     ["partition", "offset"], "left_anti").count() == 0


def test_empty_extract_leaves_previous_totals(spark, small_dir):
    target = new_work_dir(spark, "extract-test")
    totals, written = extracts.refresh_category_totals(spark, small_dir, "relational", target, "totals")
    assert written
    before = read_stored(spark, target, "totals").collect()
    _, written_again = extracts.refresh_category_totals(spark, small_dir, "relational", target, "totals",
                                                        as_of=dt.date(2100, 1, 1))
    assert not written_again
    assert sorted(read_stored(spark, target, "totals").collect()) == sorted(before)
