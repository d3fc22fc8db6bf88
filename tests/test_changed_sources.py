"""Jobs see what arrived since their last run, and keep what they gave out."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from test_sales_log import log_df, sale
from tillpoint.functions.codec import avg2, decode_key, money
from tillpoint.operators import sales_log as SL
from tillpoint.plans import daily, logs
from tillpoint.sources.tables import read_table
from tillpoint.plans.storage import read_stored
from tillpoint.plans.warehouse_load import REJECTS, load_warehouse, stage_sources, upsert_fact


@pytest.fixture()
def source(small_dir, tmp_path):
    for name in ("customers", "sellers", "products", "product_key_map"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), tmp_path)
    return str(tmp_path)


def test_new_messages_and_large_totals(spark, source):
    path = f"{source}/sale_log.parquet"
    log_df(spark, [(1, 0, 0, sale(1))]).write.parquet(path)
    assert logs.current_sales(spark, source).count() == 1
    log_df(spark, [(2, 0, 1, sale(2, total=123456789.5))]).write.mode("append").parquet(path)
    assert logs.current_sales(spark, source).count() == 2
    load_warehouse(spark, source, f"{source}/warehouse")
    assert [r["sale_id"] for r in read_stored(spark, f"{source}/warehouse", "fact_sales").collect()] == [1]
    rejects = read_stored(spark, f"{source}/warehouse", REJECTS).collect()
    assert [(r["sale_id"], r["sale_total_price"]) for r in rejects] == [(2, 123456789.5)]


def test_decoded_log_keeps_the_bytes_of_corrupt_messages_only(spark, source):
    # The second message is made up: no JSON, as a producer that was cut off might leave it.
    log_df(spark, [(1, 0, 0, sale(1)), (2, 0, 1, b"{bad"), (3, 0, 2, None)]).write.parquet(f"{source}/sale_log.parquet")
    kept = {r["offset"]: r["value"] for r in logs.decoded_log(spark, source).collect()}
    assert kept == {0: None, 1: b"{bad", 2: None}
    assert [bytes(r["value"]) for r in logs.sale_log_quarantine(spark, source).collect()] == [b"{bad"]


def test_live_ids_are_those_of_the_current_sales(spark):
    log = SL.classify_messages(log_df(spark, [
        (1, 0, 0, sale(1)), (2, 0, 1, sale(2)), (2, 0, 2, None), (3, 1, 0, None), (3, 1, 1, sale(3)),
        (1, 0, 3, b"{bad"), (4, 1, 2, None)]))  # made-up messages, one of them no JSON
    live = sorted(r["sale_id"] for r in SL.live_ids(log).collect())
    assert live == [1, 3] == sorted(r["sale_id"] for r in SL.current_sales(log).collect())


def test_a_load_takes_the_sources_at_hand(spark, source):
    path, warehouse = f"{source}/sale_log.parquet", f"{source}/warehouse"
    log_df(spark, [(1, 0, 0, sale(1))]).write.parquet(path)
    sources = stage_sources(spark, source, warehouse)
    log_df(spark, [(2, 0, 1, sale(2))]).write.mode("append").parquet(path)
    load_warehouse(spark, source, warehouse, sources=sources)
    assert [r["sale_id"] for r in read_stored(spark, warehouse, "fact_sales").collect()] == [1]


def test_merge_adds_new_stores_and_rejects(spark, source):
    path = f"{source}/sale_log.parquet"
    warehouse = f"{source}/warehouse"
    log_df(spark, [(1, 0, 0, sale(1)), (2, 0, 1, sale(2))]).write.parquet(path)
    load_warehouse(spark, source, warehouse)
    # Made-up changes: a sale in a new store, a deleted sale, a total that is too large.
    opened = json.dumps(json.loads(sale(3)) | {"store_name": "Harbour Kiosk"}).encode()
    log_df(spark, [(3, 0, 2, opened), (2, 0, 3, None), (4, 0, 4, sale(4, total=123456789.5))]).write.mode(
        "append").parquet(path)
    key_map = read_table(spark, source, "product_key_map")
    fact = upsert_fact(spark, logs.decoded_log(spark, source), warehouse, key_map)
    stores = read_stored(spark, warehouse, "dim_store")
    named = {r["sale_id"]: r["store_name"] for r in fact.join(stores, "store_id").collect()}
    assert named == {1: json.loads(sale(1))["store_name"], 3: "Harbour Kiosk"}
    assert read_stored(spark, warehouse, "store_info").count() == stores.count() == 2
    rejects = read_stored(spark, warehouse, REJECTS).collect()
    assert [r["sale_id"] for r in rejects] == [4]

    for _ in range(2):
        audit = {r["table_name"]: (r["rows_read"], r["rows_written"])
                 for r in daily.export_warehouse(spark, warehouse, f"{source}/target").collect()}
    assert len(audit) == 13 and audit["fact_sales"] == (2, 2) and all(a == b for a, b in audit.values())
    assert spark.read.parquet(f"{source}/target/sales.fact_sales").count() == 4


def test_cents_averages_and_long_keys(spark):
    row = spark.range(1).select(
        money(F.lit(10.004999999999999)).alias("a"), money(F.lit(-0.005)).alias("b"), money(F.lit(1e9)).alias("c"),
        avg2(F.lit(299_999_999), F.lit(3_000_000)).alias("d"), avg2(F.lit(-199), F.lit(2)).alias("e"),
        decode_key(F.lit(b"\x01" * 9)).alias("f"), decode_key(F.lit(b"\x00\x01\x00")).alias("g")).first()
    assert [str(v) for v in row] == ["10.00", "-0.01", "None", "0.99", "-0.99", "None", "256"]


def test_only_one_whole_object_with_plain_numbers_is_a_sale(spark):
    # Made-up payloads: text after the object, two objects, a repeated key, odd numbers.
    body = sale(1).decode()
    cases = [(body, "row"), (body + " xyz", "corrupt"), (body + body, "corrupt"), (body + "," + body, "corrupt"),
             (body[:-1] + ', "sale_quantity": 9}', "row"), (json.dumps(json.loads(body) | {"sale_total_price": "NaN"}), "corrupt"),
             (json.dumps(json.loads(body) | {"sale_total_price": "12.5f"}), "corrupt"),
             (json.dumps(json.loads(body) | {"sale_total_price": "12.5"}), "row"),
             (json.dumps(json.loads(body) | {"sale_quantity": 3.0000000001}), "corrupt")]
    log = log_df(spark, [(1, 0, i, text.encode()) for i, (text, _) in enumerate(cases)])
    got = {r["offset"]: r["kind"] for r in SL.classify_messages(log).collect()}
    assert [got[i] for i in range(len(cases))] == [kind for _, kind in cases]
