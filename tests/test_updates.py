"""Jobs that follow new messages instead of starting over, against full rebuilds."""

import datetime as dt
import json
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from test_marts import fact, wh
from test_sales_log import log_df, sale
from tillpoint.operators import marts as M
from tillpoint.plans import logs, storage
from tillpoint.plans.reporting import flat_sales, refresh_marts, update_marts
from tillpoint.plans.warehouse_load import OFFSETS, load_warehouse, upsert_fact
from tillpoint.session import new_work_dir
from tillpoint.sources.tables import read_table


@pytest.fixture()
def source(small_dir, tmp_path):
    for name in ("customers", "sellers", "products", "product_key_map"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), tmp_path)
    return str(tmp_path)


def changed(n, **fields):
    """A made-up sale with other fields."""
    return json.dumps(json.loads(sale(n)) | fields).encode()


def rows(df):
    return sorted(map(str, df.collect()))


def test_each_message_is_decoded_once(spark, source, monkeypatch):
    path, decoded = f"{source}/sale_log.parquet", []
    classify = logs.SL.classify_messages
    monkeypatch.setattr(logs.SL, "classify_messages", lambda df: decoded.append(df.count()) or classify(df))
    monkeypatch.setattr(logs, "MOST_BATCHES", 2)
    log_df(spark, [(1, 0, 0, sale(1)), (2, 1, 0, sale(2))]).write.parquet(path)
    for known in (2, 2, 3, 5, 6):
        new = {3: [(1, 0, 1, None)], 5: [(3, 0, 2, sale(3)), (4, 7, 0, b"no sale")], 6: [(5, 1, 1, sale(5))]}.get(known)
        if new:
            log_df(spark, new).write.mode("append").parquet(path)
        assert logs.decoded_log(spark, source).count() == known
    assert decoded == [2, 1, 2, 1]
    assert {r["sale_id"] for r in logs.current_sales(spark, source).collect()} == {2, 3, 5}
    # Another log in its place, whose offsets look familiar.
    log_df(spark, [(9, 0, i, sale(9)) for i in range(4)] + [(8, 1, 1, sale(8)), (7, 7, 0, None)]).write.mode("overwrite").parquet(path)
    assert {r["sale_id"] for r in logs.current_sales(spark, source).collect()} == {8, 9}


def test_keys_that_are_no_sale_id_are_set_aside(spark):
    first = log_df(spark, [(1, 0, 0, sale(1)), (1, 0, 1, sale(1) + b',"end of the value"] more')]).collect()
    # Made-up keys beyond a 64-bit id, with a sale and with none.
    odd = [(key, value, "sales", 0, 9, *tuple(first[0])[5:]) for key, value in ((b"\xff" * 8, sale(2)), (b"\x01" * 9, None))]
    got = logs.SL.classify_messages(spark.createDataFrame([*first, *odd], "key binary, value binary, topic string, "
                                                          "partition int, offset bigint, timestamp timestamp, timestampType int"))
    assert sorted((r["kind"], r["reason"]) for r in got.collect() if r["reason"]) == [
        ("corrupt", "invalid json"), ("corrupt", "key is no sale id"), ("corrupt", "key is no sale id")]


def test_marts_follow_a_merge(spark, source):
    path, warehouse, marts = f"{source}/sale_log.parquet", f"{source}/warehouse", f"{source}/marts"
    products = [r[0] for r in read_table(spark, source, "product_key_map").select("product_id").limit(3).collect()]
    first = [(i, 0, i, changed(i, product_id=products[i % 3], customer_id=i % 4 + 1)) for i in range(1, 12)]
    log_df(spark, first).write.parquet(path)
    load_warehouse(spark, source, warehouse)
    refresh_marts(spark, warehouse, marts)
    update_marts(spark, warehouse, marts)
    # Made-up changes: a new store, a sale that moves to another month and store, deletes, a resend.
    late = [(20, 0, 20, changed(20, store_name="Harbour Kiosk")), (2, 0, 21, changed(2, sale_date="2023-02-03", store_phone="+1")),
            (3, 0, 22, None), (4, 0, 23, first[3][3]), (5, 0, 24, changed(5, sale_total_price=0.5, customer_id=999_999))]
    log_df(spark, late).write.mode("append").parquet(path)
    key_map = read_table(spark, source, "product_key_map")
    for again in (False, True):
        upsert_fact(spark, logs.decoded_log(spark, source), warehouse, key_map)
        moved = {r["mart_name"]: r for r in update_marts(spark, warehouse, marts).collect()}
        for r in moved.values():
            assert r["rows_after"] == r["rows_before"] + r["added"] - r["removed"]
            assert not again or (r["added"], r["removed"], r["changed"]) == (0, 0, 0)
    load_warehouse(spark, source, f"{source}/rebuilt")
    refresh_marts(spark, f"{source}/rebuilt", f"{source}/rebuilt-marts")
    for name in M.MART_NAMES:
        assert rows(storage.read_stored(spark, marts, name)) == rows(storage.read_stored(spark, f"{source}/rebuilt-marts", name)), name
    for name in ("fact_sales", "dim_store", "store_info", OFFSETS):
        assert rows(storage.read_stored(spark, warehouse, name)) == rows(storage.read_stored(spark, f"{source}/rebuilt", name)), name

    flat = flat_sales(spark, source)
    assert tuple(flat.columns) == M.FLAT_COLUMNS and flat.count() == 11
    assert flat.where(" or ".join(f"{c} is null" for c in flat.columns)).count() == 0
    total = storage.read_stored(spark, warehouse, "fact_sales").agg(F.sum("total_amount")).first()[0]
    assert flat.agg(F.sum("total_amount")).first()[0] == total


def test_a_merge_that_stops_leaves_the_old_tables(spark, monkeypatch):
    root = new_work_dir(spark, "versions")
    storage.replace_tables({"a": spark.range(1), "b": spark.range(1)}, root)
    write = storage.write_table

    def stop(df, folder, name, *more):
        if name == "b":
            raise RuntimeError("made up for the test")
        return write(df, folder, name, *more)

    monkeypatch.setattr(storage, "write_table", stop)
    with pytest.raises(RuntimeError):
        storage.replace_tables({"a": spark.range(9), "b": spark.range(9)}, root)
    monkeypatch.undo()
    assert [df.count() for df in storage.read_all_stored(spark, root, "ab").values()] == [1, 1]
    storage.replace_table(storage.read_stored(spark, root, "a").union(spark.range(5)), root, "a")
    assert [df.count() for df in storage.read_all_stored(spark, root, "ab").values()] == [6, 1]


def test_flat_sales_of_known_and_unknown_members(spark):
    day = dt.date(1970, 1, 1)
    w = wh(spark, fact_sales=[fact(1, 1, "2.50"), fact(2, 9, "1.00", customer_id=7, store_id=7, supplier_id=7)],
           dim_customer=[(1, "Ann", "Lee", 30)], customer_contact_info=[(1, "a@b.cd", "X", "9")],
           customer_pet_info=[(1, "cat", "Tom", "tabby")], dim_seller=[(1, "Bo", "Ek")],
           seller_contact_info=[(1, "b@b.cd", "Y", "8")], dim_store=[(1, "Shop", "Pier", "Town")],
           store_info=[(1, "ST", "Z", "+1", "s@b.cd")], dim_supplier=[(1, "Cy", "City", "Road 1")],
           supplier_info=[(1, "c@b.cd", "+2", "W")], product_categories=[(5, "Toys")],
           dim_products=[(1, "Ball", 1.5, 5, "Dogs", 0.5, "red", "S", "felt", "Brand", "round")],
           product_statistics=[(1, 4.5, 12, dt.date(2024, 1, 2), dt.date(2025, 1, 2))])
    got = {r["sale_id"]: tuple(r)[1:] for r in M.flat_sales(w).collect()}
    person = ("Ann", "Lee", 30, "a@b.cd", "X", "9", "cat", "Tom", "tabby")
    assert got[1] == (dt.date(2024, 1, 5), 1, Decimal("2.50"), 1, *person, 1, "Bo", "Ek", "b@b.cd", "Y", "8",
                      1, "Shop", "Pier", "Town", "ST", "Z", "+1", "s@b.cd", 1, "Cy", "City", "Road 1", "c@b.cd", "+2", "W",
                      1, "Ball", 1.5, "Toys", "Dogs", 0.5, "red", "S", "felt", "Brand", "round", 4.5, 12,
                      dt.date(2024, 1, 2), dt.date(2025, 1, 2))
    assert got[2] == (dt.date(2024, 1, 5), 1, Decimal("1.00"), 7, "", "", 0, *[""] * 6, 1, "Bo", "Ek", "b@b.cd", "Y", "8",
                      7, *[""] * 7, 7, *[""] * 6, 9, "", 0, "", "", 0, *[""] * 5, 0, 0, day, day)
