import datetime as dt
import json
import os

import pytest

from pyspark.sql import functions as F

import refmodel
from tillpoint.functions.codec import decode_key, encode_key
from tillpoint.operators import sales_log as SL
from tillpoint.sources.tables import read_table

LOG_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def sale(sale_id, date="2024-01-15", total=10.0, **extra):
    body = {"sale_id": sale_id, "sale_date": date, "customer_id": 731, "seller_id": 48, "product_id": 916,
            "sale_quantity": 4, "sale_total_price": total, "store_name": "Лавка", "store_location": "Центр",
            "store_city": "Город", "store_state": None, "store_country": "Страна",
            "store_phone": "+1 555", "store_email": "shop@example.com"}
    body.update(extra)
    return json.dumps(body).encode("utf-8")


def log_df(spark, rows):
    """rows: (sale_id, partition, offset, value bytes or None); made up for the test."""
    ts = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    data = [(sid.to_bytes(8, "big"), v, "sales", p, o, ts, 0) for sid, p, o, v in rows]
    return spark.createDataFrame(data, LOG_SCHEMA)


def test_key_codec_round_trip(spark):
    df = spark.createDataFrame([(1001,), (0,), (4294967295,)], "id bigint")
    out = df.select(F.hex(encode_key(F.col("id"))).alias("h"), decode_key(encode_key(F.col("id"))).alias("back"))
    rows = out.collect()
    assert rows[0]["h"] == "00000000000003E9"
    assert [r["back"] for r in rows] == [1001, 0, 4294967295]


def test_replay_edge_cases(spark):
    rows = [
        (1, 0, 0, sale(1, total=1.0)), (1, 0, 1, sale(1, total=2.0)),            # update
        (2, 1, 0, sale(2, date="2024-01-10")), (2, 1, 1, sale(2, date="2024-02-10")), (2, 1, 2, None),  # delete
        (3, 2, 0, sale(3)), (3, 2, 1, b""), (3, 2, 2, sale(3, total=9.0)),        # re-create
        (4, 3, 0, b" null "),                                                     # lone tombstone
        (6, 4, 0, sale(6)), (6, 4, 1, b"{bad"),                                   # corrupt does not delete
        (5, 4, 2, sale(999)),                                                     # key wins over payload id
        (7, 0, 2, sale(7, date="2030-01-01")),                                    # future row ignored
        (8, 0, 3, sale(8, sale_quantity="4", customer_id=5.0, date="2024-6-1")),  # coerced fields
        (9, 0, 4, sale(9, sale_quantity=2.5)),                                    # fractional quantity
        (10, 0, 5, sale(10, store_name=5)),                                       # number as store name
        (11, 0, 6, b"\xff\xfe{}"),                                                # bad UTF-8
    ]
    classified = SL.classify_messages(log_df(spark, rows)).persist()
    kinds = {(r["partition"], r["offset"]): r["kind"] for r in classified.collect()}
    assert kinds[(4, 1)] == "corrupt" and kinds[(3, 0)] == "tombstone" and kinds[(2, 1)] == "tombstone"
    assert kinds[(0, 4)] == "corrupt" and kinds[(0, 5)] == "corrupt" and kinds[(0, 6)] == "corrupt"
    cur = {r["sale_id"]: r for r in SL.current_sales(classified).collect()}
    assert set(cur) == {1, 3, 5, 6, 8}
    assert cur[1]["sale_total_price"] == 2.0 and cur[3]["sale_total_price"] == 9.0
    assert cur[8]["sale_quantity"] == 4 and cur[8]["sale_date"] == dt.date(2024, 6, 1)
    stage = SL.stage_rows(classified).collect()
    assert sorted(r["sale_id"] for r in stage) == [1, 1, 3, 5, 6, 7, 8]
    reasons = {r["offset"]: r["reason"] for r in SL.quarantine(classified).where("partition = 0").collect()}
    assert reasons[6] == SL.REASON_BAD_UTF8 and reasons[4].startswith(SL.REASON_FIELD_RULE)


def test_filters_do_not_repeat_the_decoding(spark):
    classified = SL.classify_messages(log_df(spark, [(1, 0, 0, sale(1))]))

    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson")

    assert parses(SL.effective_messages(classified)) == parses(classified) == 1


def test_list_order(spark):
    # put 1, put 2, put 3, put 1, delete 2, put 2  ->  1, 3, 2
    rows = [(1, 0, 0, sale(1)), (2, 0, 1, sale(2)), (3, 0, 2, sale(3)), (1, 0, 3, sale(1, total=5.0)),
            (2, 0, 4, None), (2, 0, 5, sale(2))]
    out = SL.list_sales(SL.classify_messages(log_df(spark, rows)))
    assert [r["sale_id"] for r in out.orderBy("position").collect()] == [1, 3, 2]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_sales_matches_plain_replay(spark, data_root, folder):
    log = read_table(spark, os.path.join(data_root, folder), "sale_log")
    msgs = [(int.from_bytes(r["key"], "big"), r["partition"], r["offset"], r["value"]) for r in log.collect()]
    expected = refmodel.replay(msgs)
    got = {r["sale_id"]: r for r in SL.current_sales(SL.classify_messages(log)).collect()}
    assert set(got) == set(expected)
    for sid, (fields, part, off) in expected.items():
        row = got[sid]
        assert (row["partition"], row["offset"]) == (part, off)
        for f in refmodel.SALE_FIELDS:
            assert row[f] == fields[f], (sid, f)


def test_compaction_keeps_last_message_per_key(spark, small_dir):
    log = read_table(spark, small_dir, "sale_log")
    compacted = SL.compact_log(log)
    assert compacted.count() == log.select("key").distinct().count()
    last = log.groupBy("key").agg(F.max("offset").alias("offset"))
    assert compacted.select("key", "offset").exceptAll(last).count() == 0
    # Where the last message of a key is a state change, replaying the compacted
    # log gives the same sale as replaying the whole log.
    full = SL.current_sales(SL.classify_messages(log))
    replayed = SL.current_sales(SL.classify_messages(compacted))
    effective = SL.effective_messages(SL.classify_messages(compacted)).select("sale_id")
    a = full.join(effective, "sale_id", "left_semi")
    assert a.exceptAll(replayed).count() == 0 and replayed.exceptAll(a).count() == 0


def test_list_order_matches_plain_replay(spark, data_root):
    log = read_table(spark, os.path.join(data_root, "sf0.01"), "sale_log")
    msgs = [(int.from_bytes(r["key"], "big"), r["partition"], r["offset"], r["value"]) for r in log.collect()]
    live = refmodel.replay(msgs)
    place = {}
    for sid, part, off, value in sorted(msgs, key=lambda m: (m[2], m[1])):
        kind, fields = refmodel.decode_value(value)
        if kind == "corrupt" or (kind == "row" and fields["sale_date"] > dt.date(2025, 6, 30)):
            continue
        if kind == "tombstone":
            place.pop(sid, None)
        elif sid not in place:
            place[sid] = (part, off)
    expected = sorted(live, key=lambda s: place[s])
    got = [r["sale_id"] for r in SL.list_sales(SL.classify_messages(log)).orderBy("position").collect()]
    assert got == expected


def test_quick_parse_takes_only_what_every_rule_accepts(spark):
    """Bodies close to the usual form, made up for the test, with the kind and reason of each."""
    from tillpoint.operators.sale_rules import with_plain_sale

    usual = sale(1).decode()
    with_key = lambda extra: usual[:-1] + ", " + extra + "}"
    cases = [  # body, taken by the quick parse, kind, reason
        (usual, True, "row", None),
        (with_key('"note": "x"'), True, "row", None),
        (with_key('"customer_id": "12"'), False, "row", None),
        (with_key('"product_id": 7.0'), False, "row", None),
        (with_key('"note": {"a": 1}'), False, "row", None),
        (with_key('"sale_total_price": -0.0'), False, "row", None),
        (with_key('"sale_quantity": "three"'), False, "corrupt", "field rule: type:sale_quantity"),
        (with_key('"sale_total_price": "NaN"'), False, "corrupt", "field rule: type:sale_total_price"),
        (with_key('"store_name": 5'), False, "corrupt", "field rule: type:store_name"),
        (with_key('"store_state": true'), False, "corrupt", "field rule: type:store_state"),
        (with_key('"sale_date": "2024-02-30"'), False, "corrupt", "field rule: type:sale_date"),
        (with_key("'note': 1"), False, "corrupt", "invalid json"),
        (usual + " " + usual, False, "corrupt", "invalid json"),
        (usual + " 1", False, "corrupt", "invalid json"),
    ]
    log = log_df(spark, [(1, 0, i, body.encode()) for i, (body, *_) in enumerate(cases)])
    quick = with_plain_sale(log, F.col("value").cast("string"), False, "quick").orderBy("offset").collect()
    full = SL.classify_messages(log).orderBy("offset").collect()
    assert [(q["quick"] is not None, m["kind"], m["reason"]) for q, m in zip(quick, full)] == [c[1:] for c in cases]
