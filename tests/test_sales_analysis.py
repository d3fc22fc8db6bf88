"""Sales analyses against a plain replay of the same log."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

import refmodel
from tillpoint.operators import marts as M
from tillpoint.operators import sales_analysis as SA
from tillpoint.operators import sales_log as SL
from tillpoint.plans import logs
from tillpoint.sources.tables import read_table
from test_marts import fact, wh

UTC = dt.timezone.utc


def cents(x):
    return Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def month(day):
    return day.year * 100 + day.month


@pytest.fixture(scope="module")
def messages(spark, data_root):
    # Epoch seconds do not depend on the time zone of the Python process.
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), "sale_log").selectExpr(
        "key", "partition", "offset", "value", "unix_micros(timestamp) AS micros").collect()
    return [(int.from_bytes(r["key"], "big"), r["partition"], r["offset"], r["value"],
             dt.datetime.fromtimestamp(r["micros"] // 1_000_000, UTC)) for r in rows]


def test_restated_revenue(spark, small_dir, messages):
    now = {s: f for s, (f, _, _) in refmodel.replay([m[:4] for m in messages]).items()}
    months = {month(f["sale_date"]) for _, f in (refmodel.decode_value(m[3]) for m in messages) if f}
    expected = {}
    for m in months:
        after = dt.datetime(m // 100 + m % 100 // 12, m % 100 % 12 + 1, 1, tzinfo=UTC)
        closed = {s: cents(f["sale_total_price"]) for s, (f, _, _) in refmodel.replay(
            [x[:4] for x in messages if x[4] < after]).items() if month(f["sale_date"]) == m}
        live = {s: cents(f["sale_total_price"]) for s, f in now.items() if month(f["sale_date"]) == m}
        if closed or live:
            expected[m] = (sum(closed.values()), sum(live.values()), len(closed), len(live), len(live.keys() - closed),
                           len(closed.keys() - live), sum(live[s] != closed[s] for s in live.keys() & closed))
    got = {r[0]: tuple(r[1:]) for r in logs.restated_revenue_by_month(spark, small_dir).collect()}
    assert got == expected and any(v[5] for v in got.values())


def test_customer_retention(spark, small_dir, messages):
    sales = [f for f, _, _ in refmodel.replay([m[:4] for m in messages]).values()]
    first = {}
    for f in sales:
        first[f["customer_id"]] = min(month(f["sale_date"]), first.get(f["customer_id"], 999999))
    cells = defaultdict(lambda: [set(), Decimal(0)])
    for f in sales:
        c, m = first[f["customer_id"]], month(f["sale_date"])
        cell = cells[c, (m // 100 - c // 100) * 12 + m % 100 - c % 100]
        cell[0].add(f["customer_id"])
        cell[1] += cents(f["sale_total_price"])
    expected = {k: (len(v[0]), len(cells[k[0], 0][0]), len(v[0]) / len(cells[k[0], 0][0]), v[1])
                for k, v in cells.items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in logs.customer_retention(spark, small_dir).collect()}
    assert got == expected


def test_price_in_force(spark):
    # Made up: one product under two catalog ids, of which the greater counts.
    a, b = "a" * 24, "b" * 24
    at = lambda month_, day, hour=12: dt.datetime(2024, month_, day, hour, tzinfo=UTC)
    products = spark.createDataFrame(
        [(b.upper(), 1, 10.005, at(1, 5, 23)), (b, 3, 20.0, at(2, 1)), (b, 2, 99.0, at(3, 1)), (b, 4, None, at(4, 1)),
         (a, 9, 1.0, at(1, 1)), ("no id", 1, 1.0, at(1, 1))], "_id string, version bigint, price double, created_at timestamp")
    key_map = spark.createDataFrame([(a, 7), (b, 7)], "object_id string, product_id bigint")
    day = lambda m, d: dt.date(2024, m, d)
    current = spark.createDataFrame(
        [(7, day(1, 4), 1, 5.0), (7, day(1, 5), 2, 15.0), (7, day(3, 2), 1, 25.0), (7, day(4, 1), 1, 7.0),
         (8, day(4, 1), 1, 7.0)], "product_id bigint, sale_date date, sale_quantity bigint, sale_total_price double")
    got = {r[0]: tuple(r[1:]) for r in SA.price_realization_by_product(
        current, products, key_map, spark.conf.get("spark.sql.session.timeZone")).collect()}
    assert got == {7: (2, 2, Decimal("40.00"), Decimal("40.02"), 40.0 / 40.02), 8: (0, 1, Decimal(0), Decimal(0), None)}


def test_store_months_and_duplicate_dimension_rows(spark):
    w = wh(spark, fact_sales=[fact(1, 1, "1.00"), fact(2, 1, "2.00", day=dt.date(2024, 2, 1)), fact(3, 1, "-4.00")],
           dim_store=[(1, "S", "L", "C")], store_info=[(1, "", "X", "", "")],
           dim_supplier=[(1, "who", "", "")], supplier_info=[(1, "", "", "U"), (1, "", "", "U")],
           dim_products=[(1, "one", 1.5, 0, "", 0.0, "", "", "", "", "")])
    rows = {tuple(r) for r in M.sales_by_store_month(w).collect()}
    assert rows == {("S", "L", "C", "X", 2024, 1, Decimal("-3.00"), 2, 2),
                    ("S", "L", "C", "X", 2024, 2, Decimal("2.00"), 1, 1)}
    (supplier,) = M.sales_by_supplier(w).collect()
    assert supplier["total_revenue"] == Decimal("-2.00") and supplier["total_quantity"] == 6
    assert supplier["avg_product_price"] == Decimal("1.50")
