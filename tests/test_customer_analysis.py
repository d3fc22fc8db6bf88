"""Customer, basket, forecast and seller analyses against plain Python over the same sales."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest

import refmodel
from tillpoint.operators import sales_analysis as SA
from tillpoint.plans import logs
from tillpoint.sources.tables import read_table
from test_marts import fact, wh


def cents(x):
    return Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.fixture(scope="module")
def sales(spark, small_dir):
    rows = read_table(spark, small_dir, "sale_log").select("key", "partition", "offset", "value").collect()
    return [f for f, _, _ in refmodel.replay(
        [(int.from_bytes(r["key"], "big"), r["partition"], r["offset"], r["value"]) for r in rows]).values()]


def test_products_bought_together(spark, small_dir, sales):
    baskets = defaultdict(set)
    for f in sales:
        baskets[f["customer_id"], f["sale_date"]].add(f["product_id"])
    held = Counter(p for b in baskets.values() for p in b)
    shared = defaultdict(Counter)
    for b in baskets.values():
        for p, q in permutations(b, 2):
            shared[p][q] += 1
    want = {(p, i): (q, n, n / held[p]) for p, others in shared.items()
            for i, (q, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:10], 1)}
    got = logs.products_bought_together(spark, small_dir).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want and len(got) == len(want) > 10


def test_customer_segments(spark, small_dir, sales):
    bought = defaultdict(list)
    for f in sales:
        bought[f["customer_id"]].append(f)
    facts = {c: (max(f["sale_date"] for f in s), len(s), sum(cents(f["sale_total_price"]) for f in s))
             for c, s in bought.items()}
    columns = list(zip(*facts.values()))
    want = {c: (*v, *[1 + 5 * sum(x < v[i] for x in columns[i]) // len(facts) for i in range(3)]) for c, v in facts.items()}
    assert {r[0]: tuple(r[1:]) for r in logs.customer_segments(spark, small_dir).collect()} == want


def test_unit_forecasts_beat_last_month(spark, data_root):
    rows = logs.unit_forecast_by_store(spark, f"{data_root}/sf0.01").collect()
    known = [r for r in rows if r["actual_units"] is not None]
    assert {r["sale_yyyymm"] for r in rows} == {*range(202501, 202508)}
    assert all(r["actual_units"] is None for r in rows if r["sale_yyyymm"] == 202507)
    assert sum(abs(r["forecast_units"] - r["actual_units"]) for r in known) <= sum(
        abs(r["last_month_units"] - r["actual_units"]) for r in known)


def test_forecast_learns_from_earlier_months_only(spark):
    # Made up: one store that pauses in March.
    days = [(dt.date(2024, 1, 9), 4), (dt.date(2024, 2, 9), 2), (dt.date(2024, 4, 1), 6)]
    current = spark.createDataFrame([("S", "L", "C", "X", d, n) for d, n in days],
                                    "store_name string, store_location string, store_city string, store_country string, "
                                    "sale_date date, sale_quantity bigint")
    got = {r["sale_yyyymm"]: tuple(r[5:]) for r in SA.unit_forecast_by_store(current, dt.date(2024, 4, 30)).collect()}
    assert got == {202402: (4.0, 4, 2), 202403: (3.0, 2, 0), 202404: (2.0, 0, 6), 202405: (3.0, 6, None)}


def test_seller_ranking(spark):
    def sold(i, seller, amount, month):
        row = list(fact(i, 1, amount, day=dt.date(2023 + month // 13, (month - 1) % 12 + 1, 5)))
        row[3] = seller
        return tuple(row)

    w = wh(spark, fact_sales=[sold(1, 7, "5.00", 12), sold(2, 8, "5.00", 12), sold(3, 9, "-1.00", 12), sold(4, 9, "4.00", 13),
                              sold(5, 9, "1.00", 13), sold(6, 7, "4.00", 13)], dim_seller=[(7, "A", "B")])
    got = {(r[0], r[1], r[2]): (r["seller_first_name"], r["seller_country"], r["total_revenue"], r["sales"], r["revenue_rank"],
                                r["previous_rank"]) for r in SA.seller_ranking_by_month(w).collect()}
    assert got == {
        (7, 2023, 12): ("A", "", Decimal("5.00"), 1, 1, None), (8, 2023, 12): ("", "", Decimal("5.00"), 1, 1, None),
        (9, 2023, 12): ("", "", Decimal("-1.00"), 1, 3, None), (9, 2024, 1): ("", "", Decimal("5.00"), 2, 1, 3),
        (7, 2024, 1): ("A", "", Decimal("4.00"), 1, 2, 1)}
