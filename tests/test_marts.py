import datetime as dt
from decimal import Decimal

from tillpoint.operators import marts as M
from tillpoint.operators import warehouse as W


def wh(spark, **tables):
    """A tiny warehouse made up for the test; missing tables are empty."""
    out = {}
    for name, cols in W.WAREHOUSE_SCHEMAS.items():
        schema = ", ".join(f"{n} {t}" for n, t in cols)
        out[name] = spark.createDataFrame(tables.get(name, []), schema)
    return out


def fact(sale_id, product_id, amount, customer_id=1, store_id=1, supplier_id=1, qty=1, day=dt.date(2024, 1, 5)):
    return (sale_id, customer_id, product_id, 1, store_id, supplier_id, day, qty, Decimal(amount))


def test_review_count_orphans_and_fan_out(spark):
    w = wh(spark,
           fact_sales=[fact(1, 1, "1.00"), fact(2, 1, "2.00"), fact(3, 1, "3.00"),
                       fact(4, 98, "5.00"), fact(5, 99, "7.00"), fact(6, 2, "10.00")],
           dim_products=[(1, "one", 1.5, 0, "", 0.0, "", "", "", "", ""),
                         (2, "two", 2.5, 0, "", 0.0, "", "", "", "", "")],
           product_statistics=[(1, 4.0, 40, dt.date(1970, 1, 1), dt.date(1970, 1, 1)),
                               (2, 4.0, 1, dt.date(1970, 1, 1), dt.date(1970, 1, 1)),
                               (2, 5.0, 1, dt.date(1970, 1, 1), dt.date(1970, 1, 1))])
    rows = {r["product_id"]: r for r in M.sales_by_product(w).collect()}
    assert rows[1]["total_reviews"] == 3 and rows[1]["total_revenue"] == Decimal("6.00")
    assert rows[0]["product_name"] == "" and rows[0]["total_revenue"] == Decimal("12.00")
    assert rows[0]["avg_rating"] == 0.0 and rows[0]["total_reviews"] == 2
    assert rows[2]["total_revenue"] == Decimal("20.00") and rows[2]["avg_rating"] == 4.5


def test_truncated_average_check(spark):
    w = wh(spark, fact_sales=[fact(1, 1, "10.00"), fact(2, 1, "10.01"), fact(3, 1, "10.01")],
           dim_customer=[(1, "A", "B", 30)], customer_contact_info=[(1, "a@b.cd", "X", "1")])
    (row,) = M.sales_by_customer(w).collect()
    assert row["avg_check"] == Decimal("10.00") and row["total_amount"] == Decimal("30.02")


def test_every_mart_reconciles_with_the_fact_and_empty_fact(spark):
    facts = [fact(i, i % 3, f"{i}.25", customer_id=i % 4, store_id=i % 2, supplier_id=i % 5) for i in range(1, 30)]
    w = wh(spark, fact_sales=facts)
    total = sum(Decimal(f[-1]) for f in facts)
    for name in M.MART_NAMES:
        got = M.MART_BUILDERS[name](w).agg({M.REVENUE_COLUMN[name]: "sum"}).first()[0]
        assert got == total, name
    empty = wh(spark)
    for name in M.MART_NAMES:
        assert M.MART_BUILDERS[name](empty).count() == 0
