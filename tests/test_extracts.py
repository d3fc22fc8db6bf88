import datetime as dt

import duckdb
import pytest

from tillpoint.operators import extracts as X
from tillpoint.sources.tables import read_table, table_path


@pytest.mark.parametrize("origin", ["relational", "document"])
def test_category_totals_match_sql(spark, data_root, origin):
    d = f"{data_root}/sf0.01"
    got = sorted((r["category"] or "", round(r["total_sales"] or 0, 6), r["item_count"])
                 for r in X.category_totals(read_table(spark, d, "priced_items"), origin).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW priced_items AS SELECT * FROM read_parquet('{table_path(d, 'priced_items')}')")
    want = sorted((c or "", round(s or 0, 6), n) for c, s, n in con.execute(X.category_totals_sql(origin)).fetchall())
    assert got == want


def test_cutoff_is_inclusive_and_unbounded(spark):
    utc = dt.timezone.utc
    # Rows made up for the test: at the cut-off, just before it, and the next day.
    rows = [("1", "relational", "A", 1.0, 1, "t", dt.datetime(2025, 6, 29, tzinfo=utc)),
            ("2", "relational", "A", 2.0, 1, "t", dt.datetime(2025, 6, 28, 23, 59, 59, 999999, tzinfo=utc)),
            ("3", "relational", "A", 4.0, 1, "t", dt.datetime(2025, 7, 1, tzinfo=utc)),
            ("4", "relational", None, None, 1, "t", dt.datetime(2025, 6, 30, tzinfo=utc))]
    df = spark.createDataFrame(rows, "record_id string, origin string, category string, price double, "
                                     "amount bigint, title string, created_at timestamp")
    out = {r["category"]: (r["total_sales"], r["item_count"]) for r in X.category_totals(df, "relational").collect()}
    assert out == {"A": (5.0, 2), None: (None, 1)}
