"""Daily category totals over recently created records of the relational and
document stores.

"Since yesterday" is an inclusive lower bound at 00:00 UTC of the day before
``as_of`` with no upper bound, so today's and later rows count too.  The filter is
a literal timestamp comparison and reaches the Parquet scan as a pushed filter;
the totals are one partial and one final aggregate per category.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.codec import utc_midnight

DEFAULT_AS_OF = dt.date(2025, 6, 30)


def since_yesterday(items: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows created at or after midnight UTC starting the day before ``as_of``."""
    return items.where(F.col("created_at") >= utc_midnight(as_of - dt.timedelta(days=1)))


def category_totals(items: DataFrame, origin: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per exact category value (null its own group): sum of non-null prices and the
    number of rows, repeated rows counting each time."""
    recent = since_yesterday(items.where(F.col("origin") == origin), as_of)
    return recent.groupBy("category").agg(
        F.sum("price").alias("total_sales"), F.count(F.lit(1)).alias("item_count"))


# The same totals in plain SQL over a ``priced_items`` table, for checking the job.
CATEGORY_TOTALS_SQL = """
SELECT category, SUM(price) AS total_sales, COUNT(*) AS item_count
FROM priced_items
WHERE origin = '{origin}' AND created_at >= TIMESTAMPTZ '{cutoff} 00:00:00+00:00'
GROUP BY category
"""


def category_totals_sql(origin: str, as_of: dt.date = DEFAULT_AS_OF) -> str:
    return CATEGORY_TOTALS_SQL.format(origin=origin, cutoff=(as_of - dt.timedelta(days=1)).isoformat())
