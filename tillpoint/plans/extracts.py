"""Daily extract jobs: category totals of the relational and document stores.

An empty extract leaves the previously written totals in place; otherwise the
totals table is replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillpoint.operators import extracts as X
from tillpoint.plans.storage import write_table
from tillpoint.session import new_work_dir
from tillpoint.sources.tables import read_table

RELATIONAL_TOTALS = "relational_category_totals"
DOCUMENT_TOTALS = "document_category_totals"


def refresh_category_totals(spark: SparkSession, source_dir: str, origin: str, target_dir: str, table: str,
                            as_of: dt.date = X.DEFAULT_AS_OF) -> tuple[DataFrame, bool]:
    """Compute the totals; write them unless nothing qualified.  Returns the totals
    and whether the table was written."""
    totals = X.category_totals(read_table(spark, source_dir, "priced_items"), origin, as_of)
    if totals.isEmpty():
        return totals, False
    write_table(totals, target_dir, table)
    return spark.read.parquet(f"{target_dir}/{table}"), True


def relational_category_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices and counts per category of relational records created since yesterday."""
    totals, _ = refresh_category_totals(spark, source_dir, "relational", new_work_dir(spark, "extracts"),
                                        RELATIONAL_TOTALS)
    return totals


def document_category_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices and counts per category of document records created since yesterday."""
    totals, _ = refresh_category_totals(spark, source_dir, "document", new_work_dir(spark, "extracts"),
                                        DOCUMENT_TOTALS)
    return totals
