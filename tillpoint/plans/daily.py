"""Whole-warehouse jobs: schema setup, export, and the daily chain.

The export copies every warehouse table whole to a target and audits rows read
and written.  The target is any Spark writer: a JDBC warehouse
(``format='jdbc'`` with url and credentials in options) or a folder of files;
tables land as ``sales.<table_name>``.  Column names and types come from each
table's schema, and an empty table is exported empty.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.operators import marts as M
from tillpoint.operators import sales_log as SL
from tillpoint.operators import versions as V
from tillpoint.operators import warehouse as W
from tillpoint.operators.sales_log import STAGE_COLUMNS
from tillpoint.plans import catalog_service, extracts, logs, people_service, reporting, sales_service
from tillpoint.plans.storage import read_stored, write_tables
from tillpoint.plans.warehouse_load import SOURCES, load_from_sources, load_warehouse, stage_sources
from tillpoint.session import new_work_dir
from tillpoint.sources.tables import read_table
from tillpoint.streaming.sales_stream import SL_STAGE_SCHEMA


def export_table(df: DataFrame, table: str, fmt: str, target: str, options: dict[str, str] | None,
                 mode: str) -> None:
    name = f"sales.{table}"
    writer = df.write.mode(mode).format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if fmt == "jdbc":
        writer.option("dbtable", name).save()
    else:
        writer.save(f"{target}/{name}")


def export_warehouse(spark: SparkSession, warehouse_dir: str, target: str, fmt: str = "parquet",
                     options: dict[str, str] | None = None, mode: str = "append", parallel: int = 4) -> DataFrame:
    """Append (or overwrite) all thirteen tables to the target, ``parallel`` at a time; one
    audit row per table with the rows it holds and the rows that went through the write."""
    def export(table: str) -> tuple[str, int, int]:
        src = read_stored(spark, warehouse_dir, table)
        written = Observation()
        export_table(src.observe(written, F.count(F.lit(1)).alias("rows")), table, fmt, target, options, mode)
        return table, src.count(), written.get["rows"]

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        audit = list(pool.map(export, W.WAREHOUSE_TABLES))
    return spark.createDataFrame(audit, "table_name string, rows_read bigint, rows_written bigint")


def warehouse_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the loaded warehouse to a file target and report rows per table."""
    wdir = reporting.warehouse_dir_for(spark, source_dir)
    return export_warehouse(spark, wdir, new_work_dir(spark, "export-target"))


def _schema(cols: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, T._parse_datatype_string(t), True) for n, t in cols])


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Empty typed stage, warehouse and mart tables under ``root``; the warehouse
    tables are replaced first.  One row per table with its layer and columns."""
    made = []
    for table, cols in W.WAREHOUSE_SCHEMAS.items():
        spark.createDataFrame([], _schema(cols)).write.mode("overwrite").parquet(f"{root}/warehouse/{table}")
        made.append(("warehouse", table, len(cols)))
    stage_schema = T._parse_datatype_string(SL_STAGE_SCHEMA)
    spark.createDataFrame([], stage_schema).write.mode("overwrite").partitionBy("sale_yyyymm").parquet(
        f"{root}/stage/rows")
    made.append(("stage", "sales", len(STAGE_COLUMNS)))
    for table, cols in M.MART_SCHEMAS.items():
        spark.createDataFrame([], _schema(cols)).write.mode("overwrite").parquet(f"{root}/reports/{table}")
        made.append(("reports", table, len(cols)))
    return spark.createDataFrame(made, "layer string, table_name string, columns int")


def warehouse_schema_setup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the empty typed tables in a fresh folder."""
    return create_tables(spark, new_work_dir(spark, "schema"))


def daily_refresh(spark: SparkSession, source_dir: str, attempts: int = 2) -> DataFrame:
    """The daily chain: log replay, stage backfill, warehouse load, six marts,
    export and the two category totals.  Each step writes to its own folder and
    can be rerun; a failed step is retried.  One row per step."""
    run = new_work_dir(spark, "daily")
    steps = []

    def step(name, fn):
        for attempt in range(1, attempts + 1):
            t0 = time.time()
            try:
                rows = fn()
                steps.append((name, int(rows), attempt, round(time.time() - t0, 3)))
                return
            except Exception:
                if attempt == attempts:
                    raise

    log = logs.decoded_log(spark, source_dir)
    wdir, sources = f"{run}/warehouse", {}

    def find_current() -> int:
        sources.update(stage_sources(spark, source_dir, wdir, log))
        return sources["current_sales"].count()

    step("current_sales", find_current)  # the warehouse is loaded from these
    stage_dir = f"{run}/stage"
    step("stage", lambda: (logs.write_stage(log, stage_dir),
                           logs.read_stage(spark, stage_dir).count())[1])
    step("warehouse_load", lambda: load_warehouse(spark, source_dir, wdir, sources=sources)
         .agg(F.sum("row_count")).first()[0])
    step("marts", lambda: reporting.refresh_marts(spark, wdir, f"{run}/reports").agg(F.sum("row_count")).first()[0])
    step("export", lambda: export_warehouse(spark, wdir, f"{run}/export", mode="overwrite")
         .agg(F.sum("rows_written")).first()[0])
    for origin, table in (("relational", extracts.RELATIONAL_TOTALS), ("document", extracts.DOCUMENT_TOTALS)):
        step(table, lambda o=origin, t=table: extracts.refresh_category_totals(
            spark, source_dir, o, f"{run}/extracts", t)[0].count())
    return spark.createDataFrame(steps, "step string, rows bigint, attempts int, seconds double")


def refresh_after_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serve all waiting requests of the sales, people and product services, then rebuild
    the warehouse and the marts from the results.  Returns the sales by product."""
    _, log = sales_service.log_after_requests(spark, source_dir)
    people = [people_service.run_requests(spark, source_dir, role, new_work_dir(spark, f"{role}-run"))
              .withColumn("extracted_at", F.current_timestamp()) for role in ("customer", "seller")]
    products = catalog_service.run_requests(spark, source_dir, new_work_dir(spark, "product-run"))
    wdir = new_work_dir(spark, "warehouse")
    current = {"current_sales": SL.current_sales(log), "current_people": V.person_rows(*people),
               "current_products": products.withColumn("created_at", F.coalesce("created_at", F.current_timestamp()))}
    write_tables(current, f"{wdir}/{SOURCES}")
    load_from_sources(spark, {name: read_stored(spark, f"{wdir}/{SOURCES}", name) for name in current},
                      read_table(spark, source_dir, "product_key_map"), wdir)
    mdir = new_work_dir(spark, "marts")
    reporting.refresh_marts(spark, wdir, mdir)
    return read_stored(spark, mdir, "sales_by_product")
