"""Readers for the raw tables of the sales system, one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "sale_log",
    "sale_commands",
    "customers",
    "sellers",
    "person_requests",
    "products",
    "product_key_map",
    "product_requests",
    "priced_items",
)


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw table: ``<dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table.  Column pruning and filters push down to the scan."""
    return spark.read.parquet(table_path(source_dir, name))


#: Parsing the JSON texts of so many rows takes a core some seconds.
TASK_ROWS = 50_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt by ``keys`` over all cores, in tasks of about TASK_ROWS at most, for steps
    that are CPU-bound in every row.  File splits don't do that: a row group is read by one
    task, however many splits cover it and however many rows it holds."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    turns = -(-df.count() // (TASK_ROWS * cores))
    return df.repartition(cores * max(1, turns), *keys)
