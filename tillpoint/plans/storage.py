"""Writing and reading the tables the jobs keep, as Parquet folders.

A table is a folder of its own.  Tables that are replaced while others may read them, or
that are computed from their own previous contents, are kept in numbered versions
instead: all tables of one change are written whole to new folders, and one small file
added beside them then makes them current together.  A job that stops at any point
leaves the old tables or the new ones, never some of each.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def table_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                sort_by: list[str] | None = None, mode: str = "overwrite") -> str:
    path = table_dir(root, name)
    out = df
    if sort_by:
        out = out.sortWithinPartitions(*((partition_by or []) + sort_by))
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], root: str, sort_by: dict[str, list[str]] | None = None,
                 parallel: int = 4) -> None:
    """Write several independent tables as concurrent Spark jobs, so that small
    tables do not leave the cluster idle while each waits its turn."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write_table, df, root, name, None, (sort_by or {}).get(name))
                   for name, df in tables.items()]
        for f in futures:
            f.result()


VERSIONS = "_versions"


def _read_if_there(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_versions(spark: SparkSession, root: str) -> dict[str, tuple[int, str]]:
    """Number and folder of the current version of each table kept in versions."""
    listed = _read_if_there(spark, f"{root}/{VERSIONS}/current", "number bigint, name string, folder string")
    rows = sorted(listed.collect()) if listed is not None else []  # one for each version of a table
    return {r["name"]: (r["number"], r["folder"]) for r in rows}


def _folder_of(root: str, name: str, versions: dict[str, tuple[int, str]]) -> str:
    return f"{root}/{VERSIONS}/{versions[name][1]}/{name}" if name in versions else table_dir(root, name)


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table; of one kept in versions, the current version."""
    return spark.read.parquet(_folder_of(root, name, current_versions(spark, root)))


def read_all_stored(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Several stored tables, as they were at one moment."""
    versions = current_versions(spark, root)
    return {name: spark.read.parquet(_folder_of(root, name, versions)) for name in names}


def try_read_stored(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame | None:
    """The stored table, or None when it was never written.  A table that may hold no
    file yet, as a partitioned one without rows, needs its ``schema``."""
    return _read_if_there(spark, _folder_of(root, name, current_versions(spark, root)), schema)


def replace_tables(tables: dict[str, DataFrame], root: str, sort_by: dict[str, list[str]] | None = None) -> int:
    """Write the next version of each table and make them all current in one step; they may
    be computed from the versions before.  Returns the number of the version."""
    spark = next(iter(tables.values())).sparkSession
    number = max((n for n, _ in current_versions(spark, root).values()), default=-1) + 1
    folder = f"{number}-{uuid.uuid4().hex[:12]}"
    write_tables(tables, f"{root}/{VERSIONS}/{folder}", sort_by)
    rows = [(number, name, folder) for name in tables]
    spark.createDataFrame(rows, "number bigint, name string, folder string").coalesce(1).write.mode("append").parquet(
        f"{root}/{VERSIONS}/current")
    return number


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace one table and read it back."""
    replace_tables({name: df}, root)
    return read_stored(df.sparkSession, root, name)
