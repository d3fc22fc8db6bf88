"""Readers for the operational stores and writers for the log, as Spark sources.

The relational store is read through JDBC, split into parallel range queries on a
numeric column, with the "created since" condition pushed into each query; the
document store is read from JSON-lines exports with a declared schema (ids kept
as text), or with schema inference where the documents have no fixed shape.  The
sales log is published to Kafka (or to files with the same columns).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_relational_since(spark: SparkSession, url: str, table: str, since: dt.datetime,
                          partition_column: str, lower_bound: int, upper_bound: int, num_partitions: int,
                          properties: dict[str, str] | None = None, created_column: str = "created_at") -> DataFrame:
    """Rows of ``table`` created at or after ``since``, read by ``num_partitions``
    parallel range queries on ``partition_column``.  The filter is a plain column
    comparison, so Spark sends it to the database in every range query."""
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                         numPartitions=num_partitions, properties=properties or {})
    return df.where(F.col(created_column) >= F.lit(since))


def read_documents(spark: SparkSession, path: str, schema: str, id_column: str = "_id") -> DataFrame:
    """JSON-lines documents with a declared schema; the id is kept as lower-cased text."""
    return spark.read.schema(schema).json(path).withColumn(id_column, F.lower(F.col(id_column).cast("string")))


def read_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """JSON-lines records whose schema Spark infers (a pass over the data, or a
    sample of it); for sources without a declared shape."""
    return spark.read.option("samplingRatio", str(sampling_ratio)).json(path)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write keyed messages (key, value binary, seq) to a Kafka topic.  Kafka's
    default partitioner keeps each key in one partition, and every key's rows are
    written by one task in request order, so per-key order holds."""
    ordered = messages.repartition("key").sortWithinPartitions("key", "seq")
    (ordered.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
