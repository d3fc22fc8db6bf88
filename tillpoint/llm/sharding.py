"""Sharding by rendezvous hashing.

Every shard draws a number for a record from the hash of (record key, shard); the
record goes to the shard with the best draw, where heavier shards draw better.
The key and the list of shards alone decide, so a new shard takes records from the
others and no record moves between old shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.common import read_documents

SHARDS = 40


def shard_of(key: Column, weights: list[float]) -> Column:
    """Shard 0 .. len(weights)-1 of a record key; a null key counts as one more key.

    A shard draws -ln(u) / weight for a uniform u in (0, 1) hashed from key and shard;
    the smallest draw wins, with a probability in proportion to the weight.  Equal draws
    go to the lower shard.  A shard of weight 0 gets nothing."""
    shards = [F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w > 0]
    if not shards:
        raise ValueError("no shard has a weight above 0")

    def draw(shard: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 11).cast("double") + 0.5) / float(2**53)
        return F.struct((-F.log(u) / shard["weight"]).alias("draw"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(F.array(*shards), draw))["shard"]


def assign_shards(df: DataFrame, key: str, weights: list[float], slices: int = 256, order: str | None = None) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard (0, 1, 2 ... without
    gaps).

    A shard's rows stand in hashed slices of ``order``, and by it in a slice; without one,
    ``key`` serves.  An order that differs between rows of one key spreads them over the
    shard.  A shard may hold more rows than one task should sort, so rows are numbered
    within ``slices`` slices of each shard and a table of slice sizes (shards x slices rows)
    shifts them.  Repeated keys share a shard and get slots of their own; an empty table
    stays empty; columns named shard or slot are replaced."""
    by = F.col("row")[order or key]
    names = [c for c in df.columns if c not in ("shard", "slot")]
    placed = df.select(F.struct(*names).alias("row")).withColumn("shard", shard_of(F.col("row")[key], weights)).withColumn(
        "slice", F.pmod(F.xxhash64(F.lit(slices), by), F.lit(slices)).cast("int"))
    sizes = placed.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("shard", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = placed.withColumn("place", F.row_number().over(Window.partitionBy("shard", "slice").orderBy(by)))
    return (
        numbered.join(F.broadcast(shifts), ["shard", "slice"])  # shards x slices rows at most
        .select("row.*", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
    )


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard among 40 equal ones, its slot there, and the shard it
    would have among 41."""
    docs = read_documents(spark, source_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
