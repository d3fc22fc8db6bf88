"""Prepares a corpus for training: STAGES applied to the documents one after another.

Every stage reads all documents that the one before kept, written as Parquet.  All
but the last return the columns of documents; the last adds each record's shard and
its slot there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.common import key_remainder, land, read_documents
from tillpoint.llm.decontamination import find_items
from tillpoint.llm.language import identify
from tillpoint.llm.mixing import mix_sources
from tillpoint.llm.sharding import SHARDS, assign_shards
from tillpoint.llm.simhash import near_duplicates
from tillpoint.sources.tables import read_table


#: Languages that the corpus is for, and how sure the model must be of one.
LANGUAGES, LEAST_SCORE = ("de", "en", "es", "fr"), 0.5


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the model takes, with ``LEAST_SCORE`` or more, for one of
    ``LANGUAGES``.  Others go, as do those without text or without a letter in it."""
    found = identify(docs, docs.where(key_remainder("doc_id", 4) != 2))
    return found.where(F.col("lang_pred").isin(*LANGUAGES) & (F.col("score") >= LEAST_SCORE)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id.

    Rows are told apart by a number of their own, so different texts that share an id or
    have none all stay; a row without an id is kept only if no row of its group has one."""
    rows = land(docs.withColumn("_row", F.monotonically_increasing_id()), "corpus-rows")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("row"))
    kept = near_duplicates(rows.select(key.alias("doc_id"), "text")).where("doc_id.row = component_id.row")
    return rows.join(kept.select(F.col("doc_id.row").alias("_row")), "_row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item.  Those without
    text or id stay, and of repeated rows all or none."""
    return find_items(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit = 0").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that a source weighs the square root of its size.
    Rows without a source are a source too; repeated rows draw one by one."""
    return mix_sources(docs).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every record its shard and its slot there.  Copies of a document share a shard,
    where they stand apart in random order; so do rows without an id."""
    numbered = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.monotonically_increasing_id().alias("place"))
    placed = assign_shards(land(numbered, "corpus-copies"), "doc_id", [1.0] * SHARDS, order="place")
    return placed.select("row.*", "shard", "slot")


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
