"""Batch jobs over the sales log: decoding, replay, compaction, listing and checks.

Decoding (UTF-8 check, JSON parse, field rules) is the expensive step, so each message is
decoded once.  The typed table stays under the shared checkpoint folder, with the last
offset of every log partition, and each job adds the messages behind those.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions.codec import month_key
from tillpoint.operators import customer_analysis as CA
from tillpoint.operators import sales_analysis as SA
from tillpoint.operators import sales_log as SL
from tillpoint.operators import versions as V
from tillpoint.plans.storage import read_stored, replace_table, try_read_stored, write_table
from tillpoint.session import new_work_dir, state_dir
from tillpoint.sources.tables import read_table, spread


def _seal() -> Column:
    """What a message is recognised by when a log is read again."""
    return F.xxhash64("key", "value", "timestamp")


#: Up to so many batches of decoded messages are read side by side; then they become one.
MOST_BATCHES = 32

#: Part of the folder's name: raise it when the decoding rules change, and every log is decoded anew.
RULES = 1

BATCHES = "folder string, partition int, last_offset bigint, seal bigint"


def _behind(ends: dict[int, int]) -> Column:
    """Messages after the last known offset of their partition.  Written as comparisons
    with constants, so that files and row groups of old messages are skipped."""
    known = [(F.col("partition") == p) & (F.col("offset") > last) for p, last in ends.items()]
    return reduce(Column.__or__, known, ~F.col("partition").isin(*ends))


def _seals(log: DataFrame, ends: dict[int, int]) -> set[tuple[int, int]]:
    """(partition, seal) of the messages at the offsets ``ends``.  Only they are read and hashed."""
    at = reduce(Column.__or__, [(F.col("partition") == p) & (F.col("offset") == last) for p, last in ends.items()], F.lit(False))
    return {(r["partition"], r["seal"]) for r in log.where(at).select("partition", _seal().alias("seal")).distinct().collect()}


def decoded_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log of ``source_dir`` as it is now, classified.  Only messages that arrived
    since the last call are decoded; a log that lost a known last message, as one that
    was replaced does, is decoded anew."""
    log = read_table(spark, source_dir, "sale_log")
    state = state_dir(spark, source_dir, f"decoded-log-{RULES}")
    stored = try_read_stored(spark, state, "batches", BATCHES)
    known = stored.collect() if stored is not None else []  # a row per batch and log partition
    last = {}
    for r in known:
        if r["partition"] not in last or r["last_offset"] > last[r["partition"]]["last_offset"]:
            last[r["partition"]] = r
    if last:
        found = _seals(log, {p: r["last_offset"] for p, r in last.items()})
        if not all((p, r["seal"]) in found for p, r in last.items()):
            known, last = [], {}
    new = log.where(_behind({p: r["last_offset"] for p, r in last.items()})) if last else log
    ends = new.groupBy("partition").agg(F.max("offset").alias("last_offset")).collect()
    folders = sorted({r["folder"] for r in known})
    if ends or not folders:
        until = reduce(Column.__or__, [(F.col("partition") == r["partition"]) & (F.col("offset") <= r["last_offset"])
                                       for r in ends], F.lit(False))
        fresh = SL.without_sound_bytes(SL.classify_messages(spread(new.where(until), "partition", "offset")))
        if len(folders) >= MOST_BATCHES:
            fresh = spark.read.parquet(*folders).unionByName(fresh)
            known, ends = [], [r for r in last.values() if r["partition"] not in {e["partition"] for e in ends}] + ends
        # Of two messages at one offset either will do: both are found again.
        seals = dict(sorted(_seals(log, {r["partition"]: r["last_offset"] for r in ends})))
        folder = write_table(fresh, state, f"messages-{uuid.uuid4().hex[:12]}")
        rows = [tuple(r) for r in known] + [(folder, r["partition"], r["last_offset"], seals.get(r["partition"])) for r in ends]
        replace_table(spark.createDataFrame(rows, BATCHES).coalesce(1), state, "batches")
        folders = sorted({r["folder"] for r in known} | {folder})
    return spark.read.parquet(*folders)


def _current(spark: SparkSession, source_dir: str, as_of: dt.date = SL.DEFAULT_AS_OF) -> DataFrame:
    return SL.current_sales(decoded_log(spark, source_dir), as_of)


def decode_sale_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every log message classified as row, tombstone or corrupt, with typed fields."""
    return decoded_log(spark, source_dir).select(*SL.DECODED_COLUMNS)


def sale_log_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrupt messages with raw bytes and a reason, never applied as deletes."""
    return SL.quarantine(decoded_log(spark, source_dir))


def current_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of all sales from a replay of the whole log."""
    return _current(spark, source_dir)


def sale_log_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log compacted to its last message per key, written with the source's columns."""
    out = new_work_dir(spark, "compacted-log")
    write_table(SL.compact_log(read_table(spark, source_dir, "sale_log")), out, "sale_log")
    return read_stored(spark, out, "sale_log")


def list_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live sales in service order: insertion order, updates keeping their place."""
    return SL.list_sales(decoded_log(spark, source_dir))


def write_stage(classified: DataFrame, stage_dir: str) -> None:
    """Write a stage folder: row messages by month (sorted by date, city, product),
    tombstones and quarantined messages.  Tombstones apply on read."""
    rows = classified.where(F.col("kind") == "row").select(
        *SL.SALE_COLUMNS, F.expr("CAST(year(sale_date) * 100 + month(sale_date) AS INT)").alias("sale_yyyymm"),
        "partition", "offset")
    # Range partitioning on (month, date, city) gives each task a contiguous slice,
    # so a month is written by few tasks in sorted order and a hot month is still
    # split across tasks by its dates and cities.
    parts = int(classified.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "sale_yyyymm", "sale_date", "store_city")
    write_table(rows, stage_dir, "rows", partition_by=["sale_yyyymm"],
                sort_by=["sale_date", "store_city", "product_id"])
    tombs = classified.where(F.col("kind") == "tombstone").select("sale_id", "partition", "offset")
    write_table(tombs, stage_dir, "tombstones")
    write_table(SL.quarantine(classified), stage_dir, "quarantine")


def read_stage(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Stage rows that no later tombstone of their sale removed."""
    rows = read_stored(spark, stage_dir, "rows")
    tombs = read_stored(spark, stage_dir, "tombstones")
    return SL.apply_tombstones(rows, tombs).select(*SL.STAGE_COLUMNS)


def sale_stage_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the whole raw stage in one batch into a new folder."""
    stage_dir = new_work_dir(spark, "stage-backfill")
    write_stage(decoded_log(spark, source_dir), stage_dir)
    return read_stage(spark, stage_dir)


def stage_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite a stage into a new folder with deleted versions removed."""
    stage_dir = new_work_dir(spark, "stage")
    write_stage(decoded_log(spark, source_dir), stage_dir)
    return compact_stage(spark, stage_dir, new_work_dir(spark, "stage-compacted"))


def replay_quarantine(spark: SparkSession, stage_dir: str, repairs: DataFrame, target_dir: str) -> DataFrame:
    """Write the stage with repaired messages landed in their own places to
    ``target_dir`` and return its surviving rows with the ``repair_id`` that landed
    there.  Landed messages leave the quarantine, so a second replay changes nothing."""
    quarantined = read_stored(spark, stage_dir, "quarantine")
    write_table(SL.usable_repairs(quarantined, repairs), target_dir, "landed")
    landed = read_stored(spark, target_dir, "landed")
    fresh = landed.where(F.col("kind") == "row").select(
        *SL.SALE_COLUMNS, month_key(F.col("sale_date")).alias("sale_yyyymm"), "partition", "offset", "repair_id")
    # The stage's files hold a slice of one month each, so they are copied as they come;
    # only the landed rows are brought together by month.
    rows = read_stored(spark, stage_dir, "rows").unionByName(
        fresh.repartitionByRange("sale_yyyymm", "sale_date", "store_city"), allowMissingColumns=True)
    write_table(rows, target_dir, "rows", partition_by=["sale_yyyymm"],
                sort_by=["sale_date", "store_city", "product_id"])
    removed = landed.where(F.col("kind") == "tombstone").select("sale_id", "partition", "offset")
    write_table(read_stored(spark, stage_dir, "tombstones").unionByName(removed), target_dir, "tombstones")
    write_table(quarantined.join(landed, ["partition", "offset"], "left_anti").select(*quarantined.columns),
                target_dir, "quarantine")
    return SL.apply_tombstones(read_stored(spark, target_dir, "rows"), read_stored(spark, target_dir, "tombstones")) \
        .select(*SL.STAGE_COLUMNS, "repair_id")


def stage_quarantine_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw stage after support's repairs of quarantined messages were fed back in."""
    stage_dir = new_work_dir(spark, "stage")
    write_stage(decoded_log(spark, source_dir), stage_dir)
    return replay_quarantine(spark, stage_dir, read_table(spark, source_dir, "sale_log_repairs"),
                             new_work_dir(spark, "stage-repaired"))


def compact_stage(spark: SparkSession, stage_dir: str, target_dir: str) -> DataFrame:
    """Surviving rows only, partitioned by month, in ``target_dir``; the old folder
    stays readable until callers switch to the new one."""
    survivors = read_stage(spark, stage_dir)
    write_table(survivors, target_dir, "rows", partition_by=["sale_yyyymm"],
                sort_by=["sale_date", "store_city", "product_id"])
    empty_tombs = survivors.select("sale_id", "partition", "offset").limit(0)
    write_table(empty_tombs, target_dir, "tombstones")
    return read_stored(spark, target_dir, "rows").select(*SL.STAGE_COLUMNS)


def stage_rows_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct sales and money per month of the stage."""
    return SL.stage_rows_by_month(sale_stage_backfill(spark, source_dir))


def orphan_sale_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales naming customers, sellers or products that do not exist."""
    people = V.latest_person_versions(read_table(spark, source_dir, "customers"),
                                      read_table(spark, source_dir, "sellers"))
    products_now = V.current_products(read_table(spark, source_dir, "products"))
    key_map = read_table(spark, source_dir, "product_key_map")
    return SL.orphan_references(_current(spark, source_dir), people, products_now, key_map)


def approx_distinct_customers_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers and exact sales per store of current sales."""
    return SL.approx_customers_by_store(_current(spark, source_dir))


def approx_median_check_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th percentile sale total per month of current sales."""
    return SL.approx_check_quantiles_by_month(_current(spark, source_dir))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each month's new customers came back in later months."""
    return SA.customer_retention(_current(spark, source_dir))


def restated_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each month's revenue has moved since the month closed."""
    return SA.restated_revenue_by_month(decoded_log(spark, source_dir), spark.conf.get("spark.sql.session.timeZone"))


def price_realization_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each product sold for against its list price on the day of each sale."""
    return SA.price_realization_by_product(
        _current(spark, source_dir), read_table(spark, source_dir, "products"),
        read_table(spark, source_dir, "product_key_map"), spark.conf.get("spark.sql.session.timeZone"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products most often bought with each product."""
    return SA.products_bought_together(_current(spark, source_dir))


def unit_forecast_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units each store will sell next month, beside past forecasts and sales."""
    return SA.unit_forecast_by_store(_current(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every buyer rated by how recently, how often and for how much they bought."""
    out = new_work_dir(spark, "buyers")
    write_table(CA.buyers(_current(spark, source_dir)), out, "buyers")
    return CA.customer_segments(read_stored(spark, out, "buyers"))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's details over time, each stretch with the sales made in it."""
    out = new_work_dir(spark, "customer-history")
    write_table(CA.customer_periods(read_table(spark, source_dir, "customers")), out, "periods")
    write_table(CA.customer_history(read_stored(spark, out, "periods"), _current(spark, source_dir)), out, "customer_history")
    return read_stored(spark, out, "customer_history")
