"""Structured Streaming jobs over the sales log.

The log is read as a stream from its earliest offset: a folder of Parquet files
with Kafka's columns (key, value, topic, partition, offset, timestamp,
timestampType), or Kafka itself.  Every job writes through ``foreachBatch`` and
keeps progress in a checkpoint folder, so a stopped or crashed job resumes where
it left off, and a replayed micro-batch overwrites exactly the output of its
first attempt:

* stage ingest appends each micro-batch's rows, tombstones and quarantined
  messages under its batch id (dynamic partition overwrite), and readers apply
  tombstones by offset, so any split into micro-batches gives the same stage;
* current sales are kept as a change log: each micro-batch adds the last effective
  message of every sale it moves, tombstones included.  A message only counts when its
  offset is greater than that of the sale's last change, so messages arriving late or out
  of order still apply, and nothing expires;
* live monthly revenue is kept as monthly deltas beside the change log: each
  change retracts the old contribution of its sale and adds the new one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillpoint.functions.codec import money
from tillpoint.operators import sales_log as SL
from tillpoint.plans.storage import read_stored, try_read_stored, write_table
from tillpoint.sources.tables import spread

LOG_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")


def log_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
               options: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales log as a stream from its start: a folder of files with Kafka's
    columns, or ``fmt='kafka'`` with ``subscribe`` and server options."""
    reader = spark.readStream.format(fmt)
    if fmt != "kafka":
        reader = reader.schema(LOG_SCHEMA)
    else:
        reader = reader.option("startingOffsets", "earliest")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path) if path else reader.load()


def _write_batch_part(df: DataFrame, root: str, name: str, batch_id: int, partition_by: list[str],
                      sort_by: list[str] | None = None) -> None:
    out = df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
    if sort_by:
        out = out.sortWithinPartitions(*(partition_by + sort_by))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by + ["_batch"])).parquet(f"{root}/{name}"))


def write_stage_batch(batch: DataFrame, batch_id: int, stage_dir: str) -> None:
    """One micro-batch into the stage: rows by month (sorted by date, city and
    product), tombstones and quarantined messages, all under the batch id."""
    classified = SL.classify_messages(spread(batch, "partition", "offset")).persist()
    try:
        rows = classified.where(F.col("kind") == "row").select(
            *SL.SALE_COLUMNS, (F.year("sale_date") * 100 + F.month("sale_date")).cast("int").alias("sale_yyyymm"),
            "partition", "offset").repartitionByRange("sale_yyyymm", "sale_date", "store_city")
        _write_batch_part(rows, stage_dir, "rows", batch_id, ["sale_yyyymm"], ["sale_date", "store_city", "product_id"])
        tombs = classified.where(F.col("kind") == "tombstone").select("sale_id", "partition", "offset")
        _write_batch_part(tombs, stage_dir, "tombstones", batch_id, [])
        _write_batch_part(SL.quarantine(classified), stage_dir, "quarantine", batch_id, [])
    finally:
        classified.unpersist()


def read_stage(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Stage rows that no later tombstone of their sale removed."""
    rows = try_read_stored(spark, stage_dir, "rows", SL_STAGE_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], SL_STAGE_SCHEMA)
    tombs = try_read_stored(spark, stage_dir, "tombstones", TOMBSTONE_SCHEMA)
    if tombs is None:
        tombs = spark.createDataFrame([], TOMBSTONE_SCHEMA)
    return SL.apply_tombstones(rows, tombs.select("sale_id", "partition", "offset")).select(*SL.STAGE_COLUMNS)


TOMBSTONE_SCHEMA = "sale_id bigint, partition int, offset bigint"
SL_STAGE_SCHEMA = ("sale_id bigint, sale_date date, customer_id bigint, seller_id bigint, product_id bigint, "
                   "sale_quantity bigint, sale_total_price double, store_name string, store_location string, "
                   "store_city string, store_state string, store_country string, store_phone string, "
                   "store_email string, sale_yyyymm int, partition int, offset bigint")


def _start(writer: DataStreamWriter, checkpoint_dir: str, every: str | None) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()


def start_stage_ingest(stream: DataFrame, stage_dir: str, checkpoint_dir: str,
                       every: str | None = None) -> StreamingQuery:
    """Feed the stage with a micro-batch ``every`` interval (such as "1 minute") until the
    query is stopped; without an interval, process what is available and end."""
    return _start(stream.writeStream.foreachBatch(lambda b, i: write_stage_batch(b, i, stage_dir)),
                  checkpoint_dir, every)


def run_stage_ingest(stream: DataFrame, stage_dir: str, checkpoint_dir: str) -> None:
    """Process everything available into the stage, then stop."""
    start_stage_ingest(stream, stage_dir, checkpoint_dir).awaitTermination()


# ------------------------------------------------------------ current sales state

CONTRIBUTION = ("sale_date", "sale_quantity", "sale_total_price")
STATE_SCHEMA = ("sale_id bigint, offset bigint, partition int, kind string, sale_date date, sale_quantity bigint, "
                "sale_total_price double")

#: So many batches of changes, or folds of them, are folded into one.
FOLD = 32


def _block(start: int, size: int) -> str:
    return f"changes/_batch={start}" if size == 1 else f"folds/{start}-{start + size}"


def _blocks(until: int) -> list[str]:
    """Folders that together hold the changes of all batches before ``until``: folds, the
    largest first, then single batches."""
    found, start, size = [], 0, 1
    while size * FOLD <= until:
        size *= FOLD
    while size:
        while start + size <= until:
            found.append(_block(start, size))
            start += size
        size //= FOLD
    return found


def _read_blocks(spark: SparkSession, state_dir: str, blocks: list[str]) -> DataFrame:
    if not blocks:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(*[f"{state_dir}/{b}" for b in blocks])


def _fold_changes(spark: SparkSession, state_dir: str, until: int) -> None:
    """Where a fold is due before batch ``until``, write the last change per sale of the
    batches it covers, with the columns that a retraction needs.  A batch then reads few
    folders, however many batches went before."""
    size = 1
    while until and until % (size * FOLD) == 0:
        first = until - size * FOLD
        parts = [_block(start, size) for start in range(first, until, size)]
        size *= FOLD
        write_table(_last_change(_read_blocks(spark, state_dir, parts)), state_dir, _block(first, size))


def _changes_of(classified: DataFrame, before: DataFrame, as_of: dt.date) -> DataFrame:
    """The last effective message of each sale, where it is later than the sale's last
    change ``before``, with the contribution that it replaces."""
    new = SL.last_per_key(SL.effective_messages(classified, as_of))
    old = _last_change(before.join(new.select("sale_id"), "sale_id", "left_semi"))
    old = old.select("sale_id", *[F.col(c).alias(f"old_{c}") for c in old.columns if c != "sale_id"])
    moved = F.struct("offset", "partition") > F.struct("old_offset", "old_partition")
    return new.join(old, "sale_id", "left").where(F.col("old_offset").isNull() | moved)


def _contribution(changes: DataFrame, prefix: str, sign: int) -> DataFrame:
    kind, day = F.col(f"{prefix}kind"), F.col(f"{prefix}sale_date")
    return changes.where(kind == "row").select(
        F.year(day).alias("sale_year"), F.month(day).alias("sale_month"),
        (money(F.col(f"{prefix}sale_total_price"), "decimal(25,2)") * sign).alias("revenue"),
        (F.col(f"{prefix}sale_quantity") * sign).alias("quantity"), F.lit(sign).cast("bigint").alias("sales"))


def write_changes_batch(batch: DataFrame, batch_id: int, state_dir: str, as_of: dt.date = SL.DEFAULT_AS_OF) -> None:
    """One micro-batch of the log: the changes it makes to current sales, and the monthly
    deltas (new contribution minus the retracted old one), under the batch id."""
    spark = batch.sparkSession
    _fold_changes(spark, state_dir, batch_id)
    before = _read_blocks(spark, state_dir, _blocks(batch_id))
    classified = SL.classify_messages(spread(batch, "partition", "offset")).select(
        "partition", "offset", "kind", *SL.SALE_COLUMNS).persist()
    changes = _changes_of(classified, before, as_of).persist()
    try:
        # Written even when empty: later batches read every folder.
        write_table(changes.select("sale_id", "offset", "partition", "kind", *SL.SALE_COLUMNS[1:]),
                    state_dir, _block(batch_id, 1))
        deltas = _contribution(changes, "", 1).unionByName(_contribution(changes, "old_", -1))
        monthly = deltas.groupBy("sale_year", "sale_month").agg(
            F.sum("revenue").alias("revenue"), F.sum("quantity").alias("quantity"), F.sum("sales").alias("sales"))
        _write_batch_part(monthly, state_dir, "monthly_deltas", batch_id, [])
    finally:
        changes.unpersist()
        classified.unpersist()


def start_current_sales(stream: DataFrame, state_dir: str, checkpoint_dir: str,
                        as_of: dt.date = SL.DEFAULT_AS_OF, every: str | None = None) -> StreamingQuery:
    """Feed the change log and the monthly deltas; ``every`` as in ``start_stage_ingest``."""
    return _start(stream.writeStream.foreachBatch(lambda b, i: write_changes_batch(b, i, state_dir, as_of)),
                  checkpoint_dir, every)


def run_current_sales(stream: DataFrame, state_dir: str, checkpoint_dir: str,
                      as_of: dt.date = SL.DEFAULT_AS_OF) -> None:
    """Process everything available into the change log and monthly deltas, then stop."""
    start_current_sales(stream, state_dir, checkpoint_dir, as_of).awaitTermination()


def _changes_since(spark: SparkSession, state_dir: str, compacted_dir: str | None, name: str) -> DataFrame:
    """A change table: the compacted copy (when given) plus the batches after it."""
    recent = read_stored(spark, state_dir, name)
    if compacted_dir is None:
        return recent
    upto = read_stored(spark, compacted_dir, "_upto").agg(F.max("batch")).first()[0]
    base = read_stored(spark, compacted_dir, name)
    return base.unionByName(recent.where(F.col("_batch") > F.lit(upto)))


def _last_change(changes: DataFrame) -> DataFrame:
    return changes.groupBy("sale_id").agg(
        F.max_by(F.struct(*[c for c in changes.columns if c not in ("sale_id", "_batch")]),
                 F.struct("offset", "partition")).alias("_m")).select("sale_id", "_m.*")


def read_current_sales(spark: SparkSession, state_dir: str, compacted_dir: str | None = None) -> DataFrame:
    """Live sales: the last change per sale, when it is a row."""
    last = _last_change(_changes_since(spark, state_dir, compacted_dir, "changes"))
    return last.where(F.col("kind") == "row").select(*SL.SALE_COLUMNS, "partition", "offset")


def _monthly(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("sale_year", "sale_month").agg(
        F.sum("revenue").cast("decimal(25,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"), F.sum("sales").cast("bigint").alias("sales"))


def read_live_revenue(spark: SparkSession, state_dir: str, compacted_dir: str | None = None) -> DataFrame:
    """Monthly revenue, units and live sales: the sum of all monthly deltas; months
    whose last sale was retracted drop out."""
    monthly = _monthly(_changes_since(spark, state_dir, compacted_dir, "monthly_deltas"))
    return monthly.where(F.col("sales") > 0)


def compact_changes(spark: SparkSession, state_dir: str, compacted_dir: str) -> int:
    """Fold the change log and the monthly deltas up to the latest finished batch
    into ``compacted_dir`` (a new folder): one change per sale and one delta row
    per month.  Readers given ``compacted_dir`` read it plus later batches only,
    so reading costs the live state plus recent changes, not the whole history.
    The stream keeps writing to ``state_dir``.  Returns the folded batch id."""
    changes = read_stored(spark, state_dir, "changes")
    upto = changes.agg(F.max("_batch")).first()[0]
    done = changes.where(F.col("_batch") <= F.lit(upto))
    last = _last_change(done).withColumn("_batch", F.lit(upto).cast("bigint"))
    last.write.mode("overwrite").parquet(f"{compacted_dir}/changes")
    deltas = read_stored(spark, state_dir, "monthly_deltas").where(F.col("_batch") <= F.lit(upto))
    _monthly(deltas).withColumn("_batch", F.lit(upto).cast("bigint")).write.mode("overwrite").parquet(
        f"{compacted_dir}/monthly_deltas")
    spark.createDataFrame([(upto,)], "batch bigint").write.mode("overwrite").parquet(f"{compacted_dir}/_upto")
    return int(upto)
