"""Positions over a globally ordered DataFrame without funnelling it through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Instead the rows are range-partitioned on the sort key, sorted inside
each partition and checkpointed, so that partition contents and order are fixed.
Each row's local index comes from ``monotonically_increasing_id`` (partition id in
the upper bits, index in the lower 33), and a small table of per-partition counts,
one row per partition, turns local indexes into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be a
    total order for the result to be deterministic)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running count of rows before each partition.
    before = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna({"_before": 0})
    return (
        ordered.join(F.broadcast(before), "_pid", "left")
        .withColumn(name, F.coalesce(F.col("_before"), F.lit(0)) + local + 1)
        .drop("_pid", "_mono", "_before")
    )


def counts_before(df: DataFrame, by: list[str], name: str = "before") -> DataFrame:
    """The distinct values of ``by`` with the number of rows that sort strictly before them.

    Rows are counted per value first.  The values are then range-partitioned, summed up
    inside each partition, and shifted by the small table of partition sums."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(parts, *by).withColumn(
        "_pid", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.groupBy("_pid").agg(F.sum("_n").alias("_n")).select("_pid", F.sum("_n").over(earlier).alias("_shift"))
    inside = Window.partitionBy("_pid").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    return counts.withColumn("_inside", F.sum("_n").over(inside)).join(F.broadcast(shifts), "_pid").select(
        *by, (F.coalesce("_inside", zero) + F.coalesce("_shift", zero)).alias(name))


def _slice_of(df: DataFrame, order: str, buckets: int, bounds: tuple[int, int] | None) -> Column | None:
    """The slice of the ``order`` range that a row falls into; None for an empty table."""
    lo, hi = bounds or df.agg(F.min(order), F.max(order)).first()
    if lo is None:
        return None
    width = max(1, (int(hi) - int(lo)) // buckets + 1)
    return F.floor((F.col(order) - F.lit(int(lo))) / F.lit(width)).cast("bigint")


def sum_before(df: DataFrame, key: str, order: str, value: Column, name: str, buckets: int = 1024,
               bounds: tuple[int, int] | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``key`` with a smaller
    ``order`` (0 when there is none).  Rows that tie count in an arbitrary order.

    Slices the order range as ``last_before`` does, so that a hot key is spread out."""
    part = _slice_of(df, order, buckets, bounds)
    if part is None:
        return df.withColumn(name, F.lit(0).cast("bigint"))
    inside = Window.partitionBy(key, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    d = df.withColumn("_slice", part).withColumn("_v", value.cast("bigint"))
    carried = d.groupBy(key, "_slice").agg(F.sum("_v").alias("_s")).select(
        key, "_slice", F.sum("_s").over(earlier).alias("_carried"))
    out = d.withColumn("_inside", F.sum("_v").over(inside)).join(carried, [key, "_slice"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(*df.columns, (F.coalesce("_inside", zero) + F.coalesce("_carried", zero)).alias(name))


def last_before(df: DataFrame, key: str, order: str, values: dict[str, Column], buckets: int = 1024,
                bounds: tuple[int, int] | None = None) -> DataFrame:
    """Add, for each name in ``values``, the last non-null value of that expression
    among the rows of the same ``key`` with a smaller ``order`` (null when none).

    A plain window partitioned by ``key`` puts every row of one key into one task.
    Here the order range is cut into ``buckets`` slices: a window per (key, slice)
    scans inside each slice, an aggregate gives each slice's last value, and a
    second window over the small per-slice table carries values from earlier
    slices.  A key holding a large share of all rows is spread over its slices.
    ``bounds``, the smallest and greatest ``order``, saves the job that finds them."""
    names = list(values)
    part = _slice_of(df, order, buckets, bounds)
    if part is None:
        return df.select("*", *[v.alias(n) for n, v in values.items()]).limit(0)
    d = df.withColumn("_slice", part)
    d = d.select("*", *[v.alias(f"_v_{n}") for n, v in values.items()])
    inside = Window.partitionBy(key, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.select("*", *[F.last(f"_v_{n}", ignorenulls=True).over(inside).alias(f"_in_{n}") for n in names])
    per_slice = d.groupBy(key, "_slice").agg(
        *[F.max_by(F.col(f"_v_{n}"), F.when(F.col(f"_v_{n}").isNotNull(), F.col(order))).alias(f"_s_{n}")
          for n in names])
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select(key, "_slice", *[F.last(f"_s_{n}", ignorenulls=True).over(earlier).alias(f"_c_{n}")
                                                for n in names])
    out = d.join(carried, [key, "_slice"], "left")
    return out.select(*df.columns, *[F.coalesce(F.col(f"_in_{n}"), F.col(f"_c_{n}")).alias(n) for n in names])
