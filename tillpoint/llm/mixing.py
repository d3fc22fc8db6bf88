"""Mixing sources to target weights by Poisson replication.

A source that should make up a share w of the mixture repeats each of its
documents w * total / size(source) times on average.  The number of copies of one
row comes from inverting the Poisson distribution with that mean at a uniform number
hashed from its id, its text and a seed, so reruns and lost tasks repeat it exactly; rows
without an id count by their place in the table.
The copies are then put in one global random order.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import log, pi

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.common import land, read_documents

def hashed_uniform(*parts: Column) -> Column:
    """A number in (0, 1) that depends on the parts alone."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) / float(2**53)


def log_factorial(k: Column) -> Column:
    """By Stirling's series at k + 8, less the logarithms of the eight factors in between."""
    x = k + 9.0
    series = (x - 0.5) * F.log(x) - x + 0.5 * log(2 * pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return series + 1 / (1260 * F.pow(x, F.lit(5.0))) - sum((F.log(k + float(i)) for i in range(1, 9)), F.lit(0.0))


def with_poisson_steps(rates: DataFrame) -> DataFrame:
    """Add to each (source, rate) the ``steps`` P(X <= k) of its Poisson distribution, from k =
    ``lowest`` on.  Only values within twelve deviations of the rate are tabled, so the
    work grows with the root of the rate."""
    reach = 12 * F.sqrt("rate") + 20
    values = rates.select("source", "rate", F.explode(F.sequence(
        F.greatest(F.lit(0), F.floor(F.col("rate") - reach)), F.ceil(F.col("rate") + reach))).alias("k"))
    mass = F.exp(F.col("k") * F.log("rate") - F.col("rate") - log_factorial(F.col("k")))
    summed = values.withColumn("step", F.sum(mass).over(Window.partitionBy("source", "rate").orderBy("k")))
    return summed.groupBy("source", "rate").agg(
        F.min("k").alias("lowest"), F.array_sort(F.collect_list("step")).alias("steps"))


def poisson_count(uniform: Column) -> Column:
    """The smallest k with P(X <= k) above a uniform number."""
    return (F.col("lowest") + F.size(F.filter("steps", lambda step: step <= uniform))).cast("int")


def source_rates(documents: DataFrame, weights: Mapping[str, float] | None, flatten: float) -> DataFrame:
    """(source, rate): mean copies per document.  Size is measured in UTF-8 bytes plus
    one per document.  Without ``weights`` the target share of a source is its own
    share to the power ``flatten``, scaled to sum to 1; 1 keeps the corpus as it is
    and 0 gives all sources the same share."""
    sizes = documents.groupBy("source").agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).cast("double").alias("bytes"))
    if weights is None:
        wanted = F.pow("bytes", F.lit(float(flatten)))
    else:
        wanted = F.lit(0.0)
        for name, weight in weights.items():
            wanted = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(wanted)
    sizes = land(sizes.withColumn("wanted", wanted), "mix-sources")
    total = sizes.agg(F.sum("bytes").alias("bytes"), F.sum("wanted").alias("wanted")).first()
    share = F.col("wanted") / F.lit(total["wanted"] or 1.0)
    return sizes.select("source", (share * F.lit(total["bytes"] or 0.0) / F.col("bytes")).alias("rate"))


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.5,
                seed: int = 17) -> DataFrame:
    """Repeat documents so that sources reach their target shares, in one random order.

    Adds ``copy`` (1, 2, ...) and ``mix_key`` (a random number that places the copy)
    and keeps the other columns; columns of these names are replaced.  A null source is a
    source of its own, and one that ``weights`` leaves out has weight 0.  Each row draws for
    itself, also where ids are null or repeated; only rows equal in id and text get equal
    numbers of copies.  An empty table stays empty."""
    names = [c for c in documents.columns if c not in ("copy", "mix_key")]
    rates = with_poisson_steps(source_rates(documents, weights, flatten).where(F.col("rate") > 0))
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    rows = documents.select(F.struct(*names).alias("row"), F.xxhash64("doc_id", "text", unnamed).alias("own"))
    # Spark broadcasts the sources if they are few, and else splits large ones over tasks.
    drawn = rows.withColumn("u", hashed_uniform(F.lit(seed), F.col("own"))).join(
        rates, F.col("row.source").eqNullSafe(F.col("source"))).select("row", "own", poisson_count(F.col("u")).alias("copies"))
    repeated = drawn.where("copies > 0").select(
        "row", "own", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    keyed = repeated.select("row.*", "copy", F.xxhash64(F.lit(seed + 1), "own", "copy").alias("mix_key"))
    # A random key deals every copy to a random partition and a random place in it.
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(parts, "mix_key").sortWithinPartitions("mix_key")


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents mixed so that each source weighs the square root of its size."""
    return mix_sources(read_documents(spark, source_dir).select("doc_id", "text", "lang", "source"))
