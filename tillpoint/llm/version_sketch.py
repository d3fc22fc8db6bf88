"""Document fingerprints that tell how much of a text two versions share.

A text's passages (lines, long ones cut into pieces) are hashed to digests, and the
digests go into an invertible Bloom lookup sketch: CELLS cells, each digest in one cell
of every third, and each cell holding a count, the XOR of its digests and the XOR of
their check hashes.  Subtracting the cells of two versions leaves the digests that only
one of them has.  Peeling reads them: a cell with one digest left gives it away, and
taking it out of its other cells may free the next.

When digests stay stuck, the difference is too large for the sketch.  It is then retried
with eight times the cells: one sketch for each eighth of the digests, and again so for
those eighths that still fail, so long texts cost what their differences cost.

Everything is one expression per row: no shuffle, and memory for one text at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.common import read_documents

PASSAGE = 128
CELLS = 12
#: Each retry reads three more bits of a digest; after 21 all 63 have been used.
_RETRIES = 21


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def passage_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's passages."""
    pieces = F.regexp_extract_all(text, F.lit(f"(.{{1,{PASSAGE}}})"), F.lit(1))
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p)))


def check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(1))


def cell_keys() -> Column:
    """(mask, bits) of each cell: it holds the digests that have those bits under the mask.
    Each third of the cells looks at two other bits."""
    return F.array(*[
        F.struct(F.lit(3 << at).cast("bigint").alias("mask"), F.lit(place << at).cast("bigint").alias("bits"))
        for at in (32, 42, 52) for place in range(CELLS // 3)])


def in_cell(digest: Column, key: Column) -> Column:
    return digest.bitwiseAND(key["mask"]) == key["bits"]


def cell(count: Column, digest: Column, checked: Column) -> Column:
    return F.struct(count.alias("n"), digest.alias("digest"), checked.alias("checked"))


def sketch(digests: Column) -> Column:
    """The cells of a set of digests."""
    empty = cell(F.lit(0), F.lit(0).cast("bigint"), F.lit(0).cast("bigint"))
    return F.transform(cell_keys(), lambda key: F.aggregate(
        F.filter(digests, lambda d: in_cell(d, key)), empty,
        lambda c, d: cell(c["n"] + 1, c["digest"].bitwiseXOR(d), c["checked"].bitwiseXOR(check(d)))))


def subtract(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: cell(
        a["n"] - b["n"], a["digest"].bitwiseXOR(b["digest"]), a["checked"].bitwiseXOR(b["checked"])))


def peel(cells: Column) -> Column:
    """Digests that only one version has, or null when some can't be recovered.  Every
    round that finds any empties a cell for good, so CELLS rounds are enough."""
    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(False).alias("stuck"))

    def take(cells: Column, taken: Column) -> Column:
        return F.zip_with(cells, cell_keys(), lambda c, key: F.aggregate(
            F.filter(taken, lambda t: in_cell(t["digest"], key)), c,
            lambda left, t: cell(left["n"] - t["n"], left["digest"].bitwiseXOR(t["digest"]),
                                 left["checked"].bitwiseXOR(t["checked"]))))

    def one_round(state: Column, _: Column) -> Column:
        single = F.array_distinct(F.filter(
            state["cells"], lambda c: (F.abs(c["n"]) == 1) & (check(c["digest"]) == c["checked"])))
        return F.when(state["stuck"], state).otherwise(let(single, lambda taken: F.when(
            F.size(taken) == 0, F.struct(state["cells"].alias("cells"), state["found"].alias("found"),
                                         F.lit(True).alias("stuck"))).otherwise(
            F.struct(take(state["cells"], taken).alias("cells"),
                     F.concat(state["found"], F.transform(taken, lambda t: t["digest"])).alias("found"),
                     F.lit(False).alias("stuck")))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(CELLS)), start, one_round, lambda state: F.when(
        F.forall(state["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0)), state["found"]))


def differing_digests(left: Column, right: Column) -> Column:
    """The digests that only one of two sets has, recovered from their sketches."""
    pair = F.struct(left.alias("left"), right.alias("right"))
    none = F.array().cast("array<bigint>")
    start = F.struct(F.array(pair).alias("waiting"), none.alias("found"))

    def attempt(state: Column, retry: Column) -> Column:
        tried = F.transform(state["waiting"], lambda p: F.struct(
            p.alias("pair"), peel(subtract(sketch(p["left"]), sketch(p["right"]))).alias("found")))

        def eighths(p: Column) -> Column:
            def own(digests: Column, part: Column) -> Column:
                return F.filter(digests, lambda d: F.call_function(
                    "shiftrightunsigned", d, retry * 3).bitwiseAND(F.lit(7)) == part)

            return F.transform(F.sequence(F.lit(0), F.lit(7)), lambda part: F.struct(
                own(p["left"], part).alias("left"), own(p["right"], part).alias("right")))

        return F.when(F.size(state["waiting"]) == 0, state).otherwise(let(tried, lambda done: F.struct(
            F.filter(F.flatten(F.transform(F.filter(done, lambda x: x["found"].isNull()), lambda x: eighths(x["pair"]))),
                     lambda p: F.size(p["left"]) + F.size(p["right"]) > 0).alias("waiting"),
            F.concat(state["found"], F.flatten(F.transform(
                F.filter(done, lambda x: x["found"].isNotNull()), lambda x: x["found"]))).alias("found"))))

    return F.aggregate(F.sequence(F.lit(0), F.lit(_RETRIES)), start, attempt, lambda state: state["found"])


def likeness(left: Column, right: Column) -> Column:
    """Shared passages over all passages of two texts, from 0 to 1; 1 if neither has any."""
    return let(F.size(differing_digests(left, right)), lambda apart: F.when(
        F.size(left) + F.size(right) == 0, F.lit(1.0)).otherwise(
        (F.size(left) + F.size(right) - apart) / (F.size(left) + F.size(right) + apart)))


def fingerprint(digests: Column) -> Column:
    """The cells of the first sketch in hexadecimal."""
    return F.array_join(F.transform(sketch(digests), lambda c: F.concat(
        F.lower(F.hex(c["n"])), F.lit(":"), F.lower(F.hex(c["digest"])), F.lit(":"), F.lower(F.hex(c["checked"])))), " ")


def with_next(df: DataFrame, key: str, values: dict[str, str], slice_rows: int = 2_000) -> DataFrame:
    """Add to each row the values of the row that follows by its integer ``key`` (after
    the last: the first), where ``values`` maps a new column to the one it repeats.

    The range of keys is cut into equal slices, for ``slice_rows`` rows each if keys are
    evenly spread, 100,000 slices at most.  The rows with a slice's first key are sent to
    the slice before as well, so each slice knows what follows it and rows are shuffled
    once.  Equal keys follow each other in the order of a hash; null keys come first."""
    low, high, rows = df.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    slices = max(1, min(100_000, rows // slice_rows))
    width = ((high or 0) - (low or 0)) // slices + 1
    placed = df.withColumn("_slice", F.coalesce(F.floor((F.col(key) - F.lit(low or 0)) / width), F.lit(0)).cast("int"))
    firsts = placed.groupBy("_slice").agg(F.min(F.struct(F.col(key))).alias("first")).orderBy("_slice").collect()
    # One row a slice: its first key, and where the rows with that key go a second time.
    guests = df.sparkSession.createDataFrame(
        [(r["_slice"], r["first"][0], firsts[i - 1]["_slice"], i == 0) for i, r in enumerate(firsts)],
        "_slice int, _first bigint, _before int, _wraps boolean")
    own = F.struct(F.col("_slice").alias("slice"), F.lit(False).alias("guest"), F.lit(False).alias("wraps"))
    again = F.struct(F.col("_before").alias("slice"), F.lit(True).alias("guest"), F.col("_wraps").alias("wraps"))
    dealt = placed.join(F.broadcast(guests), "_slice").select(*df.columns, F.explode(
        F.when(F.col(key).eqNullSafe(F.col("_first")), F.array(own, again)).otherwise(F.array(own))).alias("_in"))
    order = Window.partitionBy("_in.slice").orderBy(
        F.col("_in.wraps"), F.col(key), F.xxhash64(*df.columns), F.col("_in.guest"))
    return (dealt.select("*", *[F.lead(old).over(order).alias(new) for new, old in values.items()])
            .where("not _in.guest").drop("_in"))


def compare_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, whose second half
    is taken from the next document, and how alike both and the two documents are."""
    docs = read_documents(spark, source_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs.withColumn("digests", passage_digests(F.col("text"))), "doc_id",
                     {"next_text": "text", "next_digests": "digests"})
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half))
    edited_row = let(edited, lambda text: F.struct(
        F.sha2(text.cast("binary"), 256).alias("sha256"), passage_digests(text).alias("digests")))
    return docs.select("doc_id", n.cast("bigint").alias("n_chars"), "digests", "next_digests",
                       edited_row.alias("edited")).select(
        "doc_id", "n_chars", F.col("edited.sha256").alias("edited_sha256"),
        fingerprint(F.col("digests")).alias("fingerprint"),
        fingerprint(F.col("edited.digests")).alias("edited_fingerprint"),
        likeness(F.col("digests"), F.col("edited.digests")).alias("near_edited"),
        likeness(F.col("digests"), F.col("next_digests")).alias("near_next"))
