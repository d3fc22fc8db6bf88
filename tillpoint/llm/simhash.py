"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

1. Each text becomes a 64-bit fingerprint: a bit is 1 when it is set in more than
   half of the hashes of the text's word shingles.
2. Fingerprints that differ in at most d bits are equal in at least two of d + 2
   blocks of bits.  So each distinct fingerprint is filed under every pair of blocks,
   and only fingerprints that share a filed value are compared.
3. A file of close fingerprints is searched by growing clusters: each member is
   compared with those that no cluster holds yet, and one link per member comes out,
   never all pairs.  Files above ``FILE_ROWS`` are cut into tiles, and every pair of
   tiles is searched, so no task holds a whole hot file and no link is lost.
4. The links are contracted to connected components, shuffled by fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.common import land, plain_words, read_documents

SEED = 42
FILE_ROWS = 32_768
_BLOCK = 262_144


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words; a shorter text is one shingle."""
    words = plain_words(text)
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words]
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)


def fingerprints(hashes: list[np.ndarray]) -> np.ndarray:
    """The 64-bit majority vote of each array of hashes; 0 for an empty one."""
    sizes = np.array([len(h) for h in hashes], np.int64)
    votes = np.zeros((len(hashes), 64), np.int64)
    joined = np.concatenate([*hashes, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(hashes)), sizes)
    for at in range(0, len(joined), _BLOCK):
        part, own = joined[at:at + _BLOCK], owner[at:at + _BLOCK]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        votes[own[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    packed = np.packbits(votes * 2 > sizes[:, None], axis=1, bitorder="little")
    return packed.view("<u8").ravel().astype(np.uint64)


def fingerprint_documents(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint bigint) for every row; null and blank texts give 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, hashes, held = [], [], 0
            for text in batch.column(1):
                hashes.append(shingle_hashes(text.as_py(), shingle))
                held += len(hashes[-1])
                if held > _BLOCK:
                    found.append(fingerprints(hashes))
                    hashes, held = [], 0
            found.append(fingerprints(hashes))
            values = np.concatenate(found).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, fingerprint bigint")


def block_masks(max_bits: int) -> list[int]:
    """A mask for each pair of max_bits + 2 blocks, as signed 64-bit numbers."""
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def grow_clusters(values: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that connect everything connected at ``max_bits`` among distinct values;
    at most one link for each value."""
    left, near, far = values, [], []
    while left.size > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and left.size:
            value = waiting.pop()
            close = np.bitwise_count(left ^ value) <= max_bits
            if close.any():
                found = left[close]
                near += [value] * found.size
                far += found.tolist()
                waiting += list(found)
                left = left[~close]
    return near, far


def close_pairs(prints: DataFrame, max_bits: int = 3, file_rows: int = FILE_ROWS) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all those that
    steps of at most ``max_bits`` bits connect."""
    distinct = prints.select("fingerprint").distinct()
    filed = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")).alias("value"))
        for i, m in enumerate(block_masks(max_bits))])).alias("file"))
    filed = land(filed.select("fingerprint", "file.*"), "simhash-files")
    shared = filed.groupBy("block", "value").count().where("count > 1")
    tiles = F.ceil(F.col("count") / F.lit(file_rows)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    dealt = (
        filed.join(shared, ["block", "value"]).withColumn("tiles", tiles).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("block", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                "fingerprint")
    )
    group = ["block", "value", "low", "high"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 5), np.int64)
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            kept = np.concatenate([kept, rows])
            ends = np.flatnonzero((kept[1:, :4] != kept[:-1, :4]).any(axis=1)) + 1
            if ends.size:  # the last group may go on in the next batch
                yield links(kept[:ends[-1]], ends[:-1])
                kept = kept[ends[-1]:]
        yield links(kept, np.flatnonzero((kept[1:, :4] != kept[:-1, :4]).any(axis=1)) + 1)

    def links(rows: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        near, far = [], []
        for values in np.split(np.ascontiguousarray(rows[:, 4]).view(np.uint64), cuts):
            a, b = grow_clusters(values, max_bits)
            near += a
            far += b
        pair = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (near, far)]
        return pa.RecordBatch.from_arrays(pair, ["a", "b"])

    return (dealt.repartition(*group).sortWithinPartitions(*group)
            .mapInArrow(search, "a bigint, b bigint").distinct())


def connect(links: DataFrame) -> DataFrame:
    """(node, label): nodes of one connected component share a label.

    In each round every node joins the neighbour with the smallest salted hash (or
    stays, if its own is smaller), and links between joined nodes go.  Random hashes
    leave a constant share of the nodes at most, so the rounds grow with the
    logarithm of the largest component."""
    left = land(links.select("a", "b"), "simhash-links")
    labels = left.select(F.col("a").alias("node")).union(left.select("b")).distinct().select(
        "node", F.col("node").alias("label"))
    salt = 0
    while left.limit(1).count():
        salt += 1

        def rank(c: str):
            return F.struct(F.xxhash64(F.lit(salt), F.col(c)).alias("rank"), F.col(c).alias("node"))

        both = left.union(left.select("b", "a"))
        joined = land(both.groupBy("a").agg(F.min(rank("b")).alias("best")).select(
            F.col("a").alias("node"), F.least(F.col("best"), rank("a"))["node"].alias("to")), "simhash-joined")
        labels = land(labels.join(joined.withColumnRenamed("node", "label"), "label", "left").select(
            "node", F.coalesce("to", "label").alias("label")), "simhash-labels")
        left = land(
            left.join(joined.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "simhash-links")
    return labels


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    component_id is the smallest doc_id that links of at most ``max_bits`` differing
    bits reach.  Null, empty and blank texts have fingerprint 0, which links like any
    other.  Repeated rows stay, other columns are ignored, and an empty table gives
    an empty result."""
    prints = land(fingerprint_documents(documents, shingle), "simhash-prints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = connect(close_pairs(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = land(labels.join(first, "fingerprint"), "simhash-linked")
    reached = linked.groupBy("label").agg(F.min("first_id").alias("reached_id"))
    # Landed, so that the join below is a plain one of two tables, which Spark splits
    # where many documents share a fingerprint.
    components = land(first.join(
        linked.join(reached, "label").select("fingerprint", "reached_id"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("reached_id", "first_id").alias("component_id")), "simhash-components")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def link_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_documents(spark, source_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
