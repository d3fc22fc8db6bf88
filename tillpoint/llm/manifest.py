"""A Merkle manifest of a dataset: one digest that vouches for every record.

Each record is a leaf.  The leaves of a group (such as a language) form a binary tree,
and the roots of the groups form one more, whose root vouches for everything.

A tree is cut into aligned blocks of 2**``HEIGHT`` leaves, which tasks build side by side;
the roots of the blocks are the leaves of the next tier, and so on up to one block.  A
block's nodes are stored in van Emde Boas order: the upper half of its levels first,
then each lower half subtree, and each of these again cut at half its height.  A walk
from a leaf to the root so touches few stretches of memory, whatever their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.llm.common import land
from tillpoint.operators.ordering import number_rows

HEIGHT = 10

#: A step of a proof: where the sibling stands (none, left or right), then its digest.
NONE, LEFT, RIGHT = 0, 1, 2
_STEP = 33


def record_digest(*values: Column) -> Column:
    """SHA-256, in lowercase hexadecimal, of the values one after another, each as its
    byte count, a colon and its text; a null value is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]).cast("binary"), 256)


def parent(children: list[bytes]) -> bytes:
    """The digest over one or two nodes, whose digests count as hexadecimal text."""
    return sha256("".join(c.hex() for c in children).encode()).digest()


@lru_cache
def addresses(levels: int) -> list[np.ndarray]:
    """For each level of a full tree, top first, the slots of its nodes from left to right
    in van Emde Boas order."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    trees = 1 << levels // 2
    starts = trees - 1 + np.arange(trees) * ((1 << levels - levels // 2) - 1)
    return upper + [(starts[:, None] + level).ravel() for level in lower]


def height_of(total: int, most: int) -> int:
    """Levels above the leaves in a block of a tree that has ``total`` nodes on this tier."""
    return min(most, (total - 1).bit_length())


def build_block(leaves: list[bytes], height: int) -> bytes:
    """All nodes over the leaves in van Emde Boas order; slots without a node are zero."""
    slots = addresses(height + 1)
    nodes = np.zeros(((2 << height) - 1, 32), np.uint8)
    level = leaves
    for depth in range(height, -1, -1):
        nodes[slots[depth][:len(level)]] = np.frombuffer(b"".join(level), np.uint8).reshape(-1, 32)
        level = [parent(level[i:i + 2]) for i in range(0, len(level), 2)] if depth else level
    return nodes.tobytes()


def climb(nodes: bytes, height: int, leaves: int, at: int) -> bytes:
    """The steps from leaf ``at`` of a block up to the block's root."""
    slots, steps = addresses(height + 1), []
    for depth in range(height, 0, -1):
        there = at ^ 1
        if there < -(-leaves >> height - depth):
            slot = int(slots[depth][there]) * 32
            steps.append(bytes([LEFT if there < at else RIGHT]) + nodes[slot:slot + 32])
        else:
            steps.append(bytes(_STEP))
        at >>= 1
    return b"".join(steps)


def fold(leaf: bytes, steps: bytes) -> bytes:
    """The root that a leaf and its siblings lead to."""
    for i in range(0, len(steps), _STEP):
        side, sibling = steps[i], steps[i + 1:i + _STEP]
        leaf = parent([leaf] if side == NONE else [sibling, leaf] if side == LEFT else [leaf, sibling])
    return leaf


def proof_digest(steps: bytes) -> str:
    """SHA-256 of the siblings' digests, from the leaf up."""
    siblings = [steps[i + 1:i + _STEP].hex() for i in range(0, len(steps), _STEP) if steps[i] != NONE]
    return sha256("".join(siblings).encode()).hexdigest()


def build_tiers(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Blocks of every tier, the lowest first, from (tree, place, total, item), where an
    item has a ``digest`` and ``total`` counts the leaves of its tree."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [build_block([item["digest"] for item in items], height_of(total, height)) for items, total in zip(
                batch.column("items").to_pylist(), batch.column("total").to_pylist())]
            top = pa.array([n[:32] for n in nodes], pa.binary())  # the root always comes first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nodes, pa.binary()), top], [*batch.schema.names, "nodes", "top"])

    tiers = []
    while True:
        blocks = leaves.groupBy("tree", "total", F.shiftright("place", height).alias("block")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("place", "item"))), lambda x: x["item"]).alias("items"))
        kind = T.StructType([*blocks.schema, T.StructField("nodes", T.BinaryType()), T.StructField("top", T.BinaryType())])
        tiers.append(land(blocks.mapInArrow(build, kind), "manifest-blocks"))
        above = tiers[-1].where(F.col("total") > 1 << height)
        if above.isEmpty():
            return tiers
        leaves = above.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / (1 << height)).alias("total"),
                              F.struct(F.col("top").alias("digest")).alias("item"))


def with_steps(tiers: list[DataFrame], roots: DataFrame, height: int) -> DataFrame:
    """The blocks of the lowest tier with the ``steps`` from their roots to the final root,
    given those of each tree's root as (tree, steps)."""

    def hand_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n, first = row["leaves"], row["block"] << height
                own = height_of(row["total"], height)
                steps = [climb(row["nodes"], own, n, i) + row["steps"] for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * n, pa.int64()), pa.array(range(first, first + n), pa.int64()),
                     pa.array(steps, pa.binary())], ["tree", "block", "steps"])

    handed = None
    for blocks in reversed(tiers):
        whole = blocks.where(F.col("total") <= 1 << height).join(roots, "tree")
        if handed is not None:
            whole = whole.unionByName(blocks.where(F.col("total") > 1 << height).join(handed, ["tree", "block"]))
        handed = whole.select("tree", "block", "total", F.size("items").alias("leaves"), "nodes", "steps").mapInArrow(
            hand_down, "tree bigint, block bigint, steps binary")
    return whole


def certify(records: DataFrame, group: str, key: str, fields: list[str], received: dict[str, str] | None = None,
            height: int = HEIGHT) -> DataFrame:
    """Build the manifest over ``records`` and check each record as it was received.

    A leaf is the digest of ``fields``; leaves of a ``group`` stand in the order of
    ``key``.  ``received`` maps a field to the column with the value that arrived
    elsewhere.  Returns ``key``, ``group``, the leaf, the root of its group (``subroot``)
    and of everything (``root``), ``proof_sha256`` over the siblings on the way up,
    ``folded_root``, which the received record and those siblings lead to, and whether
    it is the root (``verified``).

    Null groups form one group, which comes first; null keys come first in theirs, and
    rows with equal keys follow in the order of their leaves, so each repeated row has a
    leaf of its own.  Null and empty values differ.  Other columns are ignored, and an
    empty table gives an empty result."""
    names = received or {}
    leaf = record_digest(*[F.col(f) for f in fields])
    arrived = record_digest(*[F.col(names.get(f, f)) for f in fields])
    same = F.lit(True)
    for old, new in names.items():
        same = same & F.col(old).eqNullSafe(F.col(new))
    leaves = number_rows(records.select(
        F.col(group).alias("grp"), F.col(key).alias("id"), F.unhex(leaf).alias("digest"),
        F.unhex(F.when(~same, arrived)).alias("received")), ["grp", "id", "digest"], "at")
    trees = land(leaves.groupBy("grp").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("total")), "manifest-trees")
    placed = leaves.join(trees, leaves["grp"].eqNullSafe(trees["grp"])).select(
        "tree", (F.col("at") - F.col("tree")).alias("place"), "total", F.struct("digest", "id", "received").alias("item"))
    tiers = build_tiers(placed, height)

    whole = [tier.where(F.col("total") <= 1 << height).select("tree", "top") for tier in tiers]
    tops = land(reduce(DataFrame.unionByName, whole), "manifest-subroots")
    count = tops.count()
    upper = build_tiers(number_rows(tops, ["tree"]).select(
        F.lit(0).cast("bigint").alias("tree"), (F.col("position") - 1).alias("place"),
        F.lit(count).cast("bigint").alias("total"), F.struct(F.col("top").alias("digest"), F.col("tree").alias("of")).alias("item")), height)
    last = upper[-1].select("top").first()
    root = bytes(last["top"]) if last else b""

    def steps_of_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = len(row["items"])
                own = height_of(row["total"], height)
                steps = [climb(row["nodes"], own, n, i) + row["steps"] for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["of"] for x in row["items"]], pa.int64()), pa.array(steps, pa.binary())], ["tree", "steps"])

    start = records.sparkSession.createDataFrame([(0, bytearray())], "tree bigint, steps binary")
    roots = with_steps(upper, start, height).mapInArrow(steps_of_trees, "tree bigint, steps binary")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (total, nodes, above) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("total", "nodes", "steps")])):
                items = batch.column("items").slice(i, 1).flatten()
                digests, arrivals = items.field("digest").to_pylist(), items.field("received").to_pylist()
                found = []
                for at, (own, other) in enumerate(zip(digests, arrivals)):
                    steps = climb(nodes, height_of(total, height), len(digests), at) + above
                    found.append((own.hex(), proof_digest(steps), fold(other or own, steps).hex()))
                tree = pa.array([batch.column("tree")[i].as_py()] * len(found), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [tree, items.field("id"), *[pa.array(c, pa.string()) for c in zip(*found)]],
                    ["tree", "id", "leaf", "proof_sha256", "folded_root"])

    kind = records.schema[key].dataType.simpleString()
    checked = with_steps(tiers, roots, height).mapInArrow(
        check, f"tree bigint, id {kind}, leaf string, proof_sha256 string, folded_root string")
    subroots = land(tops.join(trees, "tree").select("tree", "grp", F.lower(F.hex("top")).alias("subroot")), "manifest-groups")
    return checked.join(subroots, "tree").select(
        F.col("id").alias(key), F.col("grp").alias(group), "leaf", "subroot", F.lit(root.hex()).alias("root"),
        "proof_sha256", "folded_root", (F.col("folded_root") == root.hex()).alias("verified"))
