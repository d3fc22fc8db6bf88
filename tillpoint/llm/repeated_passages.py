"""Passages that stand in a corpus more than once, found by compacting a De Bruijn graph.

Every window of ``size`` words is an edge of the graph, from the node of its first
``size`` - 1 words to that of its last.  Only edges that occur more than once matter:

1. Seeds.  Equal windows have the same smallest seed, a short run of words chosen by
   its hash.  Seeds that occur once rule out most windows before any is written.
2. Edges.  The windows that are left are counted by hash.  Each has a place: a number
   that grows with the order of the documents and the position.  Its first place is the
   edge's source.
3. Paths.  An edge continues the one before it where the node between them does not
   branch: the same word always stands before it, and both occur equally often.  Such
   edges have neighbouring sources, so they compact into paths, each one stretch of one
   document that occurs as a whole wherever it occurs.
4. Spans.  The first edges of the paths are joined with all their places.  Every span
   found so is compared with the words at its source before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.common import land, read_documents, shuffles_dropped
from tillpoint.llm.words import joined_words, slices, spaced_words
from tillpoint.operators.ordering import number_rows

WINDOW, SEED_WORDS = 20, 6
SLICE_BYTES = 4_000_000
_ODD, _ODDER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(words: pa.Array) -> np.ndarray:
    """XXH64 of every word; each different one is hashed once."""
    coded = words.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.cast(pa.binary()).to_pylist()), np.uint64,
                         len(coded.dictionary))
    return hashes[coded.indices.to_numpy(zero_copy_only=False)] if hashes.size else hashes


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, built from runs of 1, 2, 4, 8 ... words."""
    done, covered, step, width = None, 0, hashes, 1
    while True:
        if size & width:
            done = step if done is None else pair_hashes(done, step, covered)
            covered += width
        width *= 2
        if width > size:
            return done
        step = pair_hashes(step, step, width // 2)


def pair_hashes(left: np.ndarray, right: np.ndarray, apart: int) -> np.ndarray:
    """A hash of each left[i] with right[i + apart]."""
    right = right[apart:]
    mixed = (left[:right.size] ^ left[:right.size] >> np.uint64(29)) * _ODD + right[:left.size]
    return (mixed ^ mixed >> np.uint64(32)) * _ODDER


def least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each run of ``size`` values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def windows_of(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Of every window of ``size`` words inside one text: the text and the first word's
    position among all words."""
    owner = np.repeat(np.arange(starts.size - 1), np.diff(starts))
    at = np.flatnonzero(owner[size - 1:] == owner[:max(0, hashes.size - size + 1)])
    return owner[at], at


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def seeds_of_documents(documents: DataFrame, size: int, seed: int) -> DataFrame:
    """(doc_id, text_key, n_words, seeds) of each row of (doc_id, text_key, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                words, starts = spaced_words(texts)
                hashes = word_hashes(words)
                owner, at = windows_of(hashes, starts, size)
                if at.size:
                    runs = run_hashes(hashes, seed)
                    least = least_of(runs, size - seed + 1)[at]
                    # A seed counts once for all windows that share it, and anew where it stands again.
                    new = np.r_[True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (runs[at[:-1]] == least[:-1])]
                    owner, least = owner[new], least[new]
                else:
                    least = np.empty(0, np.uint64)
                cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(row, len(texts)) for c in ("doc_id", "text_key")], pa.array(np.diff(starts)),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), signed(least))],
                    ["doc_id", "text_key", "n_words", "seeds"])
                row += len(texts)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(run, f"doc_id {kind}, text_key bigint, n_words bigint, seeds array<bigint>")


def repeated_edges(documents: DataFrame, size: int, seed: int) -> DataFrame:
    """(edge, at, before) for each window with one of its document's ``seeds``, in rows of
    (start, seeds, text): its hash, its place and a hash of the word before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                words, starts = spaced_words(texts)
                hashes = word_hashes(words)
                owner, at = windows_of(hashes, starts, size)
                least = least_of(run_hashes(hashes, seed), size - seed + 1)[at]
                seeds = batch.column("seeds").slice(row, len(texts))
                theirs = np.repeat(np.arange(len(texts)), np.diff(seeds.offsets.to_numpy()))
                wanted = seeds.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ theirs.astype(np.uint64) * _ODD
                kept = np.isin(least ^ owner.astype(np.uint64) * _ODD, wanted)
                owner, at = owner[kept], at[kept]
                first = batch.column("start").slice(row, len(texts)).to_numpy(zero_copy_only=False)
                inside = at - starts[owner]
                before = np.where(inside > 0, hashes[at - 1] >> np.uint64(32), np.uint64(0)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [signed(run_hashes(hashes, size)[at]), pa.array(first[owner] + inside), pa.array(before)], ["edge", "at", "before"])
                row += len(texts)

    return documents.select("start", "seeds", "text").mapInArrow(run, "edge bigint, at bigint, before int")


def text_start(place: str, longest: int) -> Column:
    """The place of a text's first word, from any place in it."""
    return F.col(place) - F.pmod(F.col(place), F.lit(longest))


def compact_paths(edges: DataFrame, longest: int) -> DataFrame:
    """(edge, source, windows): the first edge of each repeated path, its first place and
    the number of its edges."""
    counted = edges.groupBy("edge").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("source"), F.min("before").alias("low"),
        F.max("before").alias("high")).where("n > 1")
    text = text_start("source", longest)
    in_text = Window.partitionBy(text).orderBy("source")
    joins = (F.lag("source").over(in_text) == F.col("source") - 1) & (F.lag("n").over(in_text) == F.col("n")) & (
        F.col("low") == F.col("high"))
    numbered = counted.withColumn("begins", F.when(joins, 0).otherwise(1)).withColumn(
        "path", F.sum("begins").over(in_text))
    return numbered.groupBy(text.alias("text"), "path").agg(
        F.min_by("edge", "source").alias("edge"), F.min("source").alias("source"),
        F.count(F.lit(1)).alias("windows")).select("edge", "source", "windows")


def span_digest(text: bytes, starts: np.ndarray, at: int, words: int) -> bytes:
    """XXH3, 128 bits, of some words of a text whose words start at ``starts``."""
    return xxhash.xxh3_128_digest(text[starts[at]:starts[at + words] - 1])


def texts_by_word(texts: pa.Array) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """(place, text with one space between words, starts of its words and one past the end)."""
    row = 0
    for part in slices(texts, SLICE_BYTES):
        words, starts = spaced_words(part)
        lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        ends = np.r_[0, np.cumsum(lengths)]
        for i, text in enumerate(joined_words(words, starts).cast(pa.binary()).to_pylist()):
            yield row + i, text, ends[starts[i]:starts[i + 1] + 1] - ends[starts[i]]
        row += len(part)


def source_digests(sources: DataFrame, size: int) -> DataFrame:
    """(edge, digest) for the paths (edge, at, windows) in each row's ``spans``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, edges, digests = batch.column("spans"), [], []
            for row, text, starts in texts_by_word(batch.column("text")):
                for span in spans[row].as_py():
                    edges.append(span["edge"])
                    digests.append(span_digest(text, starts, span["at"], span["windows"] + size - 1))
            yield pa.RecordBatch.from_arrays([pa.array(edges, pa.int64()), pa.array(digests, pa.binary())], ["edge", "digest"])

    return sources.select("text", "spans").mapInArrow(run, "edge bigint, digest binary")


def without_spans(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of rows (doc_id, text, spans): the text without the
    words of those spans (at, windows, digest) that equal their source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, total, removed, left = batch.column("spans"), [], [], []
            for row, text, starts in texts_by_word(batch.column("text")):
                keep = np.ones(starts.size - 1, bool)
                for span in spans[row].as_py() or ():
                    words = span["windows"] + size - 1
                    if span_digest(text, starts, span["at"], words) == span["digest"]:
                        keep[span["at"]:span["at"] + words] = False
                total.append(keep.size)
                removed.append(keep.size - int(keep.sum()))
                if removed[-1]:
                    edges = np.flatnonzero(np.diff(np.r_[False, keep, False])).reshape(-1, 2)
                    text = b" ".join(text[starts[a]:starts[b] - 1] for a, b in edges.tolist())
                left.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", "spans").mapInArrow(
        run, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")


def remove_repeated_passages(documents: DataFrame, size: int = WINDOW, seed: int = SEED_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``documents``.

    A window of ``size`` words that also starts earlier, in a row with a smaller doc_id
    or further up in the same text, is removed with all its words; ``kept`` joins the
    others by one space.  Words stand between ASCII white space and count as they are.

    Null, empty and blank texts have no words.  A null doc_id comes first, rows with equal
    ids follow in the order of a hash of their texts, and rows equal in both count as
    one row, each getting its result.  Other columns are ignored, and an empty table
    gives an empty result.  Documents times words of the longest must stay below 2**63."""
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def with_text(found: DataFrame, how: str = "inner") -> DataFrame:
        """Rows of (doc, more columns) with the texts they belong to."""
        more = [c for c in found.columns if c != "doc"]
        named = found.select(F.col("doc.doc_id").alias("own_id"), F.col("doc.text_key").alias("own_key"), *more)
        same = docs["doc_id"].eqNullSafe(named["own_id"]) & (docs["text_key"] == named["own_key"])
        return docs.join(named, same, how).select("doc_id", "text", *more)

    with shuffles_dropped(documents.sparkSession):
        scanned = land(seeds_of_documents(docs, size, seed), "passages-seeds")
        long = scanned.where(F.size("seeds") > 0)
        longest = (long.agg(F.max("n_words")).first()[0] or 0) + 1
        ordered = number_rows(long.select("doc_id", "text_key").distinct(), ["doc_id", "text_key"])
        numbers = land(ordered.select(F.struct("doc_id", "text_key").alias("doc"), (F.col("position") * longest).alias("start")),
                       "passages-documents")
        single = long.dropDuplicates(["doc_id", "text_key"]).select(
            F.struct("doc_id", "text_key").alias("doc"), F.explode("seeds").alias("seed"))
        repeated = land(single.groupBy("seed").count().where("count > 1").select("seed"), "passages-repeated")
        chosen = land(single.join(repeated, "seed"), "passages-chosen").groupBy("doc").agg(F.collect_set("seed").alias("seeds"))
        # The largest table by far; its places are in order, which zstd packs to a fifth.
        edges = land(repeated_edges(with_text(chosen.join(numbers, "doc")), size, seed), "passages-edges", compression="zstd")
        paths = land(compact_paths(edges, longest), "passages-paths")

        def by_document(spans: DataFrame, place: str, *columns: str) -> DataFrame:
            start = text_start(place, longest)
            listed = spans.groupBy(start.alias("start")).agg(F.collect_set(F.struct(
                (F.col(place) - start).alias("at"), *columns)).alias("spans"))
            return listed.join(numbers, "start").select("doc", "spans")

        digests = land(source_digests(with_text(by_document(paths, "source", "edge", "windows")), size), "passages-digests")
        checked = land(paths.join(digests.dropDuplicates(["edge"]), "edge"), "passages-sources")
        copies = land(edges.select("edge", "at").join(checked.hint("shuffle_hash"), "edge").where("at != source"), "passages-copies")
        spans = land(by_document(copies, "at", "windows", "digest"), "passages-spans")
    return without_spans(with_text(spans, "left"), size)


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words each document has and loses to earlier passages, and a digest of the
    text that is left."""
    found = remove_repeated_passages(read_documents(spark, source_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
