"""Benchmark decontamination with a positional inverted index of the documents.

The index is divided by document: each task turns its documents into postings (for
each term that test items use, the ascending positions at which it stands) and
answers all test phrases on its own part, so neither texts nor postings are
shuffled.  A phrase starts from its rarest term: that term's postings, moved back by
its place in the phrase, are the possible starts, and the other terms, rarest first,
must stand at their places from there (exact match) or within ``slop`` words of them
(proximity match).

The test items go to the tasks in blocks of bounded size, one mapping step for each
block, so the index may be asked about any number of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.common import letter_words, read_documents, text_chunks
from tillpoint.sources.tables import read_table

WINDOW = 10
SLOP = 2
#: Bytes of test items in one block, and of documents that are indexed together.
ITEM_BYTES = 16_000_000
INDEX_BYTES = 16_000_000
_STARTS = 1_000_000


class Phrases:
    """Windows of test items as rows of term numbers, -1 after the end of short ones."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.terms: dict[bytes, int] = {}
        seen: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.terms.setdefault(w, len(self.terms)) for w in letter_words(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                seen.setdefault(tuple(ids[at:at + window]), set()).add(item)
        self.items = [sorted(x for x in names if x is not None) for names in seen.values()]
        self.lengths = np.array([len(p) for p in seen], np.int64)
        self.rows = np.full((len(seen), window), -1, np.int64)
        for i, phrase in enumerate(seen):
            self.rows[i, :len(phrase)] = phrase


class Index:
    """Postings of a group of documents, whose words follow each other in ``ids``."""

    def __init__(self, texts: list[bytes], terms: dict[bytes, int], gap: int):
        """gap: empty positions after each document, so that no match goes on in the next."""
        words = [letter_words(t) for t in texts]
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.first = np.cumsum(self.sizes + gap) - self.sizes - gap
        self.ids = np.full(int((self.sizes + gap).sum()), -2, np.int64)
        for at, own in zip(self.first.tolist(), words):
            self.ids[at:at + len(own)] = [terms.get(w, -2) for w in own]
        held = np.flatnonzero(self.ids >= 0)
        self.postings = held[np.argsort(self.ids[held], kind="stable")]
        self.counts = np.bincount(self.ids[held], minlength=len(terms))
        self.begins = np.cumsum(self.counts) - self.counts

    def stands(self, term: np.ndarray, place: np.ndarray, slop: int) -> np.ndarray:
        """Whether each term stands within ``slop`` words of its place."""
        found = np.zeros(len(term), bool)
        for shift in range(-slop, slop + 1):
            at = place + shift
            inside = (at >= 0) & (at < len(self.ids))
            found |= inside & (self.ids[np.where(inside, at, 0)] == term)
        return found

    def find(self, phrases: Phrases, slop: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(phrase, start, document, exact) of all matches, in parts."""
        rows, width = phrases.rows, phrases.rows.shape[1]
        if not len(rows) or not len(self.postings):
            return []
        often = np.where(rows >= 0, self.counts[rows], np.iinfo(np.int64).max)
        order = np.argsort(often, axis=1, kind="stable")
        able = np.flatnonzero(often.min(axis=1) > 0)
        rarest = rows[able, order[able, 0]]
        upto = np.cumsum(self.counts[rarest])
        found = []
        for part in np.split(np.arange(len(able)), np.flatnonzero(np.diff(upto // _STARTS)) + 1):
            counts = self.counts[rarest[part]]
            phrase = np.repeat(able[part], counts)
            nth = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = self.postings[np.repeat(self.begins[rarest[part]], counts) + nth] - order[phrase, 0]
            for k in range(1, width):
                place = order[phrase, k]
                term = rows[phrase, place]
                keep = (term < 0) | self.stands(term, start + place, slop)
                phrase, start = phrase[keep], start[keep]
            document = np.searchsorted(self.first, start + order[phrase, 0], side="right") - 1
            exact = np.ones(len(phrase), bool)
            for place in range(width):
                term = rows[phrase, place]
                exact &= (term < 0) | self.stands(term, start + place, 0)
            found.append((phrase, start, document, exact))
        return found

    def matches(self, phrases: Phrases, slop: int) -> tuple[np.ndarray, list[set], list[set]]:
        """Hit mark of each position, and by document the items with an exact and with
        any match."""
        edges = np.zeros(len(self.ids) + 1, np.int64)
        full, near = [set() for _ in self.first], [set() for _ in self.first]
        for phrase, start, document, exact in self.find(phrases, slop):
            np.add.at(edges, start[exact], 1)
            np.add.at(edges, start[exact] + phrases.lengths[phrase[exact]], -1)
            for d, p, e in np.unique(np.column_stack([document, phrase, exact]), axis=0).tolist():
                near[d].update(phrases.items[p])
                if e:
                    full[d].update(phrases.items[p])
        return np.cumsum(edges[:-1]) > 0, full, near


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The test items in blocks of about ``block_bytes`` of text."""
    rows = items.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield [(r["item"], bytes(r["text"])) for r in own.collect()]


def find_items(documents: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = SLOP,
               block_bytes: int = ITEM_BYTES) -> DataFrame:
    """Which words of each document repeat test items.

    Adds to every row of ``documents`` n_words, n_hit (words inside an exact match of a
    window, which is ``window`` consecutive words of an item, or all words of a shorter
    one), items (ids with exact matches) and near_items (ids with exact or proximity
    matches), sorted as strings.  Null texts have no words; items without words match
    nothing; items without an id mark words but are not listed; repeated rows and other
    columns stay, and columns of the four names are replaced."""
    names = [c for c in documents.columns if c not in ("n_words", "n_hit", "items", "near_items", "_hit")]
    none = F.array().cast("array<string>")
    # _hit has one byte for each word: the marks of all blocks of items so far.
    found = documents.select(*names, F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_hit"),
                             none.alias("items"), none.alias("near_items"), F.lit(b"").alias("_hit"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema)
    for block in item_blocks(items, block_bytes):
        found = found.mapInArrow(_search(documents.sparkSession.sparkContext.broadcast(block), window, slop), schema)
    return found.drop("_hit")


def _search(block, window: int, slop: int):
    """The mapping step that asks each task's index about one block of items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(block.value, window)
        for batch in batches:
            for at, part in text_chunks(batch.column("text").cast(pa.binary()), INDEX_BYTES):
                rows = batch.slice(at, len(part))
                index = Index(part, phrases.terms, window + slop)
                marks, full, near = index.matches(phrases, slop)
                hits = [marks[first:first + size] for first, size in zip(index.first, index.sizes)]
                before = rows.column("_hit").to_pylist()
                hits = [new | np.frombuffer(old, bool) if old else new for new, old in zip(hits, before)]
                values = {
                    "n_words": pa.array(index.sizes), "n_hit": pa.array([int(h.sum()) for h in hits], pa.int64()),
                    "_hit": pa.array([h.tobytes() for h in hits], pa.binary()),
                } | {name: pa.array([sorted(new.union(old)) for new, old in zip(sets, rows.column(name).to_pylist())],
                                    pa.list_(pa.string())) for name, sets in (("items", full), ("near_items", near))}
                yield pa.RecordBatch.from_arrays(
                    [values.get(name, rows.column(name)) for name in batch.schema.names], batch.schema.names)

    return run


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark words and items in every document."""
    found = find_items(read_documents(spark, source_dir).select("doc_id", "text"),
                       read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("bigint").alias("n_near_items"))
