"""Stretches of a text that repeat themselves: word runs with a period.

A run is a stretch of words in which words a period apart are equal, at least
``repeats`` periods and ``least`` words long, that no neighbouring word extends.

Two equal stretches that differ in the words before and behind them are a maximal
pair.  If their starts are d words apart and they are l >= d words long, then the
l + d words from the first start have period d and no neighbour extends them: the pair
is a run, and every run is such a pair.  Maximal pairs come out of the tree of LCP
intervals over the sorted suffixes, built from the longest common prefix to the
shortest: where intervals join, starts from different ones have different words behind
their common prefix, and each interval keeps its starts in one list for each word that
stands before them, so only lists of different words are paired.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.words import joined_words, slices, spaced_words

LEAST, REPEATS = 24, 3
SLICE_BYTES = 4_000_000


def refine(ranks: np.ndarray, second: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank the suffixes ``among`` by their present rank, then by ``second``.  A rank is
    the number of suffixes that are smaller.  Also returns those that still tie."""
    order = np.lexsort((second, ranks[among]))
    at, first, then = among[order], ranks[among][order], second[order]
    place = np.arange(at.size)
    group = np.r_[True, first[1:] != first[:-1]]
    tie = np.r_[group[1:] | (then[1:] != then[:-1]), True]  # the next one differs
    start = np.r_[True, tie[:-1]]
    finer = ranks.copy()
    finer[at] = first + np.maximum.accumulate(np.where(start, place, 0)) - np.maximum.accumulate(
        np.where(group, place, 0))
    return finer, at[~(start & tie)]


def sorted_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the length of the prefix that each shares with the one
    before; shared prefixes under ``least`` words count as 0.

    Ranks by the first 1, 2, 4, 8 ... words are kept, so that common prefixes are
    measured from the longest step to the shortest, for all suffixes at once."""
    ranks, tied = refine(np.zeros(words.size, np.int64), words, np.arange(words.size))
    steps, width = [ranks], 1
    while tied.size:
        behind = tied + width
        second = np.where(behind < words.size, ranks[np.minimum(behind, words.size - 1)], -1)
        ranks, tied = refine(ranks, second, tied)
        steps.append(ranks)
        width *= 2
    order = np.empty(words.size, np.int64)
    order[ranks] = np.arange(words.size)
    shared = np.zeros(words.size, np.int64)
    one, other, rows = order[:-1], order[1:], np.arange(1, words.size)
    for power in range(len(steps) - 1, -1, -1):
        a, b = one + shared[rows], other + shared[rows]
        inside = np.maximum(a, b) < words.size
        same = inside & (steps[power][np.where(inside, a, 0)] == steps[power][np.where(inside, b, 0)])
        shared[rows[same]] += 1 << power
    shared[shared < least] = 0
    return order, shared


class Interval:
    """Starts of one common prefix: all of them in order, and in one list for each word
    that stands before them."""

    def __init__(self, start: int, before: int):
        self.starts, self.by_word = [start], {before: [start]}


def join(one: Interval, other: Interval, length: int, before: np.ndarray, found: set[tuple[int, int, int]],
         least: int, repeats: int) -> Interval:
    """Join two intervals at the prefix of ``length`` words and add the runs among the
    maximal pairs between them to ``found`` as (start, length, period).

    Starts that near each other overlap so far that the words between them repeat.  So all
    but the first of them follow the same word, and the nearest and the farthest name
    the lists that can hold a partner."""
    small, large = sorted((one, other), key=lambda x: len(x.starts))
    reach = length // (repeats - 1)
    for word, starts in small.by_word.items():
        for at in starts:
            low, high = bisect_left(large.starts, at - reach), bisect_right(large.starts, at + reach)
            if low == high:
                continue
            ahead = min(bisect_right(large.starts, at), high - 1)
            for partner in {int(before[large.starts[i]]) for i in (low, ahead, high - 1)} - {word}:
                near = large.by_word[partner]
                for there in near[bisect_left(near, at - reach):bisect_right(near, at + reach)]:
                    period = abs(at - there)
                    if length + period >= least:
                        found.add((min(at, there), length + period, period))
    for word, starts in small.by_word.items():
        mine = large.by_word.setdefault(word, [])
        for at in starts:
            insort(mine, at)
            insort(large.starts, at)
    return large


def shortest_prefix(least: int, repeats: int) -> int:
    """Words that the two stretches of a run's pair have at least: all but one period."""
    return -(-least * (repeats - 1) // repeats)


def runs(words: np.ndarray, least: int = LEAST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run, by start, then period.

    ``words`` are numbers, one for each different word."""
    order, shared = sorted_suffixes(words, shortest_prefix(least, repeats))
    before = np.r_[-1, words[:-1]]
    found: set[tuple[int, int, int]] = set()
    open_: list[tuple[int, Interval]] = []  # (common prefix with what follows, interval), ever longer
    last = None
    for i in np.flatnonzero((shared > 0) | np.r_[shared[1:] > 0, False]).tolist():
        length, start = int(shared[i]), int(order[i])
        while open_ and open_[-1][0] > length:
            depth, earlier = open_.pop()
            last = join(earlier, last, depth, before, found, least, repeats)
        if length:
            if open_ and open_[-1][0] == length:
                last = join(open_.pop()[1], last, length, before, found, least, repeats)
            open_.append((length, last))
        last = Interval(start, int(before[start]))
    while open_:
        depth, earlier = open_.pop()
        last = join(earlier, last, depth, before, found, least, repeats)
    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in found:  # multiples of the period give the same stretch
        smallest[start, length] = min(period, smallest.get((start, length), period))
    return sorted(((start, length, period) for (start, length), period in smallest.items()),
                  key=lambda run: (run[0], run[2]))


def repeats_within(codes: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Texts in which any ``width`` (a power of two) words stand twice; now and then, by
    a clash of hashes, one more."""
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    step = 1
    while step < width and mixed.size > step:
        mixed = (mixed[:-step] ^ mixed[:-step] >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9) + mixed[step:]
        step *= 2
    inside = owner[:mixed.size] == owner[owner.size - mixed.size:]
    mixed, own = mixed[inside], owner[:inside.size][inside]
    key = np.sort(mixed >> np.uint64(24) << np.uint64(24) | own.astype(np.uint64))  # a slice has fewer texts
    return np.unique((key[1:][key[1:] == key[:-1]] & np.uint64(0xFFFFFF)).astype(np.int64))


def find_periodic_runs(documents: DataFrame, least: int = LEAST, repeats: int = REPEATS) -> DataFrame:
    """For every row its ``doc_id``, ``n_words``, all ``runs`` as (start, length, period),
    and ``collapsed``, the words without those that any run repeats after its first
    period, joined by one space.

    Words stand between ASCII white space and count as they are.  Null, empty and blank
    texts have no words and no run, and collapse to an empty text.  Repeated rows stay,
    other columns are ignored, and an empty table gives an empty result.  ``repeats`` is
    3 or more."""
    width = 1 << shortest_prefix(least, repeats).bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                words, starts = spaced_words(texts)
                codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
                owner = np.repeat(np.arange(len(texts)), np.diff(starts))
                found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
                keep = np.ones(codes.size, bool)
                for i in repeats_within(codes, owner, width).tolist():
                    found[i] = runs(codes[starts[i]:starts[i + 1]], least, repeats)
                    for start, length, period in found[i]:
                        keep[starts[i] + start + period:starts[i] + start + length] = False
                kept = joined_words(words.filter(pa.array(keep)), np.r_[0, np.cumsum(keep)][starts])
                named = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(texts)), pa.array(np.diff(starts)),
                     pa.array(named, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))), kept],
                    ["doc_id", "n_words", "runs", "collapsed"])
                row += len(texts)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per row of ``find_periodic_runs`` the number of runs, the one with the most periods
    (ties: the first, then the shortest period) and digests of all runs and of the
    collapsed text."""
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")

    def better(a, b):  # a's periods over b's, by cross-multiplication
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return (left > right) | (left == right) & (F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"]))

    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(better(b, a), b).otherwise(a))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
