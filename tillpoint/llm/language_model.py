"""Scoring whole documents with a gated recurrent language model.

Vocabulary.  Spark counts every token of the training texts.  The most frequent
ones have an output of their own; all others are filed by their first two bytes, and
within a file a token's probability follows its count.  The output softmax has two
steps: the class of the next token, then the token within its class.

Training.  Tasks train copies of the network on their documents by truncated
backpropagation and Spark averages the weights.  Each of the rounds takes its share of
the training documents, picked by key, so that every document is learned from once.

Scoring.  A task deals its documents over parallel lanes.  Every lane reads whole
documents window by window and carries its state on, so that long documents cost what
their tokens cost and get the likelihood of the complete text.  Tokens that are too
rare for the dictionary sent to the tasks are looked up in the count table by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.common import key_remainder, land, plain_words, read_documents, text_chunks

END = b"\n"  # no word holds white space
SMOOTH = 0.1
#: Classes of frequent tokens and tokens in each, files of rare tokens, state size.
CLASSES, WIDTH, FILES, STATE = 32, 64, 32, 16
#: Most tokens whose counts go to every task, and the longest such token in bytes.
DICTIONARY, LONGEST = 131_072, 64
TRAIN_WINDOW, PASSAGE, TRAIN_LANES = 16, 256, 128
SCORE_WINDOW, SCORE_LANES = 64, 512
ROUNDS = 2
CHUNK_BYTES = 10_000_000


def file_of(word: bytes) -> int:
    """The file of a rare token."""
    return (word[0] * 31 + (word[1] if len(word) > 1 else 0)) % FILES


@dataclass
class Vocabulary:
    """counts: the dictionary, most frequent token first; ids: a token's number, those
    below CLASSES * WIDTH have an output of their own; rare: summed count and number of
    the other training tokens by file."""

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int
    rare_counts: np.ndarray
    rare_words: np.ndarray

    def __post_init__(self):
        self.ids = {w: i for i, w in enumerate(self.words)}
        self.own = min(len(self.words), CLASSES * WIDTH)
        self.codes = np.arange(len(self.words), dtype=np.int32)
        self.codes[self.own:] = [CLASSES * WIDTH + file_of(w) for w in self.words[self.own:]]

    def read(self, texts: list[bytes]) -> Reading:
        """The tokens of the texts, each text's closed by END."""
        ids, rest = [], []
        for text in texts:
            words = [*plain_words(text), END]
            ids.append(np.fromiter(map(self.ids.get, words, repeat(-1)), np.int32, len(words)))
            rest.append([words[i] for i in np.flatnonzero(ids[-1] < 0).tolist()])
        found = np.concatenate(ids)
        codes = self.codes[found] if self.words else np.zeros_like(found)
        codes[found < 0] = [CLASSES * WIDTH + file_of(w) for own in rest for w in own]
        return Reading(found, codes, np.array([len(x) for x in ids], np.int64), rest)


@dataclass
class Reading:
    """ids: dictionary numbers or -1; codes: those below CLASSES * WIDTH are tokens, later
    ones files; sizes: tokens by text; rest: each text's tokens outside the dictionary."""

    ids: np.ndarray
    codes: np.ndarray
    sizes: np.ndarray
    rest: list[list[bytes]]


class Network:
    """A minimal gated unit (one gate both recalls and keeps the state) over token codes,
    with a class-factored softmax."""

    SHAPES = {
        "inputs": (CLASSES * WIDTH + FILES, 2 * STATE),  # the token's share of gate and new state
        "gates": (STATE, 2 * STATE),
        "classes": (STATE, CLASSES + FILES), "class_bias": (CLASSES + FILES,),
        "words": (CLASSES, STATE, WIDTH), "word_bias": (CLASSES, WIDTH),
    }

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = {k: v.astype(np.float32) for k, v in weights.items()}
        self.room = np.empty((0, 0), np.float32)

    @classmethod
    def start(cls, vocabulary: Vocabulary) -> Network:
        """Small random weights; the biases give each token its share of the corpus."""
        random = np.random.default_rng(7)
        w = {k: random.normal(0, 0.1, s) for k, s in cls.SHAPES.items()}
        counts = np.zeros(CLASSES * WIDTH)
        counts[:vocabulary.own] = vocabulary.counts[:vocabulary.own]
        # Token i is in class i % CLASSES: classes hold tokens of all frequencies.
        by_class = counts.reshape(WIDTH, CLASSES).T + 1e-3
        shares = np.r_[by_class.sum(axis=1), vocabulary.rare_counts + SMOOTH]
        w["class_bias"] = np.log(shares / shares.sum())
        w["word_bias"] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
        return cls(w)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.w[k].ravel() for k in self.SHAPES])

    @classmethod
    def from_flat(cls, values: np.ndarray) -> Network:
        sizes = [int(np.prod(s)) for s in cls.SHAPES.values()]
        parts = np.split(values, np.cumsum(sizes)[:-1])
        return cls({k: p.reshape(s) for (k, s), p in zip(cls.SHAPES.items(), parts)})

    def run(self, codes: np.ndarray, state: np.ndarray, keep: np.ndarray):
        """States before each of codes[t, lane] is read, and what backward() needs.
        keep is 0 where a lane begins a document: the state starts anew."""
        inputs, w = self.w["inputs"], self.w["gates"]
        states = np.empty((*codes.shape, STATE), np.float32)
        steps = []
        for t in range(len(codes)):
            states[t] = state
            states[t] *= keep[t][:, None]
            both = states[t] @ w
            own = both[:, STATE:].copy()
            both += inputs[codes[t]]
            hold = np.tanh(both[:, :STATE])
            hold *= 0.5
            hold += 0.5
            fresh = np.tanh(both[:, STATE:] - own + hold * own)
            steps.append((hold, fresh, own))
            state = states[t] - fresh
            state *= hold
            state += fresh
        return states, state, steps

    def space(self, rows: int) -> np.ndarray:
        """Memory for the logits of so many rows, used again by the next call."""
        if len(self.room) < rows:
            self.room = np.empty((rows, max(WIDTH, CLASSES + FILES)), np.float32)
        return self.room[:rows]

    def outputs(self, states: np.ndarray, codes: np.ndarray, gradients: dict | None = None):
        """log P of each code after its state; with ``gradients``, adds those of the summed
        -log P and returns the gradient of the states as well."""
        w = self.w
        token = codes < CLASSES * WIDTH
        group = np.where(token, codes % CLASSES, codes - CLASSES * WIDTH + CLASSES)
        shares = np.matmul(states, w["classes"], out=self.space(len(codes))[:, :CLASSES + FILES])
        shares += w["class_bias"]
        found = soften(shares, group, gradients is not None)
        if gradients is not None:
            gradients["classes"] += states.T @ shares
            gradients["class_bias"] += shares.sum(axis=0)
            back = shares @ w["classes"].T
        order = np.flatnonzero(token)
        if order.size:
            order = order[np.argsort(group[order].astype(np.int16), kind="stable")]
            own, given = group[order], states[order]
            begins = run_starts(own)
            classes = [(own[i], slice(i, j)) for i, j in zip(begins, [*begins[1:], len(own)])]
            shares = np.take(w["word_bias"], own, axis=0, out=self.space(len(own))[:, :WIDTH], mode="clip")
            for c, rows in classes:
                shares[rows] += given[rows] @ w["words"][c]
            found[order] += soften(shares, codes[order] // CLASSES, gradients is not None)
            if gradients is not None:
                gradients["word_bias"][own[begins]] += np.add.reduceat(shares, begins, axis=0)
                for c, rows in classes:
                    gradients["words"][c] += given[rows].T @ shares[rows]
                    given[rows] = shares[rows] @ w["words"][c].T
                back[order] += given
        return found if gradients is None else (found, back)

    def backward(self, codes, keep, states, steps, back, gradients) -> None:
        """Backpropagation through one window; nothing flows to the window before."""
        w = self.w["gates"].T.copy()
        hold, fresh, own = (np.stack(x) for x in zip(*steps))
        # hold acts on the old state and, inside the new one, on what it recalls.
        to_new, slope = (1 - hold) * (1 - fresh * fresh), 2 * hold * (1 - hold)
        to_hold = (states - fresh + to_new * own) * slope
        d_inputs = np.empty((*codes.shape, 2 * STATE), np.float32)
        d_both = np.empty_like(d_inputs)
        later = np.zeros_like(states[0])
        for t in range(len(codes) - 1, -1, -1):
            np.multiply(later, to_hold[t], out=d_inputs[t, :, :STATE])
            np.multiply(later, to_new[t], out=d_inputs[t, :, STATE:])
            d_both[t] = d_inputs[t]
            d_both[t, :, STATE:] *= hold[t]
            later *= hold[t]
            later += d_both[t] @ w
            later += back[t]
            later *= keep[t][:, None]
        gradients["gates"] += states.reshape(-1, STATE).T @ d_both.reshape(-1, 2 * STATE)
        order = np.argsort(codes.ravel().astype(np.int16), kind="stable")
        read = codes.ravel()[order]
        begins = run_starts(read)
        gradients["inputs"][read[begins]] += np.add.reduceat(d_inputs.reshape(-1, 2 * STATE)[order], begins, axis=0)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]])


def soften(logits: np.ndarray, chosen: np.ndarray, slopes: bool) -> np.ndarray:
    """ln P of the chosen column of each row; with ``slopes``, leaves the gradients of
    -ln P in ``logits``, which is overwritten in any case.  States lie within -1 and 1 and
    biases start below 0, so logits are small; the bound only guards the exponential."""
    np.minimum(logits, 80, out=logits)
    picked = np.arange(len(chosen)), chosen
    found = logits[picked]
    np.exp(logits, out=logits)
    sums = logits @ np.ones(logits.shape[1], np.float32)
    if slopes:
        logits /= sums[:, None]
        logits[picked] -= 1
    return found - np.log(sums)


def deal(sizes: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(lane, first step, steps) of documents of ``sizes`` tokens dealt over lanes that
    read one after another; the longest first, each to the lane that is free first."""
    import heapq

    free = [(0, lane) for lane in range(lanes)]
    lane, first = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        at, own = heapq.heappop(free)
        lane[i], first[i] = own, at
        heapq.heappush(free, (at + int(sizes[i]), own))
    return lane, first, max(free)[0]


def lay_out(codes: np.ndarray, sizes: np.ndarray, lanes: int, window: int):
    """Codes as [step, lane] (-1: nothing to read), 0 where a document begins and else 1,
    and each token's place in the flattened layout.  Lanes that end later come first."""
    lane, first, steps = deal(sizes, lanes)
    ends = np.zeros(lanes, np.int64)
    np.maximum.at(ends, lane, first + sizes)
    lane = np.argsort(np.argsort(-ends, kind="stable"))[lane]
    steps = -(-steps // window) * window
    begins = np.cumsum(sizes) - sizes
    place = (np.arange(len(codes)) - np.repeat(begins - first, sizes)) * lanes + np.repeat(lane, sizes)
    laid = np.full(steps * lanes, -1, np.int32)
    laid[place] = codes
    keep = np.ones(steps * lanes, np.float32)
    keep[first * lanes + lane] = 0
    return laid.reshape(steps, lanes), keep.reshape(steps, lanes), place


def windows(laid: np.ndarray, keep: np.ndarray, window: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """(steps, codes, 0 at beginnings, whether there is a code) of the lanes still in use."""
    for at in range(0, len(laid), window):
        steps = slice(at, at + window)
        used = int((laid[at] >= 0).sum())
        own = laid[steps, :used]
        yield steps, np.maximum(own, 0), keep[steps, :used], own >= 0


def train_on(network: Network, codes: np.ndarray, sizes: np.ndarray, moments: dict) -> None:
    """One pass of Adam steps, a window of all lanes each.  Long documents are learned in
    passages of PASSAGE tokens, so that the lanes stay full."""
    pieces = -(-sizes // PASSAGE)
    cut = np.full(int(pieces.sum()), PASSAGE, np.int64)
    cut[np.cumsum(pieces) - 1] = sizes - (pieces - 1) * PASSAGE
    laid, keep, _ = lay_out(codes, cut, TRAIN_LANES, TRAIN_WINDOW)
    state = np.zeros((TRAIN_LANES, STATE), np.float32)
    for _, own, held, real in windows(laid, keep, TRAIN_WINDOW):
        gradients = {k: np.zeros(s, np.float32) for k, s in Network.SHAPES.items()}
        states, state, steps = network.run(own, state[:own.shape[1]], held)
        back = np.zeros_like(states)
        _, back[real] = network.outputs(states[real], own[real], gradients)
        network.backward(own, held, states, steps, back, gradients)
        moments["step"] = moments.get("step", 0) + 1
        n, t = max(1, int(real.sum())), moments["step"]
        for k, g in gradients.items():
            m, v = moments.setdefault(k, (np.zeros_like(g), np.zeros_like(g)))
            g /= n
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            network.w[k] -= 0.01 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-6)


def likelihoods(network: Network, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """ln P of every code, given all earlier ones of its document."""
    laid, keep, place = lay_out(codes, sizes, SCORE_LANES, SCORE_WINDOW)
    state = np.zeros((SCORE_LANES, STATE), np.float32)
    found = np.zeros(laid.shape, np.float32)
    for steps, own, held, real in windows(laid, keep, SCORE_WINDOW):
        states, state, _ = network.run(own, state[:own.shape[1]], held)
        found[steps, :own.shape[1]][real] = network.outputs(states[real], own[real])
    return found.ravel()[place].astype(np.float64)


def count_tokens(texts: DataFrame) -> DataFrame:
    """(word binary, n) over all rows of the one binary column of ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for _, part in text_chunks(batch.column(0), CHUNK_BYTES):
                for text in part:
                    counts.update(plain_words(text))
                counts[END] += len(part)
                if len(counts) > 1_000_000:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return texts.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The dictionary and the totals of the rest, from the table of counts."""
    first, second = (F.conv(F.hex(F.substring("word", i, 1)), 16, 10).cast("int") for i in (1, 2))
    filed = F.pmod(first * 31 + F.coalesce(second, F.lit(0)), F.lit(FILES))
    by_file = counts.groupBy(filed.alias("file")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    # Sixteen steps of frequency for each power of two; the upper steps that fit make the
    # dictionary, so only its words leave the tasks.
    short = counts.where(F.length("word") <= LONGEST).withColumn("step", F.floor(F.log2("n") * 16))
    steps, held, lowest = short.groupBy("step").count().orderBy(F.desc("step")).collect(), 0, None
    for r in steps:
        held += r["count"]
        if held > DICTIONARY:
            break
        lowest = r["step"]
    top = short.where(F.col("step") >= lowest).collect() if lowest is not None else []
    top.sort(key=lambda r: (-r["n"], bytes(r["word"])))
    sums, sizes = np.zeros(FILES, np.int64), np.zeros(FILES, np.int64)
    for r in by_file:
        sums[r["file"]], sizes[r["file"]] = r["n"], r["words"]
    total, distinct = int(sums.sum()), int(sizes.sum())
    for r in top[:CLASSES * WIDTH]:
        sums[file_of(bytes(r["word"]))] -= r["n"]
        sizes[file_of(bytes(r["word"]))] -= 1
    return Vocabulary([bytes(r["word"]) for r in top], np.array([r["n"] for r in top], np.int64), total, distinct,
                      sums, sizes)


def train(texts: DataFrame, vocabulary: Vocabulary) -> Network:
    """The network after ROUNDS rounds over (share, text) rows; round r learns from the
    rows of share r, and the shares 0 to ROUNDS - 1 are all rows."""
    spark = texts.sparkSession
    known, network = spark.sparkContext.broadcast(vocabulary), Network.start(vocabulary)
    for number in range(ROUNDS):
        before = spark.sparkContext.broadcast(network.flat())

        def run(batches: Iterator[pa.RecordBatch], before=before) -> Iterator[pa.RecordBatch]:
            own, moments, seen = Network.from_flat(before.value), {}, 0
            for batch in batches:
                for _, part in text_chunks(batch.column(0), CHUNK_BYTES):
                    reading = known.value.read(part)
                    train_on(own, reading.codes, reading.sizes, moments)
                    seen += len(reading.codes)
            if seen:
                weights = own.flat().astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(weights))), pa.array(weights * seen), pa.array(np.full(len(weights), seen))],
                    ["place", "value", "seen"])

        rows = texts.where(F.col("share") == number).select("text").mapInArrow(
            run, "place bigint, value double, seen bigint")
        means = rows.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas()
        if len(means):
            network = Network.from_flat(means.sort_values("place")["value"].to_numpy())
    return network


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score (a smoothed unigram model's log10
    probability of the text) and score (the network's) to doc_id of every document.

    ``training`` is rows of doc_id and text to learn from.  A null or blank text is an
    end token alone; with nothing to learn from all tokens are unknown.  Repeated rows
    stay, each with its own scores; other columns are ignored."""
    spark = documents.sparkSession
    learned = training.select(F.col("text").cast("binary").alias("text"), key_remainder(
        F.concat_ws(":", F.lit("share"), F.col("doc_id").cast("string")), ROUNDS).alias("share"))
    counts = land(count_tokens(learned.select("text")), "lm-counts")
    vocabulary = build_vocabulary(counts)
    known = spark.sparkContext.broadcast(vocabulary)
    weights = spark.sparkContext.broadcast(train(learned, vocabulary).flat())
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_known, network = known.value, Network.from_flat(weights.value)
        unit = np.log10(words_known.total + SMOOTH * (words_known.distinct + 1))
        filed = np.log10(words_known.rare_counts + SMOOTH * (words_known.rare_words + 1))
        for batch in batches:
            for at, part in text_chunks(batch.column(1), CHUNK_BYTES):
                reading = words_known.read(part)
                sizes, codes = reading.sizes, reading.codes
                listed = reading.ids >= 0
                seen = np.where(listed, np.log10(words_known.counts[reading.ids] + SMOOTH), 0) if len(
                    words_known.counts) else np.zeros(len(codes))
                model = likelihoods(network, codes, sizes) / np.log(10)
                rare = codes >= CLASSES * WIDTH
                model[rare] += seen[rare] - filed[codes[rare] - CLASSES * WIDTH]
                starts = np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(part)), pa.array(sizes),
                    pa.array(np.add.reduceat(listed.astype(np.int64), starts)),
                    pa.array(np.add.reduceat(seen, starts) - sizes * unit), pa.array(np.add.reduceat(model, starts)),
                    pa.array(reading.rest, pa.list_(pa.binary())),
                ], ["doc_id", "n_tokens", "n_known", "base_score", "score", "rest"])

    scored = land(
        documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(
            run, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double, rest array<binary>")
        .withColumn("row", F.monotonically_increasing_id()), "lm-scores")
    # Both models give such a token log10(its count + SMOOTH), over what is already in.
    looked_up = (
        scored.select("row", F.explode("rest").alias("word")).join(counts, "word", "left")
        .groupBy("row").agg(F.count("n").alias("found"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("sum"))
    )
    more = F.coalesce(F.col("sum"), F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10 probabilities of every document, learned from nine tenths of them."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    found = score_texts(docs, docs.where(key_remainder("doc_id", 10) != 0))
    return found.select("doc_id", (key_remainder("doc_id", 10) == 0).alias("held_out"), *found.columns[1:])
