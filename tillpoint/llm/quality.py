"""Quality classifier: random-indexing word vectors and a small neural network.

1. Random indexing.  Words are hashed into BUCKETS; each bucket has a sparse random
   index vector, and its word vector is the sum of the index vectors of all words that
   stand next to it anywhere in the corpus.  Tasks sum their own texts and Spark sums
   the tasks, so the size of the vectors does not depend on the corpus.
2. Pooling.  A document is the mean of its words' vectors and the mean product of
   neighbouring ones, which shows how far words go with their neighbours.
3. A two-layer network learns the labels from a bounded sample, and a temperature fitted
   on a part that it did not learn from turns its output into probabilities.

Words are runs of letters and digits or of other marks, in their own case: shouting,
markup and tables look different from prose.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.common import key_remainder, land, read_documents, text_chunks
from tillpoint.sources.tables import read_table

BUCKETS, DIMENSIONS, NEIGHBOURS = 16_384, 24, 2
#: The network learns from this many labelled documents at most, picked by key.
SAMPLE_ROWS = 20_000
HIDDEN, EPOCHS = 24, 60
CHUNK_BYTES = 1_000_000
_WORDS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")


def buckets_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of every word, words by text); bucket BUCKETS ends each text."""
    found = [_WORDS.findall(t) for t in texts]
    sizes = np.array([len(f) + 1 for f in found], np.int64)
    buckets = np.full(int(sizes.sum()), BUCKETS, np.int64)
    for end, words in zip(np.cumsum(sizes).tolist(), found):
        buckets[end - 1 - len(words):end - 1] = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS
    return buckets, sizes


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The two dimensions that are not 0 in each bucket's index vector, and their signs."""
    random = np.random.default_rng(11)
    return random.integers(0, DIMENSIONS, (2, BUCKETS + 1)), random.choice([-1.0, 1.0], (2, BUCKETS + 1))


def sum_neighbours(texts: DataFrame) -> np.ndarray:
    """For each bucket, the summed index vectors of its neighbours and its words' number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = index_vectors()
        signs[:, BUCKETS] = 0
        total = np.zeros((BUCKETS + 1) * DIMENSIONS)
        counts = np.zeros(BUCKETS + 1)
        for batch in batches:
            for _, part in text_chunks(batch.column(0), CHUNK_BYTES):
                words = buckets_of(part)[0]
                counts += np.bincount(words, minlength=BUCKETS + 1)
                for apart in range(1, NEIGHBOURS + 1):
                    for one, other in ((words[:-apart], words[apart:]), (words[apart:], words[:-apart])):
                        for place, sign in zip(places, signs):
                            total += np.bincount(one * DIMENSIONS + place[other], sign[other], len(total))
        rows = np.column_stack([total.reshape(-1, DIMENSIONS), counts])[:BUCKETS]
        held = np.flatnonzero(counts[:BUCKETS])
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), *[pa.array(rows[held, i]) for i in range(DIMENSIONS + 1)]], ["bucket", *columns])

    columns = [f"v{i}" for i in range(DIMENSIONS + 1)]
    summed = texts.mapInArrow(run, ", ".join(["bucket bigint", *[f"{c} double" for c in columns]])).groupBy(
        "bucket").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    found = np.zeros((BUCKETS, DIMENSIONS + 1))
    found[summed["bucket"].to_numpy(np.int64)] = summed[columns].to_numpy()
    return found


def word_vectors(summed: np.ndarray) -> np.ndarray:
    """Vectors of length 1, less their common direction; the last row, of text ends, is 0."""
    vectors, counts = summed[:, :-1], summed[:, -1]
    vectors = vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))
    vectors -= (vectors * counts[:, None]).sum(axis=0) / max(1, counts.sum())
    return np.vstack([np.where(counts[:, None] > 0, vectors, 0), np.zeros(DIMENSIONS)]).astype(np.float32)


def pool(documents: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(doc_id, features) of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in text_chunks(batch.column(1), CHUNK_BYTES):
                words, sizes = buckets_of(part)
                starts = np.cumsum(sizes) - sizes
                own = shared.value[words]
                beside = np.zeros_like(own)  # the end of a text is 0, and so are products with it
                beside[:-1] = own[:-1] * own[1:]
                lengths = np.maximum(1, sizes - 1)[:, None]
                features = np.hstack([np.add.reduceat(x, starts, axis=0) / lengths for x in (own, beside)])
                rows = pa.FixedSizeListArray.from_arrays(
                    pa.array(features.ravel().astype(np.float32)), features.shape[1]).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), rows], ["doc_id", "features"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {kind}, features array<float>")


class Classifier:
    """features -> HIDDEN tanh units -> probability of label 1."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        """Learns from four fifths of the rows; the temperature comes from the rest."""
        random = np.random.default_rng(5)
        self.middle, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-6
        x = (features - self.middle) / self.spread
        order = random.permutation(len(x))
        kept, learned = np.split(order, [len(x) // 5])
        self.w = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                  random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.w[3][:] = np.log(share / (1 - share))
        self.temperature = 1.0
        m, v, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(EPOCHS):
            for rows in np.array_split(random.permutation(learned), max(1, len(learned) // 128)):
                step += 1
                hidden = np.tanh(x[rows] @ self.w[0] + self.w[1])
                error = (1 / (1 + np.exp(-(hidden @ self.w[2] + self.w[3]))) - labels[rows]) / max(1, len(rows))
                back = np.outer(error, self.w[2]) * (1 - hidden * hidden)
                for i, g in enumerate((x[rows].T @ back + 1e-4 * self.w[0], back.sum(axis=0), hidden.T @ error,
                                       error.sum(keepdims=True))):
                    m[i], v[i] = 0.9 * m[i] + 0.1 * g, 0.999 * v[i] + 0.001 * g * g
                    self.w[i] -= 0.003 * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8)
        if len(kept):
            logits, truth = self.logits(features[kept]), labels[kept]
            self.temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: np.logaddexp(
                0, np.where(truth == 1, -1, 1) * logits / t).sum())

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.tanh((features - self.middle) / self.spread @ self.w[0] + self.w[1])
        return hidden @ self.w[2] + self.w[3]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -50, 50)))


def score_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score, predicted): the probability that a document has label 1, and 1 where
    it is at least 0.5.

    ``labels`` is (doc_id, quality) to learn from; rows with a null in either teach nothing,
    and with none left every score is 0.5.  Null and blank texts are scored as texts without
    words.  Repeated rows stay; other columns are ignored."""
    vectors = word_vectors(sum_neighbours(documents.select(F.col("text").cast("binary"))))
    pooled = land(pool(documents, vectors), "quality-features")
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    # A hash below this share keeps about twice the sample, so few rows are sorted.
    share = min(1.0, 2 * sample_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = land(pooled.join(picked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows),
                  "quality-sample").toPandas()
    model = None
    if len(sample):
        sample = sample.sort_values("doc_id")
        model = Classifier(np.stack(sample["features"]).astype(np.float64), sample["quality"].to_numpy(np.float64))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, 0.5)
            if shared.value is not None and batch.num_rows:
                features = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                scores = shared.value.probabilities(features.astype(np.float64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return pooled.mapInArrow(run, f"doc_id {kind}, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    found = score_quality(read_documents(spark, source_dir).select("doc_id", "text"),
                          read_table(spark, source_dir, "labels").where(key_remainder("doc_id", 3) != 1))
    return found.select("doc_id", (key_remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
