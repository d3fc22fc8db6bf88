"""Language identification: multinomial naive Bayes over hashed character n-grams.

Tasks count the byte trigrams of labelled texts, hashed into a fixed number of
buckets, and Spark sums the counts per language.  The matrix of log probabilities
(buckets x languages) is all that is broadcast; its size does not depend on the
corpus.  A text is scored by adding the matrix rows of its trigrams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.common import key_remainder, read_documents, text_chunks

BUCKETS = 65_536
CHUNK_BYTES = 8_000_000
UNKNOWN = "und"

#: A-Z in lower case; everything else in ASCII but letters separates words.
LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(map(str.isalpha, text.decode("utf-8", "ignore")))


def trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of the trigram at each byte, first byte of each text), words set apart by
    one space.  The spaces that end a text have bucket BUCKETS: no trigram spans two
    texts."""
    cleaned = [b" " + b" ".join(t.translate(LETTER_BYTES).split()) + b"  " for t in texts]
    sizes = np.array([len(c) for c in cleaned], np.int64)
    data = np.frombuffer(b"".join(cleaned) + b"  ", np.uint8).astype(np.uint32)
    mixed = (data[:-2] | data[1:-1] << 8 | data[2:] << 16) * np.uint32(2_654_435_761)
    buckets = (mixed >> np.uint32(16)).astype(np.int64)
    ends = np.cumsum(sizes)
    buckets[ends - 1] = buckets[ends - 2] = BUCKETS
    return buckets, ends - sizes


def count_trigrams(labelled: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all rows of (lang, text); bucket -1 counts the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for at, texts in text_chunks(batch.column(1), CHUNK_BYTES):
                own = langs[at:at + len(texts)]
                for lang in set(own):
                    mine = [t for t, x in zip(texts, own) if x == lang]
                    total = counts.setdefault(lang, np.zeros(BUCKETS + 2, np.int64))
                    total[:-1] += np.bincount(trigrams(mine)[0], minlength=BUCKETS + 1)
                    total[-1] += len(mine)
        for lang, total in counts.items():
            total[BUCKETS] = 0
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(held), pa.string()), pa.array(np.where(held > BUCKETS, -1, held), pa.int32()),
                 pa.array(total[held])], ["lang", "bucket", "n"])

    return (labelled.mapInArrow(run, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(languages, log priors, log probabilities with a last row of zeros) from the
    lang and text columns of rows where both are known."""
    rows = labelled.where("lang is not null and text is not null").select("lang", F.col("text").cast("binary"))
    table = count_trigrams(rows).toPandas()
    langs = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS + 2, len(langs)))
    column = table["lang"].map({lang: i for i, lang in enumerate(langs)}).to_numpy(np.int64)
    counts[table["bucket"].to_numpy(), column] = table["n"]
    texts, seen = counts[-1], counts[:BUCKETS] + 0.5
    return langs, np.log(texts / max(1, texts.sum())), np.vstack([np.log(seen / seen.sum(axis=0)), np.zeros(len(langs))])


def identify(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add lang_pred and score (the model's probability of it) to every document.

    ``labelled`` rows teach the model; a null lang or text teaches nothing.  A null text,
    one without a letter, and any text when there is nothing to learn from get ``und``
    with score 0.  Equal probabilities go to the language that sorts first; repeated rows
    and other columns stay, and columns of the two names are replaced."""
    model = documents.sparkSession.sparkContext.broadcast(train(labelled))
    names = [c for c in documents.columns if c not in ("lang_pred", "score")]
    kinds = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, priors, logs = model.value
        columns = [np.ascontiguousarray(logs[:, i]) for i in range(len(langs))]
        for batch in batches:
            predicted, scores = [], []
            for _, texts in text_chunks(batch.column("text").cast(pa.binary()), CHUNK_BYTES):
                if not langs:
                    predicted += [UNKNOWN] * len(texts)
                    scores += [0.0] * len(texts)
                    continue
                buckets, starts = trigrams(texts)
                total = np.column_stack([np.add.reduceat(c[buckets], starts) for c in columns]) + priors
                best = total.argmax(axis=1)
                sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                known = [has_letter(t) for t in texts]
                predicted += [langs[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores += np.where(known, sure, 0.0).tolist()
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(predicted, pa.string()), pa.array(scores, pa.float64())],
                [*names, "lang_pred", "score"])

    return documents.select(*names).mapInArrow(run, f"{kinds}, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, source_dir)
    found = identify(docs.select("doc_id", "text"), docs.where(key_remainder("doc_id", 4) != 2))
    return found.select("doc_id", (key_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
