"""Shared pieces of the training-data operators: table readers, landed steps, words.

Texts reach Python tasks as UTF-8 bytes: ``bytes.translate`` lower-cases A-Z only
and turns separators into spaces, and ``bytes.split`` cuts at ASCII white space, so
words follow their definition exactly and no text is decoded for nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.session import new_work_dir
from tillpoint.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Letters, digits and everything outside ASCII make words; the rest separates them.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")


def land(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back: a step that
    several later jobs use is computed once and survives lost executors.  ``options`` are
    those of the Parquet writer."""
    path = new_work_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Inside, the shuffle files of a step go as soon as its result is written."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def key_remainder(key: str | Column, modulus: int) -> Column:
    """crc32 of the key written as text, modulo ``modulus``: a split of rows that no
    rerun changes."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(modulus))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def plain_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return text.lower().split() if text else []


def letter_words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(WORD_BYTES).split() if text else []


def text_chunks(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, list[bytes]]]:
    """(place of the first, texts) in chunks of about ``most_bytes`` of text, null texts
    as empty; one longer text makes a chunk of its own."""
    first, chunk, held = 0, [], 0
    for at, text in enumerate(texts):
        raw = text.as_py() or b""
        if chunk and held + len(raw) > most_bytes:
            yield first, chunk
            first, chunk, held = at, [], 0
        chunk.append(raw)
        held += len(raw)
    if chunk:
        yield first, chunk
