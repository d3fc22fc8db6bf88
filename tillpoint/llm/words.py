"""Splitting and joining whole Arrow columns of texts, words as they are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(texts: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """The texts in consecutive slices of about ``most_bytes``; one longer text makes a
    slice of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, first = np.cumsum(sizes), 0
    while first < len(texts):
        before = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield texts.slice(first, last - first)
        first = last


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, as they are, and where each text's words start
    among them (with the end of the last); null texts have none."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, cuts = split.flatten(), split.offsets.to_numpy().astype(np.int64)
    real = pc.not_equal(pc.binary_length(words), 0)
    kept = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))]
    return words.filter(real), kept[cuts - cuts[0]]


def joined_words(words: pa.Array, starts: np.ndarray) -> pa.Array:
    """Each text's words, which ``starts`` delimits, with one space between them."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), words), " ")
