"""Splitting columns of text into words inside Arrow tasks.

A word is a longest run of bytes other than the ASCII white space
characters (space, tab, line feed, vertical tab, form feed, carriage
return).  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Bytes of text that one step of a task holds in its working arrays.
SLICE_BYTES = 4 << 20


@dataclass
class Words:
    """Words of a text column: `codes` index `distinct`, `counts` has the words per row."""

    counts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @property
    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column end to end, and the row offsets into them."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches with a `text` column so that each part holds about `limit` bytes of text.

    A single longer text stays whole, in a part of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def filter_documents(docs: DataFrame, good: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The documents, with all their columns, for which `good` is true in a slice of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(good(batch)))

    return docs.mapInArrow(run, docs.schema)


def split_words(texts: pa.Array) -> Words:
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten()
    rows = pc.list_parent_indices(parts).to_numpy(zero_copy_only=False)
    filled = pc.greater(pc.binary_length(words), 0)
    if not pc.all(filled, min_count=0).as_py():
        rows = rows[filled.to_numpy(zero_copy_only=False)]
        words = words.filter(filled)
    encoded = words.dictionary_encode()
    return Words(
        np.bincount(rows, minlength=len(texts)).astype(np.int64),
        encoded.indices.to_numpy(zero_copy_only=False),
        encoded.dictionary,
    )


def to_strings(words: pa.Array) -> list[str]:
    """Words as Python strings, through one long string, which is faster than one by one."""
    if not len(words):
        return []
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string())), " ")
    return joined[0].as_py().split(" ")


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly; different keys stay different."""
    keys = keys ^ (keys >> np.uint64(30))
    keys = keys * np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each range, the same in every task."""
    # The hash is a polynomial over the bytes, from running sums.  Its base is
    # odd, so a power of its inverse takes off where the range starts.
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(data), _BASE)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_KEYS[data] * powers[:-1])])
    own = sums[ends] - sums[starts]
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(data), _INVERSE)))
    return mix(own * powers[starts] + (ends - starts).astype(np.uint64))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string's bytes, the same in every task."""
    data, offsets = text_bytes(strings)
    return hash_ranges(data, offsets[:-1], offsets[1:])


def sum_by_row(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of `values`; `counts` has each group's length, 0 allowed."""
    ends = np.cumsum(counts)
    total = np.concatenate([[0], np.cumsum(values)])
    return total[ends] - total[ends - counts]


def take_ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `values[start:start + length]` for every range."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return values[np.arange(total) + shift]


_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
