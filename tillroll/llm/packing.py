"""Packing documents into training sequences of several permitted lengths.

Best fit, longest document first: a document goes into the open sequence that
it fills best.  If it fits none, the permitted length that costs least per
token that it can still carry is opened.  At the end every sequence shrinks to
the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import keep
from tillroll.llm.text import slices
from tillroll.llm.word_tokens import word_tokenizer

LENGTHS = (512, 1024, 2048, 4096, 8192)
# What each sequence costs besides its length, in tokens.
SEQUENCE_COST = 16
# Words that a worker remembers the tokens of while it counts.
REMEMBERED_WORDS = 400_000
# Documents packed together in one task.
GROUP_DOCUMENTS = 20_000


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id and the tokens of every whole text, with one end token; a null text holds only that."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = word_tokenizer(definition, REMEMBERED_WORDS).count(batch.column("text")) + 1
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts)], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, n_tokens long")


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Pack sizes, none above the greatest length: the sequence and offset per size, and the length per sequence."""
    lengths = sorted(lengths)
    order = np.argsort(-np.asarray(sizes, np.int64), kind="stable").tolist()
    rest = int(np.sum(sizes))
    room: list[tuple[int, int]] = []  # free tokens and number of every open sequence, ascending
    capacity: list[int] = []
    used: list[int] = []
    where, offset = [0] * len(sizes), [0] * len(sizes)
    for i in order:
        size = int(sizes[i])
        rest -= size
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            fitting = lengths[bisect_left(lengths, size):]
            free = min(fitting, key=lambda c: ((c + SEQUENCE_COST) / (size + min(c - size, rest)), c))
            number = len(capacity)
            capacity.append(free)
            used.append(0)
        where[i], offset[i] = number, used[number]
        used[number] += size
        if free > size:
            insort(room, (free - size, number))
    return where, offset, [lengths[bisect_left(lengths, u)] for u in used]


def pack_sequences(counts: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Place documents, given as doc_id and n_tokens, into sequences.

    One row per piece of a document: doc_id, piece, first_token, n_tokens,
    sequence, sequence_length and the piece's offset in it.  Documents longer
    than the greatest length are cut into pieces of that length and a rest.
    Nothing is dropped; documents without tokens take no room but have a row.
    Documents are dealt by hash into groups of bounded size, packed apart.
    """
    longest = max(lengths)
    counts = keep(counts.select("doc_id", "n_tokens"), "token-counts")
    groups = max(1, -(-counts.count() // GROUP_DOCUMENTS))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "n_tokens"], kind="stable")
        n = group["n_tokens"].fillna(0).to_numpy(np.int64)
        pieces = np.maximum(-(-n // longest), 1)
        row = np.repeat(np.arange(len(n)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        sizes = np.minimum(n[row] - piece * longest, longest)
        where, offset, capacity = best_fit(sizes.tolist(), lengths)
        number = int(group["group"].iloc[0])
        return pd.DataFrame({
            "doc_id": group["doc_id"].array[row], "piece": piece, "first_token": piece * longest, "n_tokens": sizes,
            "sequence": (number << 32) + np.asarray(where, np.int64),
            "sequence_length": np.asarray(capacity, np.int64)[where], "offset": offset,
        })

    dealt = counts.select(
        F.col("doc_id").cast("long"), F.col("n_tokens").cast("long"),
        F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInPandas(pack, (
        "doc_id long, piece long, first_token long, n_tokens long, sequence long, sequence_length long, offset long"))
