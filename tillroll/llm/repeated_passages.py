"""Removing passages that an earlier document holds already.

A byte is removed if it lies in a string of `LENGTH` bytes that also starts in
a document with a smaller doc_id.  Strings are judged on the input.

1. Every string of LENGTH bytes has a key: the least hash of the short strings
   in it.  Equal strings have equal keys, and a run of neighbouring strings
   mostly shares one.  Shards of documents ask which of their keys other
   shards have too; strings with other keys can't repeat.
2. Runs with repeated keys go to buckets by key, equal runs of a shard once,
   under their smallest doc_id.  A bucket puts its runs into suffix arrays and
   finds equal strings by common prefixes.  Where a bucket needs several
   arrays, binary search merges them.
3. The shards learn which of their strings an earlier document has, and cut
   them out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import suffix_arrays
from tillroll.llm.shards import (
    ANSWER_SCHEMA, Shard, bucket_of, by_bucket, compress, decompress, pack_documents, read_shards, rows, with_answers,
)
from tillroll.llm.storage import keep
from tillroll.llm.text import hash_ranges, mix, take_ranges

LENGTH = 50
# Bytes of the short strings whose least hash is the key.
SEED = 16
# Text of the corpus per bucket.
BUCKET_BYTES = 3 << 20
_LOW_40 = np.uint64((1 << 40) - 1)


class Runs:
    """Runs of neighbouring strings with one key, in a shard: string starts [start, end) and the document's row."""

    def __init__(self, shard: Shard, buckets: int):
        data, n = shard.data, len(shard.data)
        sizes = shard.sizes
        self.ids = shard.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        self.start = self.end = self.row = np.zeros(0, np.int64)
        self.keys = np.zeros(0, np.uint64)
        if n >= LENGTH:
            least = _least_hashes(data)
            left = np.repeat(shard.offsets[1:].astype(np.int32), sizes)[: len(least)]
            left -= np.arange(len(least), dtype=np.int32)
            row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[: len(least)]
            whole = left >= LENGTH
            new = whole.copy()
            new[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (row[1:] != row[:-1])
            stop = np.flatnonzero(np.append(whole[1:] & ~new[1:], False) < whole)
            self.start, self.end = np.flatnonzero(new), stop + 1
            self.row, self.keys = row[self.start].astype(np.int64), mix(least[self.start])
        # A key is known by its bucket and 40 of its bits; a rare mix-up only costs time.
        self.bucket = bucket_of(self.keys, buckets)
        self.label = self.bucket.astype(np.uint64) << np.uint64(40) | self.keys & _LOW_40
        self.labels, self.place = np.unique(self.label, return_inverse=True)
        self.label_bucket = (self.labels >> np.uint64(40)).astype(np.int64)

    def repeated(self, answers: dict[int, bytes]) -> np.ndarray:
        """Runs whose key another document has, here or in another shard."""
        if not len(self.labels):
            return np.zeros(0, np.int64)
        found = np.zeros(len(self.labels), bool)
        for bucket, part in by_bucket(self.label_bucket):
            if bucket in answers:
                bits = np.frombuffer(answers[bucket], np.uint8)
                found[part] = np.unpackbits(bits, count=part.stop - part.start).astype(bool)
        low, high = np.full(len(self.labels), len(self.ids)), np.full(len(self.labels), -1)
        np.minimum.at(low, self.place, self.row)
        np.maximum.at(high, self.place, self.row)
        return np.flatnonzero((found | (low < high))[self.place])

    def distinct(self, data: np.ndarray, some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of some runs, one per text and bucket, in order of bucket: run, smallest doc_id; and each run's place there."""
        text = hash_ranges(data, self.start[some], self.end[some] + LENGTH - 1)
        order = np.lexsort((self.ids[self.row[some]], text, self.bucket[some]))
        bucket, text = self.bucket[some][order], text[order]
        first = np.append(True, (bucket[1:] != bucket[:-1]) | (text[1:] != text[:-1]))[: len(order)]
        place = np.zeros(len(some), np.int64)
        place[order] = np.cumsum(first) - 1
        runs = some[order[first]]
        return runs, self.ids[self.row[runs]], place


def _least_hashes(data: np.ndarray) -> np.ndarray:
    """For every string of LENGTH bytes, the least hash of the SEED-byte strings in it."""
    n = len(data) - 7
    eight = np.ndarray(n, "<u8", data.tobytes(), 0, (1,))
    h = eight[: n - 8] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(32)
    h += eight[8:]
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    width, reach = LENGTH - SEED + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        h = np.minimum(h[:-step], h[step:])
        reach += step
    return h


def find_repeats(docs: DataFrame, whole: bool = False) -> tuple[DataFrame, int]:
    """Shards of documents with the answers that `Runs` and `_removed` read, and the number of buckets."""
    shards = pack_documents(docs, whole)
    buckets = max(1, -(-(shards.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES))

    def ask_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches):
            runs = Runs(shard, buckets)
            yield rows([(shard.number, b, _five_bytes(runs.labels[part])) for b, part in by_bucket(runs.label_bucket)],
                       ANSWER_SCHEMA)

    def answer_keys(table: pa.Table) -> pa.Table:
        """Which keys of each shard another shard has."""
        asked = [_from_five_bytes(x) for x in table["payload"].to_pylist()]
        everything = np.sort(np.concatenate(asked))
        twice = everything[1:][everything[1:] == everything[:-1]]
        bits = [np.packbits(_contains(twice, keys)).tobytes() for keys in asked]
        return pa.table({"shard": table["shard"], "bucket": table["bucket"], "payload": pa.array(bits, pa.binary())})

    keys = keep(shards.mapInArrow(ask_keys, ANSWER_SCHEMA).groupBy("bucket")
                .applyInArrow(answer_keys, ANSWER_SCHEMA), "passages")

    def ask_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches):
            runs = Runs(shard, buckets)
            some, ids, _ = runs.distinct(shard.data, runs.repeated(shard.answers[0]))
            found = []
            for b, part in by_bucket(runs.bucket[some]):
                start, size = runs.start[some[part]], (runs.end - runs.start)[some[part]] + LENGTH - 1
                found.append((shard.number, b, compress(b"".join((
                    len(size).to_bytes(8, "little"), size.astype("<i8").tobytes(), ids[part].astype("<i8").tobytes(),
                    take_ranges(shard.data, start, size).tobytes())))))
            yield rows(found, ANSWER_SCHEMA)

    earlier = keep(with_answers(shards, keys).mapInArrow(ask_runs, ANSWER_SCHEMA).groupBy("bucket")
                   .applyInArrow(_answer_runs, ANSWER_SCHEMA), "passages")
    return with_answers(shards, keys, earlier), buckets


def _five_bytes(labels: np.ndarray) -> bytes:
    """The lower 40 bits of each label."""
    return labels.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _from_five_bytes(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view("<u8").reshape(-1)


def _contains(ordered: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def _answer_runs(table: pa.Table) -> pa.Table:
    """For every string in every run, a bit that says whether a document before the run's own has it."""
    sizes, ids, texts, counts = [], [], [], []
    for payload in table["payload"].to_pylist():
        data = decompress(payload)
        n = int.from_bytes(data[:8], "little")
        counts.append(n)
        sizes.append(np.frombuffer(data, "<i8", n, 8))
        ids.append(np.frombuffer(data, "<i8", n, 8 + 8 * n))
        texts.append(np.frombuffer(data, np.uint8, offset=8 + 16 * n))
    size, doc, data = map(np.concatenate, (sizes, ids, texts))
    strings = size - LENGTH + 1
    # Equal runs of several shards go into the arrays once.
    ends = np.cumsum(size)
    _, first, place = np.unique(hash_ranges(data, ends - size, ends), return_index=True, return_inverse=True)
    least = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(least, place, doc)
    found = earliest_documents(take_ranges(data, (ends - size)[first], size[first]), size[first], least)
    from_run = np.cumsum(strings[first]) - strings[first]
    earlier = take_ranges(found, from_run[place], strings) < np.repeat(doc, strings)
    per_shard = np.add.reduceat(strings, np.cumsum(counts) - counts)
    bits = [np.packbits(part).tobytes() for part in np.split(earlier, np.cumsum(per_shard)[:-1])]
    return pa.table({"shard": table["shard"], "bucket": table["bucket"], "payload": pa.array(bits, pa.binary())})


def earliest_documents(data: np.ndarray, sizes: np.ndarray, docs: np.ndarray,
                       most: int = suffix_arrays.MOST_POSITIONS) -> np.ndarray:
    """For every string of LENGTH bytes in the given texts, in order, the smallest document that has it."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    # Cut the texts into arrays of at most `most` positions; longer texts are cut with an overlap.
    step = most - LENGTH + 1
    pieces = np.maximum(-(-(sizes - LENGTH + 1) // step), 1)
    text = np.repeat(np.arange(len(sizes)), pieces)
    k = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = starts[text] + k * step
    size = np.minimum(ends[text] - start, most)
    arrays, held, low = [], 0, 0
    for i, s in enumerate(size.tolist()):
        if held + s > most:
            arrays.append((low, i))
            held, low = 0, i
        held += s
    arrays.append((low, len(size)))
    found = [_groups(take_ranges(data, start[a:b], size[a:b]), size[a:b], docs[text[a:b]], len(arrays) > 1)
             for a, b in arrays]
    # Equal strings of two arrays take the smaller document; after all pairs each has the smallest.
    for i, (_, least, own) in enumerate(found):
        for _, their, other in found[i + 1:]:
            at = np.minimum(np.searchsorted(other, own), len(other) - 1)
            same = np.flatnonzero(other[at] == own)
            least[same] = their[at[same]] = np.minimum(least[same], their[at[same]])
    return np.concatenate([least[group] for group, least, _ in found])


def _groups(data: np.ndarray, sizes: np.ndarray, docs: np.ndarray,
            named: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Groups of equal strings of LENGTH bytes, in order of the strings.

    Returns the group of every string, the smallest document of every group
    and, if `named`, the groups' strings.
    """
    order = suffix_arrays.suffix_array(data, sizes)
    shared = suffix_arrays.common_prefixes(data, sizes, order, LENGTH)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
    whole = order[left[order] >= LENGTH]
    new = shared[whole] < LENGTH
    least = np.minimum.reduceat(np.repeat(docs, sizes)[whole], np.flatnonzero(new))
    group = np.zeros(len(data), np.int64)
    group[whole] = np.cumsum(new) - 1
    strings = np.ndarray(len(data) - LENGTH + 1, f"S{LENGTH}", data.tobytes(), 0, (1,))[whole[new]] if named else None
    return group[left >= LENGTH], least, strings


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and `text`, what remains of it, for every document.

    Null texts count as empty.  Documents with a null doc_id come after all
    others; documents with equal doc_ids take nothing from each other.  Where
    a cut falls inside a character, the rest of the character goes too.
    """
    def run(shard: Shard, removed: np.ndarray) -> pa.Array:
        return pa.array(_texts(shard, removed), pa.string())

    return _cut(docs, run, "text string")


def removal_digests(docs: DataFrame) -> DataFrame:
    """As `remove_repeats`, with the SHA-256 of the remaining bytes in place of the text."""
    def run(shard: Shard, removed: np.ndarray) -> pa.Array:
        return pa.array([hashlib.sha256(part).hexdigest() for part in _kept(shard, removed)], pa.string())

    return _cut(docs, run, "kept_sha256 string")


def cut_documents(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, repeated passages cut from the text; n_chars, if there, follows it.

    Texts without a repeat stay as they are, null ones included.  Repeated and
    null doc_ids count as in `remove_repeats`.
    """
    shards, buckets = find_repeats(docs, whole=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches):
            removed = _removed(shard, buckets)
            cut = np.diff(np.concatenate([[0], np.cumsum(removed)])[shard.offsets]) > 0
            documents = shard.others
            missing = documents.column("text").to_numpy(zero_copy_only=False)
            texts = pa.array(_texts(shard, removed), pa.string(), mask=missing)
            for i, field in enumerate(documents.schema):
                if field.name == "text":
                    documents = documents.set_column(i, "text", texts)
                elif field.name == "n_chars":
                    length = pc.utf8_length(texts).cast(field.type)
                    documents = documents.set_column(i, field, pc.if_else(pa.array(cut), length, documents.column(i)))
            yield documents

    return shards.mapInArrow(run, docs.schema)


def _texts(shard: Shard, removed: np.ndarray) -> list[str]:
    return [part.tobytes().decode("utf-8", "ignore") for part in _kept(shard, removed)]


def _kept(shard: Shard, removed: np.ndarray) -> Iterator[np.ndarray]:
    """The remaining bytes of each document."""
    data = shard.data[~removed]
    ends = np.concatenate([[0], np.cumsum(~removed)])[shard.offsets].tolist()
    return (data[a:b] for a, b in zip(ends[:-1], ends[1:]))


def _cut(docs: DataFrame, value, column: str) -> DataFrame:
    shards, buckets = find_repeats(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches):
            removed = _removed(shard, buckets)
            opens = removed & ~np.append(False, removed[:-1])[: len(removed)]
            opens[shard.offsets[:-1][shard.sizes > 0]] |= removed[shard.offsets[:-1][shard.sizes > 0]]
            total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[shard.offsets])
            yield pa.RecordBatch.from_arrays(
                [shard.doc_ids, pa.array(shard.sizes), pa.array(total(removed)), pa.array(total(opens)),
                 value(shard, removed)], ["doc_id", "n_bytes", "n_removed", "n_spans", column.split()[0]])

    return shards.mapInArrow(run, f"doc_id long, n_bytes long, n_removed long, n_spans long, {column}")


def _removed(shard: Shard, buckets: int) -> np.ndarray:
    """The bytes of a shard that lie in a string which an earlier document has."""
    runs = Runs(shard, buckets)
    marks = np.zeros(len(shard.data) + 1, np.int64)
    some = runs.repeated(shard.answers[0])
    if len(some):
        asked, ids, place = runs.distinct(shard.data, some)
        strings = (runs.end - runs.start)[asked]
        bits = np.concatenate([
            np.unpackbits(np.frombuffer(shard.answers[1][b], np.uint8), count=int(strings[part].sum()))
            for b, part in by_bucket(runs.bucket[asked])])
        n = (runs.end - runs.start)[some]
        earlier = take_ranges(bits, (np.cumsum(strings) - strings)[place], n).astype(bool)
        earlier |= np.repeat(runs.ids[runs.row[some]] > ids[place], n)
        at = np.repeat(runs.start[some] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
        at = at[earlier]
        marks[at] += 1
        marks -= np.bincount(at + LENGTH, minlength=len(marks))
    return np.cumsum(marks[:-1]) > 0
