"""Byte-level BPE encoding and decoding by merge ranks, in numpy.

Texts are cut into pieces by the tokenizer's split pattern.  Each distinct
piece of a batch is encoded once: pieces of similar length form a padded
matrix of token ids, and in every round each row merges its leftmost pair of
lowest rank.  Pair ranks come from a hash table over all pairs whose joined
bytes are a token.  Finished rows leave the matrix, and each merge closes the
gap that it makes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import slices, take_ranges

# The split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What the pattern's \s matches, for regular expressions of Arrow.
WHITE_SPACE = (
    r"[\t-\r\x1c- \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
NO_MERGE = np.int32(2**31 - 1)
# Longest piece, in bytes, that goes through the matrices: a row of n bytes
# costs up to n rounds over n columns, so longer ones merge through a heap.
MATRIX_WIDTH = 256
# Pieces that a worker remembers before it starts afresh, to bound its memory.
REMEMBERED_PIECES = 800_000
# Text encoded at a time: in longer stretches more pieces are the same.
ENCODED_BYTES = 12 << 20


class PairTable:
    """Token pairs and the token that each joins to, in an open-addressing hash table."""

    def __init__(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray):
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        self.bits = max(8, int(np.ceil(np.log2(max(len(keys), 1) * 4))))
        self.keys = np.full(1 << self.bits, np.uint64(2**64 - 1))
        self.values = np.full(1 << self.bits, NO_MERGE, np.int32)
        self.probes = 0
        while len(keys):
            slot = self._slot(keys, self.probes)
            free = self.values[slot] == NO_MERGE
            _, first = np.unique(slot[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[slot[placed]], self.values[slot[placed]] = keys[placed], joined[placed]
            keys, joined = np.delete(keys, placed), np.delete(joined, placed)
            self.probes += 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        mixed = keys * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(64 - self.bits)).astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joined token per pair, NO_MERGE where the pair is none."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        found = np.full(len(keys), NO_MERGE, np.int32)
        rest = np.arange(len(keys))
        for probe in range(self.probes):
            slot = self._slot(keys[rest], probe)
            hit = self.keys[slot] == keys[rest]
            found[rest[hit]] = self.values[slot[hit]]
            rest = rest[~hit & (self.values[slot] != NO_MERGE)]
            if not len(rest):
                break
        return found


class BytePairEncoder:
    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        splits = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        self.pairs = PairTable(*np.array(splits, np.int64).reshape(-1, 3).T)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    # Encoding of pieces --------------------------------------------------------

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and the number of ids per piece."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        starts = np.cumsum(sizes) - sizes
        counts = np.zeros(len(pieces), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        width = 4
        low = 0
        while low < min(int(sizes.max(initial=0)), MATRIX_WIDTH):
            rows = np.flatnonzero((sizes > low) & (sizes <= width))
            for i in range(0, len(rows), 1 << 16):
                own = rows[i: i + (1 << 16)]
                self._merge(data, starts[own], sizes[own], width, own, counts, parts)
            low, width = width, width + max(4, width // 4)
            width = min(width, MATRIX_WIDTH)
        for i in np.flatnonzero(sizes > MATRIX_WIDTH).tolist():
            ids = self._merge_long(pieces[i])
            counts[i] = len(ids)
            parts.append((np.array([i]), ids))
        out = np.zeros(int(counts.sum()), np.int32)
        to = np.cumsum(counts) - counts
        for rows, ids in parts:
            n = counts[rows]
            out[np.repeat(to[rows] - (np.cumsum(n) - n), n) + np.arange(len(ids))] = ids
        return out, counts

    def _merge(self, data, starts, sizes, width, rows, counts, parts) -> None:
        """Merge a matrix of pieces, one pair per row and round, and note each row's ids as it finishes."""
        columns = np.arange(width)
        inside = columns < sizes[:, None]
        ids = np.where(inside, self.single[data[np.minimum(starts[:, None] + columns, len(data) - 1)]], -1)
        ranks = np.full((len(rows), width), NO_MERGE, np.int32)
        joint = inside[:, 1:]
        ranks[:, :-1][joint] = self.pairs.get(ids[:, :-1][joint], ids[:, 1:][joint])
        while len(rows):
            at = ranks.argmin(axis=1)
            each = np.arange(len(rows))
            joined = ranks[each, at]
            done = joined == NO_MERGE
            if done.any():
                final = ids[done]
                counts[rows[done]] = (final >= 0).sum(axis=1)
                parts.append((rows[done], final[final >= 0]))
                going = ~done
                rows, ids, ranks, at, joined = rows[going], ids[going], ranks[going], at[going], joined[going]
                if not len(rows):
                    return
                each = np.arange(len(rows))
            # Put the joined token in the pair's first column and close the second.
            ids[each, at] = joined
            keep = np.ones(ids.shape, bool)
            keep[each, at + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            ranks = ranks[keep].reshape(len(rows), -1)
            last = ids.shape[1] - 1
            for left in (at - 1, at):
                right = left + 1
                valid = (left >= 0) & (right <= last)
                valid[valid] = ids[each[valid], right[valid]] >= 0
                self_ranks = self.pairs.get(ids[each[valid], left[valid]], ids[each[valid], right[valid]])
                ranks[each[valid], left[valid]] = self_ranks
                ended = ~valid & (left >= 0)
                ranks[each[ended], left[ended]] = NO_MERGE

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, the next pair taken from a heap."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        rank = functools.lru_cache(None)(lambda a, b: int(self.pairs.get(np.array([a]), np.array([b]))[0]))
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(rank(ids[i], ids[i + 1]), i, i + 1) for i in range(len(ids) - 1)]
        heap = [x for x in heap if x[0] != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            joined, i, j = heapq.heappop(heap)
            if ids[i] < 0 or after[i] != j or j >= len(ids) or rank(ids[i], ids[j]) != joined:
                continue
            ids[i], ids[j] = joined, -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (r := rank(ids[a], ids[b])) != NO_MERGE:
                    heapq.heappush(heap, (r, a, b))
        return np.array([i for i in ids if i >= 0], np.int32)

    # Encoding of texts ---------------------------------------------------------

    def _places(self, chunks: list[str]) -> np.ndarray:
        """Where the ids of each text chunk are; new chunks are split and encoded first."""
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        new = [c for c in dict.fromkeys(chunks) if c not in self.known]
        if new:
            split = [self.pattern.findall(c) for c in new]
            pieces = {p: i for i, p in enumerate(dict.fromkeys(p for s in split for p in s))}
            ids, counts = self.encode_pieces([p.encode() for p in pieces])
            starts = np.cumsum(counts) - counts
            per_chunk = np.fromiter(map(len, split), np.int64, len(split))
            use = np.fromiter((pieces[p] for s in split for p in s), np.int64, int(per_chunk.sum()))
            ends = np.concatenate([[0], np.cumsum(counts[use])])[np.cumsum(per_chunk)]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ids = np.concatenate([self.ids, take_ranges(ids, starts[use], counts[use])])
            self.ends = np.concatenate([self.ends, self.ends[-1] + ends])
        return np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids per text; null texts have none.

        The pattern always starts a new piece at a single space between two
        other characters, so texts are first cut there and equal chunks are
        encoded once.  Texts with other white space around a space stay whole.
        """
        texts = texts.fill_null("").cast(pa.large_string())
        whole = pc.match_substring_regex(texts, f"{WHITE_SPACE} | {WHITE_SPACE}|^ | $")
        whole = whole.to_numpy(zero_copy_only=False)
        cut = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        rows = pc.list_parent_indices(cut).to_numpy(zero_copy_only=False)
        first = np.concatenate([[True], rows[1:] != rows[:-1]]) if len(rows) else np.zeros(0, bool)
        encoded = cut.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy(zero_copy_only=False)
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        later = np.zeros(len(distinct), bool)
        later[codes[~first]] = True
        after_space = np.full(len(distinct), -1)
        after_space[later] = self._places([" " + distinct[i] for i in np.flatnonzero(later)])
        starts, ends = self.ends[after_space[codes]], self.ends[after_space[codes] + 1]
        held = self.ids
        # First chunks, and texts that stay whole, are encoded as they are.
        heads = [distinct[c] for c in codes[first].tolist()]
        if whole.any():
            for i, text in zip(np.flatnonzero(whole).tolist(), texts.filter(pa.array(whole)).to_pylist()):
                heads[i] = text
        own_ids, own_counts = self._encode_once(heads)
        own_ends = np.cumsum(own_counts) + len(held)
        starts[first], ends[first] = own_ends - own_counts, own_ends
        lengths = ends - starts
        ids = take_ranges(np.concatenate([held, own_ids]), starts, lengths)
        return ids, np.bincount(rows, weights=lengths, minlength=len(texts)).astype(np.int64)

    def _encode_once(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that are not worth remembering."""
        split = [self.pattern.findall(t) for t in texts]
        pieces = {p: i for i, p in enumerate(dict.fromkeys(p for s in split for p in s))}
        ids, counts = self.encode_pieces([p.encode() for p in pieces])
        starts = np.cumsum(counts) - counts
        per_text = np.fromiter(map(len, split), np.int64, len(split))
        use = np.fromiter((pieces[p] for s in split for p in s), np.int64, int(per_text.sum()))
        ends = np.concatenate([[0], np.cumsum(counts[use])])[np.cumsum(per_text)]
        return take_ranges(ids, starts[use], counts[use]), np.diff(ends, prepend=0)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts end to end, and the number of bytes per text."""
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(counts)]
        return take_ranges(self.bytes, self.starts[ids], lengths), np.diff(ends, prepend=0)


@functools.lru_cache(maxsize=1)
def byte_pair_encoder(rank_file: bytes) -> BytePairEncoder:
    """The encoder for a rank file's content, kept between a worker's tasks."""
    return BytePairEncoder(rank_file)


def read_ranks(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file's content, read on the driver and sent along with the tasks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Every document's token ids: doc_id, ids.  Null and empty texts have no ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ENCODED_BYTES):
            ids, counts = byte_pair_encoder(rank_file).encode(batch.column("text"))
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(ids))], ["doc_id", "ids"])

    return _columns(docs).mapInArrow(run, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, and SHA-256 of the ids and of the decoded bytes.

    Ids are digested as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(rank_file)
        for batch in slices(batches, ENCODED_BYTES):
            ids, counts = encoder.encode(batch.column("text"))
            data, sizes = encoder.decode(ids, counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts),
                 _digests(ids.astype("<u4").tobytes(), counts * 4), _digests(data.tobytes(), sizes)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _columns(docs).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _columns(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _digests(data: bytes, sizes: np.ndarray) -> pa.Array:
    view, ends = memoryview(data), np.cumsum(sizes)
    return pa.array([hashlib.sha256(view[e - n: e]).hexdigest() for e, n in zip(ends.tolist(), sizes.tolist())],
                    pa.string())
