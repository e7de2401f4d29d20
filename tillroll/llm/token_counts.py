"""Token counts under a unigram model, with one trie over all words of a batch.

A word's best segmentation is the one of highest total log-probability.  The
distinct words of a batch form a trie.  The forward score of a prefix, the
best total over its segmentations, is worked out once for all words that
share it, one depth of the trie at a time.  Long words rarely share more than
their beginnings; they are scored byte by byte instead, with the same result.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import slices, split_words, text_bytes

_BASE = np.uint64(0x9E3779B97F4A7C15)
# Longer words stay out of the trie, which bounds its depth.
WORD_BYTES = 128
# Bytes of long words whose tokens are held at a time.
STRETCH_BYTES = 1 << 18


class UnigramModel:
    """Tokens with log-probabilities: those of a rank file, by Zipf's law on their ranks."""

    def __init__(self, tokens: list[bytes], log_probabilities: np.ndarray):
        self.longest = max(map(len, tokens))
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(self.longest, _BASE)))
        beginnings = [self._keys(t) for t in tokens]
        keys = np.array([b[-1] for b in beginnings], np.uint64)
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], np.asarray(log_probabilities, np.float64)[order]
        self.sizes = sorted({len(t) for t in tokens})
        # Most strings are no token; a bit table rules them out before the search.
        self.seen = np.zeros(1 << 24, bool)
        self.seen[(self.keys >> np.uint64(40)).astype(np.int64)] = True
        # The same for strings that no token begins with.
        self.begun = np.zeros(1 << 24, bool)
        self.begun[[key >> 40 for b in beginnings for key in b]] = True

    @staticmethod
    def _keys(token: bytes) -> list[int]:
        """The keys of all beginnings of a token, its own last."""
        keys, key = [], 0
        for b in token:
            key = (key * int(_BASE) + b + 1) % 2**64
            keys.append(key)
        return keys

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Log-probability per key, minus infinity where it is no token's."""
        out = np.full(len(keys), -np.inf)
        maybe = np.flatnonzero(self.seen[(keys >> np.uint64(40)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
        out[maybe] = np.where(self.keys[at] == keys[maybe], self.scores[at], -np.inf)
        return out

    def segment(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and score of each word's best segmentation; on equal scores the fewest tokens."""
        tokens, scores = np.zeros(len(sizes), np.int64), np.zeros(len(sizes))
        long = np.flatnonzero(sizes > WORD_BYTES)
        if len(long):
            tokens[long], scores[long] = self._segment_long([data[a: a + n] for a, n in zip(starts[long], sizes[long])])
        words = np.flatnonzero(sizes <= WORD_BYTES)
        node = np.zeros(len(words), np.int64)  # of each word still going, its node at this depth
        # Per depth: each node's parent, running key, best score and its tokens.
        parents, keys = [np.zeros(1, np.int64)], [np.zeros(1, np.uint64)]
        best, count = [np.zeros(1)], [np.zeros(1, np.int64)]
        for depth in range(1, int(sizes[words].max(initial=0)) + 1):
            going = sizes[words] >= depth
            words, node = words[going], node[going]
            byte = data[starts[words] + depth - 1].astype(np.int64)
            edges, node = np.unique(node * 256 + byte, return_inverse=True)
            parent = edges >> 8
            key = keys[-1][parent] * _BASE + (edges & 255).astype(np.uint64) + np.uint64(1)
            score, used = np.full(len(edges), -np.inf), np.zeros(len(edges), np.int64)
            above = np.arange(len(edges))
            parents.append(parent)
            for size in range(1, min(depth, self.longest) + 1):
                above = parents[depth - size + 1][above]
                if size not in self.sizes:
                    continue
                piece = key - keys[depth - size][above] * self.powers[size]
                total = best[depth - size][above] + self.lookup(piece)
                n = count[depth - size][above] + 1
                better = (total > score) | ((total == score) & (n < used))
                score, used = np.where(better, total, score), np.where(better, n, used)
            keys.append(key)
            best.append(score)
            count.append(used)
            ended = sizes[words] == depth
            tokens[words[ended]], scores[words[ended]] = used[node[ended]], score[node[ended]]
        return tokens, scores

    def _segment_long(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """As `segment`, one stretch of the words' bytes after another.

        The forward scores that tokens reach beyond a stretch go into the next.
        """
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        # Bytes count from 1; a 0 ends each word, and its place takes the word's result.
        text = np.zeros(int(ends[-1]) + 1 + self.longest, np.uint16)
        for word, end in zip(words, ends):
            text[end - len(word): end] = word
            text[end - len(word): end] += 1
        tokens, scores = np.zeros(len(words), np.int64), np.zeros(len(words))
        best, used = [0.0], [0]
        for low in range(0, int(ends[-1]) + 1, STRETCH_BYTES):
            high = min(low + STRETCH_BYTES, int(ends[-1]) + 1)
            best += [-np.inf] * (high - low + self.longest + 1 - len(best))
            used += [0] * (high - low + self.longest + 1 - len(used))
            a, b = np.searchsorted(ends, (low, high))
            for end in ends[a:b].tolist():
                best[end + 1 - low] = 0.0
            for start, end, score in zip(*self._tokens_from(text, low, high)):
                total, n = best[start] + score, used[start] + 1
                if total > best[end] or (total == best[end] and n < used[end]):
                    best[end], used[end] = total, n
            for i in range(a, b):
                tokens[i], scores[i] = used[ends[i] - low], best[ends[i] - low]
            best, used = best[high - low:], used[high - low:]
        return tokens, scores

    def _tokens_from(self, text: np.ndarray, low: int, high: int) -> tuple[list[int], list[int], list[float]]:
        """Start, end and score of every token that starts in [low, high), by start; places count from `low`."""
        at, key = np.arange(low, high), np.zeros(high - low, np.uint64)
        found = []
        for size in range(1, self.longest + 1):
            byte = text[at + size - 1]
            key = key * _BASE + byte
            going = (byte > 0) & self.begun[(key >> np.uint64(40)).astype(np.int64)]
            at, key = at[going], key[going]
            score = self.lookup(key)
            own = np.flatnonzero(score > -np.inf)
            found.append((at[own] - low, at[own] - low + size, score[own]))
        start, end, score = map(np.concatenate, zip(*found))
        order = np.argsort(start, kind="stable")
        return start[order].tolist(), end[order].tolist(), score[order].tolist()


@functools.lru_cache(maxsize=1)
def zipf_model(rank_file: bytes) -> UnigramModel:
    """The rank file's tokens, the r-th with a probability in proportion to 1 / (r + 2.7)."""
    pairs = [line.split() for line in rank_file.splitlines()]
    weights = 1 / (np.array([int(rank) for _, rank in pairs]) + 2.7)
    return UnigramModel([base64.b64decode(token) for token, _ in pairs], np.log(weights / weights.sum()))


def count_tokens(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """doc_id, n_words, n_tokens and log_prob of every whole text; null and empty texts have 0 of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = zipf_model(rank_file)
        for batch in slices(batches):
            words, n = split_words(batch.column("text")), batch.num_rows
            data, offsets = text_bytes(words.distinct)
            sizes = np.diff(offsets)
            tokens, scores = model.segment(data, offsets[:-1], sizes)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(words.counts),
                pa.array(np.bincount(words.rows, tokens[words.codes], n).astype(np.int64)),
                pa.array(np.bincount(words.rows, scores[words.codes], n))],
                ["doc_id", "n_words", "n_tokens", "log_prob"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(run, "doc_id long, n_words long, n_tokens long, log_prob double")
