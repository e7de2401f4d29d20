"""A model of how words are spelled, which mixes bit predictors of hashed contexts.

The model reads a token byte by byte and bit by bit.  Each context, such as
the last two bytes, has predicted the bits that followed it in the training
tokens; the counts lie in a hash table.  A mixer adds the predictions up in
the logistic domain.  Its weights are gated: they depend on the bit's place and
on how often the whole beginning of the token was seen.  They are learned
online, one step per predicted bit.  A last table, also learned online,
corrects the mixed probability by what came true at that level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLOT_BITS = 20
# Bytes before the current one that each context takes in; 0 stands for the token from its start.
ORDERS = (1, 2, 3, 5, 0)
# Ends every token, so that a token and a longer one are told apart.
TOKEN_END = 32
# Bytes of a token that are predicted one after another; the pieces of a longer one go side by side.
PIECE_BYTES = 64
LEVELS = 33
# Steps of how often the beginning of a token was seen.
GRADES = 5
_K = [np.uint32(k) for k in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1)]


class Lanes:
    """Tokens side by side, those with most steps first; a long one is cut into pieces that know the bytes before them.

    `owner` has the token of every lane.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        pieces = np.maximum(1, -(-sizes // PIECE_BYTES))
        owner = np.repeat(np.arange(len(sizes)), pieces)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        left = sizes[owner] - number * PIECE_BYTES
        # The last piece has one more step, for the end of the token.
        steps = np.where(left <= PIECE_BYTES, left + 1, PIECE_BYTES)
        order = np.argsort(-steps, kind="stable")
        self.data, self.owner, self.steps = data, owner[order], steps[order]
        self.starts = (starts[owner] + number * PIECE_BYTES)[order]
        self.sizes = np.minimum(left, PIECE_BYTES)[order]
        self.continued = number[order] > 0

    def walk(self) -> Iterator[tuple[int, int, list[np.ndarray], np.ndarray]]:
        """Per bit: lanes still going, the bit's place, the slot in each context's table, and the bits."""
        data, later = self.data, np.flatnonzero(self.continued)
        tail = np.zeros(len(self.steps), np.uint64)
        for back in range(8, 0, -1):
            tail[later] = tail[later] << np.uint64(8) | data[self.starts[later] - back]
        start = tail.astype(np.uint32) * _K[4]
        before = np.where(self.continued, 8, 0)
        for at in range(int(self.steps[0]) if len(self.steps) else 0):
            n = int(np.searchsorted(-self.steps, -at, side="left"))
            byte = np.full(n, TOKEN_END, np.uint32)
            inside = np.flatnonzero(self.sizes[:n] > at)
            byte[inside] = data[self.starts[inside] + at]
            contexts = []
            for i, order in enumerate(ORDERS):
                seen = tail[:n] & np.uint64((1 << 8 * order) - 1) if order else start[:n].astype(np.uint64)
                key = (seen * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
                contexts.append(key * _K[i] + np.minimum(before[:n] + at, max(order, 1)).astype(np.uint32))
            node = np.ones(n, np.uint32)
            for place in range(7, -1, -1):
                bit = byte >> np.uint32(place) & np.uint32(1)
                spread = node * _K[0]
                slots = []
                for key in contexts:
                    slot = (key ^ spread) * _K[1]
                    slot ^= slot >> np.uint32(15)
                    slots.append((slot * _K[2]) >> np.uint32(32 - SLOT_BITS))
                yield n, place, slots, bit
                node = node << np.uint32(1) | bit
            tail[:n] = tail[:n] << np.uint64(8) | byte
            start[:n] = (start[:n] ^ byte) * _K[3] + np.uint32(1)


def count_bits(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, times: np.ndarray, tables: np.ndarray) -> None:
    """Add tokens, each seen so many times, to the tables of shape (contexts, slots * 2)."""
    lanes = Lanes(data, starts, sizes)
    times = times[lanes.owner].astype(tables.dtype)
    for n, _, slots, bit in lanes.walk():
        for table, slot in zip(tables, slots):
            np.add.at(table, slot * np.uint32(2) + bit, times[:n])


def empty_tables() -> np.ndarray:
    return np.zeros((len(ORDERS), 2 << SLOT_BITS), np.float32)


def _pairs(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Both numbers of each slot, in two rows; they lie side by side and are read at once."""
    return table.reshape(-1).view(np.uint64)[slots].view(np.float32).reshape(-1, 2).T


def _inputs(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A context's two inputs to the mixer: its prediction, and that weighted by how often it was tried."""
    n = zeros + ones
    x = np.log((ones + np.float32(0.02)) / (zeros + np.float32(0.02)))
    return x, x * (n / (n + 4))


def _grade(seen: np.ndarray) -> np.ndarray:
    """How often the whole beginning of a token was seen, in GRADES steps."""
    return np.searchsorted(np.array([0.5, 2.5, 20.5, 200.5], np.float32), seen)


class Mixer:
    """Predicts tokens from bit counts; `learn` fits weights and corrections to a stream of tokens.

    Both depend on the bit's place and on the grade of the token's beginning.
    """

    def __init__(self, tables: np.ndarray):
        self.tables = tables
        self.weights = np.full((8, 2 * len(ORDERS), GRADES), 0.15, np.float32)
        self.level = np.tile(np.linspace(-8, 8, LEVELS, dtype=np.float32), (8, GRADES))
        self.ready: np.ndarray | None = None

    def learn(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rate: float = 0.0025, lanes: int = 4096) -> None:
        """Predict training tokens one group after another and correct the weights after each bit.

        The token at hand is taken off the counts first, as if it were new.
        """
        grades = np.arange(GRADES)[:, None]
        for low in range(0, len(sizes), lanes):
            own = slice(low, low + lanes)
            for n, place, slots, bit in Lanes(data, starts[own], sizes[own]).walk():
                bit = bit.astype(np.float32)
                seen = np.empty((2, len(ORDERS), n), np.float32)
                for i, slot in enumerate(slots):
                    seen[:, i] = _pairs(self.tables[i], slot)
                seen[0] -= 1 - bit
                seen[1] -= bit
                np.maximum(seen, 0, out=seen)
                grade = _grade(seen[0, -1] + seen[1, -1])
                x = np.concatenate(_inputs(*seen))
                mixed = np.einsum("in,in->n", x, self.weights[place].take(grade, axis=1))
                error = bit - 1 / (1 + np.exp(-np.clip(mixed, -20, 20)))
                step = np.einsum("in,gn->ig", x, error * (grade == grades))
                self.weights[place] += rate / np.sqrt(np.maximum(np.bincount(grade, minlength=GRADES), 1)) * step
                at, share = self._spot(grade, mixed)
                wrong = 0.005 * (bit - 1 / (1 + np.exp(-self._corrected(place, at, share))))
                size = GRADES * LEVELS
                self.level[place] += np.bincount(at, wrong * (1 - share), size) + np.bincount(at + 1, wrong * share, size)

    def learned(self) -> np.ndarray:
        """All weights and corrections in one row, for averaging."""
        return np.concatenate([self.weights.reshape(-1), self.level.reshape(-1)])

    def set_learned(self, values: np.ndarray) -> None:
        weights, level = np.split(values.astype(np.float32), [self.weights.size])
        self.weights, self.level = weights.reshape(self.weights.shape), level.reshape(self.level.shape)

    @staticmethod
    def _spot(grade: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The correction below each mixed prediction, and the share of the one above it."""
        at = (np.clip(mixed, -7.99, 7.99) + 8) * ((LEVELS - 1) / 16)
        spot = at.astype(np.int32)
        return grade * LEVELS + spot, at - spot.astype(np.float32)

    def _corrected(self, place: int, at: np.ndarray, share: np.ndarray) -> np.ndarray:
        below = self.level[place].take(at)
        return below + (self.level[place].take(at + 1) - below) * share

    def finish(self) -> "Mixer":
        """Work out every slot's inputs once, for scoring."""
        self.ready = np.stack([np.stack(_inputs(t[0::2], t[1::2]), axis=-1) for t in self.tables])
        self.grades = _grade(self.tables[-1, 0::2] + self.tables[-1, 1::2]).astype(np.uint8)
        self.tables = None
        return self

    def log10_probability(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, lanes: int = 1 << 13) -> np.ndarray:
        """log10 of each token's probability."""
        out = np.zeros(len(sizes))
        order = np.argsort(-sizes, kind="stable")
        for low in range(0, len(order), lanes):
            own = order[low: low + lanes]
            going = Lanes(data, starts[own], sizes[own])
            total = np.zeros(len(going.owner))
            for n, place, slots, bit in going.walk():
                grade = self.grades[slots[-1]].astype(np.int64)
                x = np.empty((2, len(ORDERS), n), np.float32)
                for i, slot in enumerate(slots):
                    x[:, i] = _pairs(self.ready[i], slot)
                mixed = np.einsum("in,in->n", x.reshape(-1, n), self.weights[place].take(grade, axis=1))
                fixed = (mixed + self._corrected(place, *self._spot(grade, mixed))) / 2
                total[:n] -= np.log(1 + np.exp(np.where(bit == 1, -fixed, fixed).astype(np.float64)))
            out[own] = np.bincount(going.owner, total, len(own)) / np.log(10)
        return out
