"""Simple-8b: word-aligned packing of unsigned integers, vectorised over blocks.

Each 64-bit word holds a 4-bit selector in its top bits and as many values as
fit in the other 60 bits.  The encoder takes, at each point, the selector that
packs the most of the coming values.  Values of 60 bits or more are escaped:
a word with the escape selector, then the value in a word of its own.

Values are cut into blocks of `BLOCK` values.  Blocks are packed side by side
and each block's first word is recorded, so a reader can decode any block, or
all of them at once, without walking the words before it.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024

# Values per word by selector; each gets 60 // count bits.  The last selector
# (15) escapes one value that needs more than 60 bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
WIDTHS = 60 // COUNTS
ESCAPE = 15
_LOW_60 = np.uint64((1 << 60) - 1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed words, and the index of every block's first word."""
    values = np.ascontiguousarray(values, np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n_blocks = -(-n // BLOCK)

    # The best selector at each position is the one with the highest count
    # whose width fits the widest of that many values from here on; `widest`
    # grows by one value at a time and never looks past its block.
    bits = np.full((n_blocks, BLOCK), 255, np.uint8)
    bits.reshape(-1)[:n] = np.frexp(values.astype(np.float64))[1]
    choice = np.full((n_blocks, BLOCK), ESCAPE, np.uint8)
    widest = bits.copy()
    for count in range(1, int(COUNTS[0]) + 1):
        if count > 1:
            reach = BLOCK - count + 1
            widest = np.maximum(widest[:, :reach], bits[:, count - 1:])
        if count in COUNTS:
            selector = int(np.flatnonzero(COUNTS == count)[0])
            fits = widest <= WIDTHS[selector]
            if not fits.any():
                break
            choice[:, : widest.shape[1]][fits] = selector
    choice = choice.reshape(-1)[:n]

    # Walk all blocks in step; each step places one word per unfinished block.
    takes = np.append(COUNTS, [1, 1])[choice]
    at = np.arange(n_blocks, dtype=np.int64) * BLOCK
    ends = np.minimum(at + BLOCK, n)
    starts = np.zeros(n, bool)
    while len(at):
        starts[at] = True
        at = at + takes[at]
        going = at < ends
        at, ends = at[going], ends[going]
    first = np.flatnonzero(starts)
    selector = choice[first].astype(np.int64)

    words_each = 1 + (selector == ESCAPE)
    place = np.cumsum(words_each) - words_each
    words = np.zeros(int(words_each.sum()), np.uint64)
    words[place] = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector):
        own = selector == s
        if s == ESCAPE:
            words[place[own] + 1] = values[first[own]]
            continue
        packed = np.zeros(int(own.sum()), np.uint64)
        for k in range(int(COUNTS[s])):
            packed |= values[first[own] + k] << np.uint64(k * int(WIDTHS[s]))
        words[place[own]] |= packed
    return words, place[np.searchsorted(first, np.arange(n_blocks) * BLOCK)]


def decode(words: np.ndarray, block_starts: np.ndarray, n: int) -> np.ndarray:
    """All `n` values; every block is decoded in the same step."""
    words = np.ascontiguousarray(words, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    heads = np.ones(len(words), bool)
    # The word after an escape is a plain value, whatever its top bits say.
    escapes = np.flatnonzero(selector == ESCAPE)
    if len(escapes):
        for i in escapes.tolist():
            if heads[i] and i + 1 < len(words):
                heads[i + 1] = False
    head = np.flatnonzero(heads)
    kinds = selector[head]
    counts = np.append(COUNTS, [1, 1])[kinds]
    ends = np.cumsum(counts)
    out = np.zeros(n, np.uint64)
    for s in np.unique(kinds):
        own = kinds == s
        to = ends[own] - counts[own]
        if s == ESCAPE:
            out[to] = words[head[own] + 1]
            continue
        body, width = words[head[own]] & _LOW_60, int(WIDTHS[s])
        mask = np.uint64((1 << width) - 1)
        for k in range(int(COUNTS[s])):
            out[to + k] = (body >> np.uint64(k * width)) & mask
    return out


def decode_block(words: np.ndarray, block_starts: np.ndarray, n: int, block: int) -> np.ndarray:
    """The values of one block alone."""
    first = int(block_starts[block])
    last = int(block_starts[block + 1]) if block + 1 < len(block_starts) else len(words)
    return decode(words[first:last], np.zeros(1, np.int64), min(BLOCK, n - block * BLOCK))
