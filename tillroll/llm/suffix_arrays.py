"""Suffix arrays in numpy for many short strings at once.

Order is by the rest of the string that a position lies in; equal rests are in
order of position.
"""

from __future__ import annotations

import numpy as np

# Positions that one array can hold: two ranks and a position share 64 bits.
MOST_POSITIONS = (1 << 21) - 2
_BITS, _MASK = np.uint64(21), np.uint64((1 << 21) - 1)


def suffix_array(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions in order of their suffixes, by Larsson and Sadakane's refinement.

    Positions are first ranked by four bytes.  Each step doubles the length
    that is ranked: a rank is refined by the rank of the position that far
    on.  Positions whose rank is theirs alone, or whose whole rest has been
    compared, take no further part.
    """
    n = len(data)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)  # bytes to the string's end
    padded = np.zeros(n + 4, np.uint64)
    padded[:n] = data.astype(np.uint64) + np.uint64(1)
    key = np.zeros(n, np.uint64)
    for k in range(4):
        key = key << np.uint64(9) | np.where(left > k, padded[k: n + k], np.uint64(0))
    key = np.sort(key << _BITS | np.arange(n, dtype=np.uint64))
    at = (key & _MASK).astype(np.int64)
    first = np.flatnonzero(np.diff(key >> _BITS, prepend=np.uint64(2**63)))
    rank = np.zeros(n + 1, np.int64)
    lengths = np.diff(np.append(first, n))
    rank[at] = np.repeat(first, lengths)
    order = at
    done = 4
    active = at[(np.repeat(lengths, lengths) > 1) & (left[at] >= done)]
    while len(active):
        beyond = np.where(left[active] > done, rank[np.minimum(active + done, n)] + 1, 0)
        key = np.sort(rank[active].astype(np.uint64) << np.uint64(42) | beyond.astype(np.uint64) << _BITS
                      | active.astype(np.uint64))
        at = (key & _MASK).astype(np.int64)
        old = (key >> np.uint64(42)).astype(np.int64)
        opens = np.flatnonzero(np.diff(old, prepend=-1))
        slot = old + np.arange(len(at)) - np.repeat(opens, np.diff(np.append(opens, len(at))))
        order[slot] = at
        first = np.flatnonzero(np.diff(key >> _BITS, prepend=np.uint64(2**63)))
        lengths = np.diff(np.append(first, len(at)))
        rank[at] = np.repeat(slot[first], lengths)
        done *= 2
        active = at[(np.repeat(lengths, lengths) > 1) & (left[at] >= done)]
    return order


def common_prefixes(data: np.ndarray, sizes: np.ndarray, order: np.ndarray, enough: int) -> np.ndarray:
    """By position, the bytes shared with the suffix before it in order, up to `enough`, by Kasai's rule.

    A position shares at least one byte less than the position before it did.
    All strings are walked side by side.  Positions with less than `enough`
    bytes to their string's end are left at 0.
    """
    n = len(data)
    ends = np.cumsum(sizes)
    left = np.repeat(ends, sizes) - np.arange(n)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    steps = np.maximum(sizes - enough + 1, 0)
    by_steps = np.argsort(-steps, kind="stable")
    at = (ends - sizes)[by_steps]
    steps = steps[by_steps]
    length = np.zeros(len(at), np.int64)
    for step in range(int(steps[0]) if len(steps) else 0):
        lanes = int(np.searchsorted(-steps, -step, side="left"))
        i, h = at[:lanes] + step, length[:lanes]
        j = before[i]
        limit = np.where(j >= 0, np.minimum(left[j], enough), 0)
        going = np.flatnonzero(h < limit)
        while len(going):
            same = data[i[going] + h[going]] == data[j[going] + h[going]]
            going = going[same]
            h[going] += 1
            going = going[h[going] < limit[going]]
        shared[i] = h
        np.maximum(h - 1, 0, out=h)
    return shared
