"""Order of the suffixes of a byte string, by the difference cover {1, 2} of 3."""

from __future__ import annotations

import numpy as np

#: Three names of this many bits are one sort key, which bounds the length of a string to two million.
_SHIFT = np.uint64(21)


def _key(*names: np.ndarray) -> np.ndarray:
    key = names[0].copy()
    for more in names[1:]:
        key <<= _SHIFT
        key |= more
    return key


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``codes`` in ascending order; ``codes`` are unsigned 64-bit numbers from 1.

    The triples at two of every three positions are sorted and named.  If names
    repeat, the suffixes of the string of names give the order of these
    suffixes.  Each remaining suffix is one code and a suffix that is in order
    already, so a sort and a merge place it.
    """
    n = len(codes)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: codes[i:].tolist()), np.int64)
    s = np.concatenate([codes, np.zeros(3, np.uint64)])
    # an empty triple ends the first half of the names if its last one has no zero
    sampled = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples = _key(s[sampled], s[sampled + 1], s[sampled + 2])
    order = np.argsort(triples)
    ranked = triples[order]
    names = np.empty(len(order), np.uint64)
    names[order] = np.cumsum(np.concatenate([[True], ranked[1:] != ranked[:-1]])).astype(np.uint64)
    if names[order[-1]] < len(order):
        order = suffix_order(names)
    placed = sampled[order]
    rank = np.zeros(n + 3, np.uint64)
    rank[placed] = np.arange(1, len(placed) + 1, dtype=np.uint64)
    placed = placed[placed < n]

    others = np.arange(0, n, 3)
    others = others[np.argsort(_key(s[others], rank[others + 1]))]
    ones, twos = placed[placed % 3 == 1], placed[placed % 3 == 2]
    at = np.arange(len(others))
    at += np.searchsorted(_key(s[ones], rank[ones + 1]), _key(s[others], rank[others + 1]))
    at += np.searchsorted(_key(s[twos], s[twos + 1], rank[twos + 2]), _key(s[others], s[others + 1], rank[others + 2]))
    merged = np.empty(n, np.int64)
    is_other = np.zeros(n, bool)
    is_other[at] = True
    merged[at] = others
    merged[~is_other] = placed
    return merged
