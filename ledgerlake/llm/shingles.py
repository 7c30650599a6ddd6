"""Words and word shingles of texts as 64-bit hashes, worked out for many texts at once.

Words are runs of characters other than blanks, tabs and line ends, with A-Z
lower-cased.  A text's set holds its distinct shingles of five words; a shorter
text has its whole sequence as its only one, and a text without words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerlake.llm.batches import text_bytes

WIDTH = 5
_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACES = np.random.default_rng(5).integers(1, 1 << 63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BREAK = np.zeros(256, bool)
_BREAK[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits of the result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base squared, ... (``n`` of them, modulo 2^64)."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text in order, and where each text's words begin (one more: the end).

    A word's bytes are the digits of a number in a fixed base.  Prefix sums give
    the number of any stretch of bytes, and dividing by the power at which the
    word starts makes equal words equal wherever they stand.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    blank = _BREAK[data]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = blank[:-1]
    fresh[offsets] = True
    begins = np.flatnonzero(fresh[:-1] & ~blank)
    last = np.ones(len(data), bool)
    last[:-1] = blank[1:]
    last[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(last & ~blank) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers(_BASE, len(data)), out=sums[1:])
    words = (sums[ends] - sums[begins]) * powers(_INVERSE, len(data))[begins]
    return mixed(words + (ends - begins).astype(np.uint64)), np.searchsorted(begins, offsets)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, edges = word_hashes(column)
    runs = np.zeros(max(0, len(words) - WIDTH + 1), np.uint64)
    for k, factor in enumerate(_PLACES):
        runs += words[k : k + len(runs)] * factor
    runs = mixed(runs)
    sets = []
    for begin, end in zip(edges, edges[1:]):
        if end - begin >= WIDTH:
            sets.append(np.unique(runs[begin : end - WIDTH + 1]))
        elif end > begin:
            sets.append(mixed((words[begin:end] * _PLACES[: end - begin]).sum(keepdims=True)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
