"""Vectorised word hashing of whole Arrow text columns.

A word is a maximal run of bytes other than space and the control characters
0x09 to 0x0D; A-Z are lower-cased. Both rules only touch ASCII, so they can be
applied to UTF-8 bytes. Every function works on all texts of a batch at once:
there is no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20260101).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about `limit` bytes.

    Yields (first row, bytes, text offsets into them); null texts are empty.
    One text longer than the limit is a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray,
               also_at: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of every text (one entry more than texts).

    Words are also cut at the bytes `also_at`.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    if also_at is not None:
        border[also_at] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | border[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | border[1:-1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every lower-cased word, and the first word of every text."""
    starts, ends, first = word_spans(data, offsets)
    return hash_spans(LOWER[data], starts, ends), first


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span: equal bytes give equal hashes wherever they stand."""
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within each text, and the first run of every text.

    A text of one to n - 1 words has its whole sequence as its only run; a
    text without words has none.
    """
    lengths = np.diff(first)
    rows = np.where(lengths >= n, lengths - n + 1, np.minimum(lengths, 1))
    begin = np.concatenate(([0], np.cumsum(rows)))
    text = np.repeat(np.arange(len(rows)), rows)
    at = first[text] + np.arange(begin[-1]) - begin[text]
    padded = np.concatenate((words, np.zeros(n, np.uint64)))
    out = np.zeros(len(at), dtype=np.uint64)
    short = lengths[text] < n
    for i in range(n):
        word = padded[at + i]
        if short.any():
            word = np.where(short & (i >= lengths[text]), np.uint64(i + 1), word)
        out = out * np.uint64(_BASE) + word
    return mix(out), begin


def distinct_shingles(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice: the first row, the sorted distinct shingle hashes of its texts, and where each text's begin."""
    for row, data, offsets in slices(column):
        runs, begin = shingle_hashes(*word_hashes(data, offsets), n)
        sets = [np.unique(runs[a:b]) for a, b in zip(begin[:-1], begin[1:])]
        sizes = [len(s) for s in sets]
        yield row, np.concatenate(sets) if sets else runs, np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
