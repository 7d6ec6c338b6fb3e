"""Words, shingles and their 64-bit hashes for whole Arrow columns of text at once.

A column's UTF-8 bytes are handled as one array: word limits, word hashes and
shingle hashes are array operations, so no Python code runs per word. Slices of
about `SLICE_BYTES` keep the working memory small; a longer text is a slice of
its own, so every text is handled whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C13
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of words: everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random value per byte; A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


_VALUES = _byte_values()
_powers = np.ones((2, 1), np.uint64)


def _power_table(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse, grown when a longer slice comes."""
    global _powers
    if _powers.shape[1] < n:
        n = max(n, SLICE_BYTES + 1)
        table = np.empty((2, n), np.uint64)
        for row, base in zip(table, (_BASE, _INVERSE), strict=True):
            row[:] = np.uint64(base)
            row[0] = 1
            np.multiply.accumulate(row, out=row)
        _powers = table
    return _powers


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row count, bytes, row limits within them) of consecutive slices; null is an empty text."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        stop = min(stop, n)
        yield row, stop - row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def word_limits(data: np.ndarray, rows: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each row the number of words before it (one entry more than rows)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(rows), np.int64)
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    limits = rows[1:-1]
    limits = limits[(limits > 0) & (limits < len(data))]
    first[limits] = inside[limits]
    last[limits - 1] = inside[limits - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, rows)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, with A-Z lower-cased."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_VALUES[data], powers[:len(data)], out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all runs of `size` words of a sequence, each independent of its place."""
    powers, inverse = _power_table(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[:len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverse[:max(len(words) - size + 1, 0)])


def shingle_hashes(words: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words of each row and the limits of the rows among them.

    `counts` are the rows' limits among the words. A row of fewer than k words,
    but not none, has its whole sequence as its one shingle.
    """
    lengths = np.diff(counts)
    n_shingles = np.where(lengths >= k, lengths - k + 1, np.minimum(lengths, 1))
    limits = np.concatenate([[0], np.cumsum(n_shingles)])
    if not limits[-1]:
        return np.zeros(0, np.uint64), limits
    first = np.repeat(counts[:-1] - limits[:-1], n_shingles) + np.arange(limits[-1])
    size = np.repeat(np.minimum(lengths, k), n_shingles)
    out = size.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    for j in range(k):
        step = out * np.uint64(_BASE) + padded[first + j]
        out = step if j == 0 else np.where(size > j, step, out)
    return mix(out), limits
