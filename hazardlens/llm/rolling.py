"""Polynomial prefix hashes over UTF-8 text in Arrow batches.

With prefix sums P[i] of value(byte j) * X**j over j < i, modulo 2**64, the hash of the
bytes from a to b is (P[b] - P[a]) / X**a. After one pass over the bytes, the hash of any
stretch costs one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

X = 0x9E3779B97F4A7C15 | 1
CHUNK_BYTES = 1 << 20
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """X**i and X**-i for i < n; kept for the next call."""
    if not _powers or len(_powers[0]) < n:
        _powers.clear()
        for x in (X, pow(X, -1, 1 << 64)):
            steps = np.full(max(n, CHUNK_BYTES), x, dtype=np.uint64)
            steps[0] = 1
            _powers.append(np.cumprod(steps, dtype=np.uint64))
    return _powers[0], _powers[1]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """P for uint64 values, one longer than they are."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][:len(values)], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (sums[end] - sums[start]) * powers(len(sums))[1][start]


def chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts of about CHUNK_BYTES.

    Yields the number of the first text, the bytes, and the offsets of the texts in them.
    Null texts are empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


_BYTES = np.arange(256, dtype=np.uint64)
_LOWER = mix(np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + np.uint64(32), _BYTES) + np.uint64(1))
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a chunk, A-Z as a-z, and the number of words of each text."""
    inside = _IS_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    starts[text_starts] = inside[text_starts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[text_starts[1:] - 1] = inside[text_starts[1:] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = mix(stretch_hashes(prefix_hashes(_LOWER[data]), starts, ends) + (ends - starts).astype(np.uint64))
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, width: int = 3) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole sequence as one; one without words has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in chunks(texts):
        words, counts = word_hashes(data, offsets)
        n = max(0, len(words) - width + 1)
        runs = np.zeros(n, dtype=np.uint64)
        for k in range(width):
            runs += words[k:k + n] * factors[k]
        runs = mix(runs)
        at = 0
        for count in counts.tolist():
            if count >= width:
                yield np.unique(runs[at:at + count - width + 1])
            elif count:
                short = (words[at:at + count] * factors[:count]).sum(dtype=np.uint64) + np.uint64(count)
                yield mix(np.array([short], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
            at += count
