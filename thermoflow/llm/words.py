"""Vectorised word segmentation and hashing over Arrow text columns.

A text column arrives as one contiguous UTF-8 buffer plus offsets.  Words, their hashes
and the hashes of word runs are computed over the whole buffer with numpy, without a
Python object per word.  Words are maximal runs of bytes other than space and
``\\t\\n\\v\\f\\r``; they never cross the border between two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null rows are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each, so that numpy scratch memory stays bounded.

    A single longer text is a range of its own.
    """
    _, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions of the first and one past the last byte of every word."""
    inside = ~SPACE[data]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[first] = inside[first]
    ends = inside
    ends = ends.copy()
    ends[:-1] &= ~inside[1:]
    ends[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        known = np.multiply.accumulate(table)
        if n <= BLOCK_BYTES + 1:
            _powers[name] = known
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of every span, from one running polynomial sum."""
    n = len(data)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table("up", _BASE, n + 1)[:n], out=total[1:])
    return mix((total[end] - total[start]) * _power_table("down", _INVERSE, n + 1)[start])


def shingles(hashes: np.ndarray, per_text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, and how many each text has.

    A text with fewer words, but at least one, has its whole word sequence as one shingle.
    """
    n = len(hashes)
    texts = np.repeat(np.arange(len(per_text)), per_text)
    first = np.cumsum(per_text) - per_text
    place = np.arange(n) - first[texts]
    length = np.minimum(per_text, size)
    counts = np.where(per_text > 0, per_text - length + 1, 0)
    keep = place < counts[texts]
    at = np.flatnonzero(keep)
    own = length[texts[at]]
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        step = np.where(k < own, hashes[np.minimum(at + k, max(n - 1, 0))], np.uint64(0))
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + step + np.uint64(k + 1))
    return out, counts
