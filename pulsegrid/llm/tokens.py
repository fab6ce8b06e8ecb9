"""Words of whole Arrow text batches as numpy arrays: positions and 64-bit hashes.

Texts are read as the UTF-8 bytes Arrow already holds, so a slice of many
documents is split and hashed in a few array operations. Word separators are
ASCII in every operator here, which makes the split on bytes exact.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = 1 << 12


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the murmur3 finaliser)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))


@functools.lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2^64."""
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _power_at(base: np.uint64, at: np.ndarray, longest: int) -> np.ndarray:
    low = _powers(int(base), _STEP)
    high = _powers(int(low[-1]) * int(base) % (1 << 64), 1 << (longest // _STEP + 1).bit_length())
    return high[at // _STEP] * low[at % _STEP]


class Words(NamedTuple):
    """Word ``i`` covers bytes ``begins[i]:ends[i]``; row ``r`` has the words ``rows[r]:rows[r + 1]``."""

    begins: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with at most ``max_bytes`` of text each; a longer text stands alone."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(column))[1])
        begin, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > max_bytes:
                yield batch.slice(begin, row - begin)
                begin, held = row, 0
            held += size
        if begin < batch.num_rows:
            yield batch.slice(begin)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each begins; a null is an empty text."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.fill_null("") if texts.null_count else texts
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray = SPACE) -> Words:
    """Maximal runs of bytes outside ``separator`` within each row, with a hash of their bytes."""
    inside = ~separator[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(begins, ends, np.searchsorted(begins, bounds), hash_spans(_SYMBOLS[data], begins, ends))


def hash_spans(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[begin:end]`` of 64-bit values, whatever its position."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_at(_BASE, np.arange(len(values)), len(values)), out=sums[1:])
    spans = (sums[ends] - sums[begins]) * _power_at(_UNBASE, begins, len(values))
    return mix(spans + (ends - begins).astype(np.uint64))


def window_starts(rows: np.ndarray, width: int) -> np.ndarray:
    """Indexes at which ``width`` consecutive items lie in one row; a shorter row with items has its first."""
    total = int(rows[-1])
    starts = np.arange(total)
    row_end = np.repeat(rows[1:], np.diff(rows))
    row_begin = np.repeat(rows[:-1], np.diff(rows))
    return starts[(starts + width <= row_end) | (starts == row_begin)]


def hash_windows(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, hashes)`` of every window of ``width`` items; a shorter row is one window of all its items."""
    starts = window_starts(rows, width)
    row_end = np.repeat(rows[1:], np.diff(rows))[starts] if len(starts) else starts
    return starts, hash_spans(hashes, starts, np.minimum(starts + width, row_end))


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed integers of a Spark BIGINT column."""
    return np.ascontiguousarray(values).view(np.int64)
