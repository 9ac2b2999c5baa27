"""Vectorised 64-bit hashes of the words of whole texts, for use inside tasks.

Arrow hands a task its texts as one buffer of UTF-8 bytes. Words are runs of
bytes other than ASCII white space, so they can be found and hashed with a few
NumPy passes over that buffer, without creating a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
# Bytes hashed at a time: bounds the temporary arrays to about ten times this.
PIECE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(32)

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WHITE_SPACE)] = False
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of several texts in order; text i has words bounds[i]:bounds[i+1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # byte offset of each word in data
    ends: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> _SHIFT)
    values *= _MIX
    values ^= values >> _SHIFT
    values *= _BASE
    values ^= values >> _SHIFT
    return values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One buffer with the bytes of all texts and the offsets between them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def small_batches(
    batches: Iterable[pa.RecordBatch], column: str, most: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds ``most`` bytes of text, or a single longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def _powers(count: int) -> np.ndarray:
    steps = np.full(count, _STEP)
    steps[0] = 1
    return np.cumprod(steps)


def hash_words(column: pa.Array, lower: bool = False) -> Words:
    """Hash every word of every text; ``lower`` folds A-Z (and nothing else) first."""
    data, offsets = text_bytes(column)
    is_word = _IS_WORD[data]
    # A word begins after white space or where a text begins, and ends likewise.
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    begins[firsts] = is_word[firsts]
    stops = is_word.copy()
    stops[:-1] &= ~is_word[1:]
    lasts = offsets[1:][np.diff(offsets) > 0] - 1
    stops[lasts] = is_word[lasts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    del begins, stops, is_word
    hashes = np.empty(len(starts), np.uint64)
    fold = _LOWER if lower else _SAME
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + PIECE_BYTES, "right")))
        piece = fold[data[low : ends[to - 1]]]
        # Each byte counts by its place within its own word.
        first, length = starts[at:to] - low, ends[at:to] - starts[at:to]
        power = _powers(int(length.max()))
        places = np.arange(len(piece), dtype=np.int64)
        places -= np.repeat(first, np.diff(np.append(first, len(piece))))
        np.minimum(places, len(power) - 1, out=places)
        terms = (piece.astype(np.uint64) + np.uint64(1)) * power[places]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        hashes[at:to] = mix(sums[first + length] - sums[first] + length.astype(np.uint64) * _BASE)
        at = to
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def hash_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within one text, and where each run begins."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = words.hashes[:count].copy()
    for k in range(1, size):
        total *= _STEP
        total += words.hashes[k : k + count]
    inside = np.ones(count, bool)
    for k in range(1, size):  # runs that reach over the end of a text
        over = words.bounds[1:-1] - k
        inside[over[(over >= 0) & (over < count)]] = False
    at = np.flatnonzero(inside)
    return mix(total[at]), at
