"""Vectorised word hashing over the buffers of Arrow string columns.

Tasks that compare words never build Python strings: words are found on the
UTF-8 bytes of a whole group of texts at once and stand for themselves as
64-bit hashes. Temporary memory is bounded by ``BLOCK_BYTES``, however long a
single text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17
GROUP_BYTES = 1 << 23

#: Bytes that make up words. White space is 0x09-0x0D and 0x20.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: ASCII digits and letters, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random-looking number per byte, upper-case letters folded to lower case.
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))[_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(BASE, BLOCK_BYTES), _powers(INVERSE, BLOCK_BYTES)


@dataclass
class Words:
    """Words of a group of texts: hash, text index, and byte span in the group's data."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i]:bounds[i + 1]


def text_groups(column: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into groups of rows of up to ``size`` bytes, or one longer row.

    Yields (first row, bytes, offsets); NULL counts as an empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _blocks(data: np.ndarray, keep: np.ndarray) -> Iterator[tuple[int, int]]:
    """Spans of about ``BLOCK_BYTES`` that end between words; longer only where one word is."""
    at = 0
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data) and keep[data[end - BLOCK_BYTES : end]].all():
            end += BLOCK_BYTES
        if end < len(data):
            end -= int(np.argmin(keep[data[end - BLOCK_BYTES : end]][::-1]))
        yield at, min(end, len(data))
        at = end


def words_of(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray = NOT_SPACE) -> Words:
    """Find and hash the words of a group of texts; A-Z counts as a-z.

    A word is a longest run of ``keep`` bytes within one text.
    """
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    hashes, starts, ends = [], [], []
    for at, to in _blocks(data, keep):
        part = data[at:to]
        inside = keep.take(part)
        before = np.concatenate(([False], inside[:-1])) & ~edge[at:to]
        after = np.concatenate((inside[1:], [False])) & ~edge[at + 1 : to + 1]
        start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        up, down = (_UP, _DOWN) if len(part) <= BLOCK_BYTES else (_powers(BASE, len(part)), _powers(INVERSE, len(part)))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODES[part] * up[: len(part)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[start]) * down[start]))
        starts.append(start + at)
        ends.append(end + at)
    if not starts:
        return Words(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3, np.zeros(len(offsets), np.int64))
    start = np.concatenate(starts)
    bounds = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Words(np.concatenate(hashes), text, start, np.concatenate(ends), bounds)
