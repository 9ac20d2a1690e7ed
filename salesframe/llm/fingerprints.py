"""Fingerprints of texts that tell how much of their wording two texts share.

Locally consistent parsing cuts a text into phrases by what surrounds a place,
not by how far it is from the start. Deterministic coin tossing gives each
symbol a small label from where it first differs from the one before; phrases
begin where labels peak. Each phrase gets a name, the names are the symbols of
the next level, and so on, until one phrase is left. Equal passages thus have
equal phrases inside, wherever they stand. A fingerprint holds the least names
of a text, a fair sample of its phrases.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from salesframe.llm.text import BASE, mix, text_groups

#: Names in a fingerprint; the likeness of long texts is off by 0.06 on average at most.
NAMES = 64
#: A name has so many bits, written as eight characters.
NAME_BITS = 48
#: Phrases of the first level are short and common; only texts of fewer characters, or of one phrase, count them.
SHORT = 300
#: A phrase of more bytes is a long run of one letter; its length and its first bytes name it.
LONG = 64
#: Bytes that are parsed at a time. Longer texts are parsed in pieces of up to PIECE bytes.
GROUP, PIECE = 1 << 18, 1 << 22
#: Rows whose texts are copied at a time.
ROWS = 512

_POWERS = np.cumprod(np.full(256, BASE | 1, np.uint64))
#: Keeps the first 0 to 8 bytes of a little-endian number.
_HEAD = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def _begins(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where phrases begin among symbols that differ from their neighbours; ``first`` tells where texts do.

    Each round replaces a symbol by the place and value of its lowest bit that
    the one before does not share. After four there are less than eight labels,
    which still differ between neighbours.
    """
    for _ in range(4):
        before = np.empty_like(symbols)
        before[1:], before[first] = symbols[:-1], ~symbols[first]
        lowest = symbols ^ before
        lowest &= ~lowest + symbols.dtype.type(1)
        place = np.bitwise_count(lowest - symbols.dtype.type(1))
        symbols = (place << np.uint8(1)) | ((symbols & lowest) != 0)
    peak = np.zeros(len(symbols), bool)
    rise = symbols[1:] > symbols[:-1]
    peak[1:-1] = rise[:-1] & ~rise[1:]
    peak[first[1:] - 1] = False
    peak[first] = True
    return np.flatnonzero(peak)


def _runs(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where runs of one symbol begin."""
    change = np.empty(len(symbols), bool)
    np.not_equal(symbols[1:], symbols[:-1], out=change[1:])
    change[first] = True
    return np.flatnonzero(change)


def _letters_to_phrases(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the lowest phrases of some texts, and where each text's phrases begin."""
    at = _runs(data, first)
    begin = at[_begins(data[at], np.searchsorted(at, first))]
    sizes = np.diff(begin, append=len(data))
    padded = np.concatenate((data, np.zeros(LONG, np.uint8)))
    eights = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(data) + LONG - 7,), (1,))
    names = mix(eights[begin] & _HEAD[np.minimum(sizes, 8)]) + sizes.astype(np.uint64)
    for k in range(8, LONG, 8):
        more = np.flatnonzero(sizes > k)
        names[more] = mix(names[more] * _POWERS[k] + (eights[begin[more] + k] & _HEAD[np.minimum(sizes[more] - k, 8)]))
    return mix(names * _POWERS[0]), np.searchsorted(begin, first)


def _next_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases that some phrases make up, and where each text's begin."""
    at = _runs(symbols, first)
    if len(at) < len(symbols):  # a run counts as one symbol, told apart by its length
        length = np.diff(at, append=len(symbols)).astype(np.uint64)
        symbols, first = symbols[at] + (length - np.uint64(1)) * np.uint64(BASE), np.searchsorted(at, first)
    begin = _begins(symbols, first)
    inside = np.arange(len(symbols)) - np.repeat(begin, np.diff(begin, append=len(symbols)))
    return mix(np.add.reduceat(symbols * _POWERS[inside & 255], begin)), np.searchsorted(begin, first)


def _names(data: np.ndarray, offsets: np.ndarray, text: np.ndarray, short: np.ndarray) -> np.ndarray:
    """All phrase names of some non-empty pieces of texts, behind the number of their text."""
    symbols, first = _letters_to_phrases(data, offsets[:-1])
    tag = lambda names, owner: names >> np.uint64(64 - NAME_BITS) | owner.astype(np.uint64) << np.uint64(NAME_BITS)
    sizes = np.diff(first, append=len(symbols))
    low = np.repeat(short | (sizes == 1), sizes)
    found = [tag(symbols[low], np.repeat(text, sizes)[low])]
    while (more := sizes > 1).any():
        # Pieces that are down to one phrase are done.
        symbols, text, sizes = symbols[np.repeat(more, sizes)], text[more], sizes[more]
        symbols, first = _next_level(symbols, np.cumsum(sizes) - sizes)
        sizes = np.diff(first, append=len(symbols))
        found.append(tag(symbols, np.repeat(text, sizes)))
    return np.concatenate(found)


def _least_names(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Fingerprints of a group of texts."""
    n = len(offsets) - 1
    pieces = np.unique(np.concatenate((offsets, np.arange(0, len(data), PIECE))))
    if len(pieces) < 2:
        return [""] * n
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    short = np.diff(characters[offsets]) < SHORT
    text = np.searchsorted(offsets, pieces[:-1], "right") - 1
    names = np.sort(_names(data, pieces, text, short[text]))
    # Phrases that come again count again, under a name of their own.
    again = np.flatnonzero(names[1:] == names[:-1]) + 1
    if len(again):
        new = np.flatnonzero(np.diff(again, prepend=-1) != 1)
        time = np.arange(len(again)) - np.repeat(new, np.diff(new, append=len(again))) + 1
        fresh = mix((names[again] << np.uint64(64 - NAME_BITS)) + time.astype(np.uint64) * np.uint64(BASE)) >> np.uint64(64 - NAME_BITS)
        names[again] = names[again] >> np.uint64(NAME_BITS) << np.uint64(NAME_BITS) | fresh
        names.sort()
    owner = (names >> np.uint64(NAME_BITS)).astype(np.int64)
    begin = np.searchsorted(owner, np.arange(n + 1))
    keep = np.arange(len(names)) - begin[owner] < NAMES
    written = base64.b64encode(names[keep].astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()
    ends = 8 * np.cumsum(np.minimum(np.diff(begin), NAMES))
    return [written[a:b] for a, b in zip([0, *ends[:-1]], ends)]


def fingerprint_array(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text."""
    # Names leave 16 bits for the number of the text.
    slices = (texts.slice(i, 1 << 16) for i in range(0, len(texts), 1 << 16))
    return pa.array([x for s in slices for _, data, offsets in text_groups(s, GROUP) for x in _least_names(data, offsets)], pa.string())


def _table(column: pa.Array) -> np.ndarray:
    """Fingerprints as rows of numbers, filled up with a number that is no name."""
    texts = column.fill_null("").to_pylist()
    sizes = np.array([len(x) // 8 for x in texts], np.int64)
    numbers = np.zeros((int(sizes.sum()), 8), np.uint8)
    numbers[:, 2:] = np.frombuffer(base64.b64decode("".join(texts)), np.uint8).reshape(-1, 6)
    table = np.full((len(texts), NAMES), np.iinfo(np.int64).max)
    table[np.arange(NAMES) < sizes[:, None]] = numbers.view(">i8").ravel()
    return table


def likeness_array(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of the phrases of two texts that both have, from the least names of both together."""
    none = np.iinfo(np.int64).max
    names = np.sort(np.concatenate((_table(a), _table(b)), axis=1), axis=1)
    last = np.ones(names.shape, bool)
    last[:, :-1] = names[:, 1:] != names[:, :-1]
    last &= names != none
    counted = last & (np.cumsum(last, axis=1) <= NAMES)
    both = np.zeros(names.shape, bool)
    both[:, 1:] = counted[:, 1:] & (names[:, 1:] == names[:, :-1])
    total = counted.sum(axis=1)
    return pa.array(np.where(total == 0, 1.0, both.sum(axis=1) / np.maximum(total, 1)))


def fingerprints(*texts: str | Column) -> Column:
    """Fingerprints of some text columns, and how much each text is like the first: a struct of two arrays.

    Equal texts have equal fingerprints, and are parsed once where neighbouring
    rows hold several. The whole text counts, however long. An empty or NULL
    text has an empty fingerprint. ``likeness`` compares stored fingerprints.
    """

    @F.arrow_udf("struct<fingerprint:array<string>,likeness:array<double>>")
    def parse(*columns: pa.Array) -> pa.Array:
        done = [[] for _ in columns]
        for at in range(0, len(columns[0]), ROWS):
            some = [c.slice(at, ROWS).fill_null("") for c in columns]
            coded = pa.concat_arrays(some).dictionary_encode()
            prints = fingerprint_array(coded.dictionary).take(coded.indices)
            for k, found in enumerate(done):
                found.append(prints.slice(k * len(some[0]), len(some[0])))
        done = [pa.chunked_array(x, pa.string()).combine_chunks() for x in done]
        like = [likeness_array(done[0], x) for x in done]
        return pa.StructArray.from_arrays([_side_by_side(done), _side_by_side(like)], ["fingerprint", "likeness"])

    return parse(*texts)


def _side_by_side(columns: list[pa.Array]) -> pa.Array:
    """One list per row with its value in each column."""
    rows, n = len(columns[0]), len(columns)
    values = pa.concat_arrays(columns).take(pa.array(np.arange(rows * n).reshape(n, rows).T.ravel()))
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * n, pa.int32()), values)


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Likeness of two fingerprints from 0 to 1; that of two empty ones is 1, NULL counts as empty."""
    return likeness_array(a, b)
