"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a run of bytes other than the six ASCII white-space characters.  The
arrays let a task look at every word of a whole batch without a Python loop:
positions, 64-bit hashes and windows of several words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text is handled alone.
PIECE_BYTES = 2 << 20

#: An odd factor and its powers place each byte of a word in its hash.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
#: One random 64-bit number for each byte value.
_BYTE_CODES = np.random.default_rng(20_231).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: For every byte, itself, a lower-case letter, or a space for punctuation.
_PLAIN = np.array([ord(chr(b).lower()) if chr(b).isalnum() or b < 32 else 32 for b in range(128)] + [*range(128, 256)], np.uint8)


@dataclass
class Words:
    """Words of consecutive texts; ``start`` and ``end`` are offsets in ``data``,
    ``text`` is the number of the word's text, and ``bounds[i]:bounds[i + 1]`` are
    the words of text ``i``."""

    data: np.ndarray
    text_offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    bounds: np.ndarray


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column with about ``size`` bytes each."""
    offsets = text_buffers(column)[1]
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last
        first = last


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column without nulls, and the offset of every text."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def plain_words(column: pa.Array) -> Words:
    """The words of a text column in lower case, with ASCII punctuation as white space."""
    return find_words(_translated(column, _PLAIN))


def _translated(column: pa.Array, table: np.ndarray) -> pa.Array:
    data, offsets = text_buffers(column)
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets), pa.py_buffer(table[data]))


def find_words(column: pa.Array) -> Words:
    """All words of a text column without nulls."""
    data, offsets = text_buffers(column)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    ends[offsets[1:][offsets[1:] > 0]] |= inside[offsets[1:][offsets[1:] > 0] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    bounds = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(column)), np.diff(bounds))
    return Words(data, offsets, start, end, text, bounds)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span of bytes; equal bytes have equal hashes."""
    places = np.full(len(data) + 1, _FACTOR, np.uint64)
    places[0] = 1
    np.multiply.accumulate(places, out=places)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * places[:-1], out=sums[1:])
    back = np.full(len(data) + 1, _INVERSE, np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last ``size - 1`` words start none."""
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for step in range(size):
        total = total * _FACTOR + hashes[step : step + len(total)]
    return mix(total)


def without_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z as a to z."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def single_spaced(words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All words separated by one space, and where each starts and ends in that."""
    lengths = words.end - words.start
    start = np.zeros(len(lengths), np.int64)
    np.cumsum(lengths[:-1] + 1, out=start[1:])
    end = start + lengths
    joined = np.full(int(end[-1]) if len(end) else 0, 32, np.uint8)
    shift = np.repeat(start - words.start, lengths)
    within = np.arange(len(shift)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(words.start, lengths)
    joined[within + shift] = words.data[within]
    return joined.tobytes(), start, end
