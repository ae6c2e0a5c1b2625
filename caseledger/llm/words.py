"""Vectorised splitting and hashing of text columns inside Arrow tasks.

A text column arrives as one byte buffer with row offsets.  Words are runs of word bytes that
never cross a row, found and hashed for the whole buffer at once, so no Python loop runs per
word.  Hashes have 64 bits: equal words always agree, different words practically never do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes of words split at white space, and of words made of letters and digits only.  Every byte
#: of a character beyond ASCII counts as a word byte in both.
SPACED = ~_SPACE
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x80:] = True

_STEP = np.uint64(0x9E3779B97F4A7C13)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _LETTERS.copy()
_FOLDED[0x41:0x5B] = _LETTERS[0x61:0x7B]  # A-Z hash as a-z
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of a text slice: row, first byte, end byte (exclusive) and hash of each, in order."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any bits of them can serve as a bucket or an order."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer text is a range of its own."""
    offsets = text_bytes(texts)[1]
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end
        first = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the row offsets into them; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the hash step and of its inverse."""
    if len(_powers["up"]) < count:
        for name, step in (("up", _STEP), ("down", _STEP_INVERSE)):
            steps = np.full(max(count, SLICE_BYTES), step, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:count], _powers["down"][:count]


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """Hashes of the byte ranges [start, end); with ``fold``, A-Z hash as a-z."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _LETTERS)[data] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every run of marked bytes; a run never crosses a row."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def rows_of(start: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The row that each byte position lies in."""
    return np.searchsorted(offsets, start, side="right") - 1


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED, fold: bool = True) -> Words:
    """All words of the rows; with ``fold``, A-Z count as a-z in their hashes."""
    start, end = runs(word_bytes[data], offsets)
    return Words(rows_of(start, offsets), start, end, span_keys(data, start, end, fold))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def within_rows(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Keys that agree only where both the row and the key agree."""
    return mix(keys + (rows.astype(np.uint64) + np.uint64(1)) * _STEP)


def row_sums(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of marked bytes of each row."""
    sums = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def shingles(words: Words, rows: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``length`` words; a row with fewer words, but some, has them as one run."""
    counts = np.bincount(words.row, minlength=rows)
    firsts = np.cumsum(counts) - counts
    total = len(words.key)
    grams = np.zeros(total, np.uint64)
    for ahead, step in enumerate(powers(length)[0]):
        left = total - ahead
        if left > 0:
            grams[:left] += words.key[ahead:] * step
    within = np.arange(total) - firsts[words.row]
    whole = within + length <= counts[words.row]
    short = np.flatnonzero((counts > 0) & (counts < length))
    for row in short:
        keys = words.key[firsts[row]:firsts[row] + counts[row]]
        grams[firsts[row]] = (keys * powers(length)[0][:len(keys)]).sum(dtype=np.uint64) + np.uint64(len(keys))
        whole[firsts[row]] = True
    return words.row[whole], mix(grams[whole])
