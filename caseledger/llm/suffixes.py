"""Suffix sorting in two stages, for finding long strings that a text holds more than once."""

from __future__ import annotations

import numpy as np


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as numbers that compare like the bytes; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text), ">u8", padded, strides=(1,))


def _sort_directly(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """``positions`` by the ``depth`` bytes from each on; only ties are looked at further."""
    words = _eight_bytes(text)
    positions = positions[np.argsort(words[positions].astype(np.uint64))]
    first = words[positions].astype(np.uint64)
    group = np.cumsum(np.concatenate([[False], first[1:] != first[:-1]])).astype(np.uint64)
    for done in range(8, depth, 4):
        tied = np.zeros(len(positions), bool)
        tied[1:] = group[1:] == group[:-1]
        tied[:-1] |= tied[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            break
        ahead = np.minimum(positions[places] + done, len(text) - 1)
        keys = (group[places] << np.uint64(32)) | (words[ahead].astype(np.uint64) >> np.uint64(32))
        order = np.argsort(keys)
        positions[places] = positions[places[order]]
        keys = keys[order]
        # Groups keep their places in the array, so their numbers only need to differ and to rise.
        new = np.zeros(len(positions), bool)
        new[places[1:]] = keys[1:] != keys[:-1]
        starts = np.zeros(len(positions), bool)
        starts[1:] = group[1:] != group[:-1]
        group = np.cumsum(starts | new).astype(np.uint64)
    return positions


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``text``, by the ``depth`` bytes from each on.

    Only suffixes smaller than their successor are sorted directly.  Every other suffix is larger than the one that
    follows it, so its place is induced: buckets of equal first bytes are scanned upwards, and each entry puts the
    suffix before it next in that suffix's bucket.
    """
    size = len(text)
    if not size:
        return np.zeros(0, np.int32)
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = np.zeros(size, bool)
    ends = np.append(change, size - 1)
    up = np.append(text[change + 1] > text[change], False)
    rises[:] = np.repeat(up, np.diff(ends, prepend=-1))
    direct = np.flatnonzero(rises).astype(np.int32)
    direct = _sort_directly(text, direct, depth)
    cuts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([size - 1], np.int32))
    result = []
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int32)
        bucket = []
        while len(wave):
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[text[wave] == byte]
        bucket.append(direct[cuts[byte]:cuts[byte + 1]])
        whole = np.concatenate(bucket)
        result.append(whole)
        induced[byte] = []
        before = whole[whole > 0] - 1
        before = before[text[before] > byte]
        bytes_before = text[before]
        order = np.argsort(bytes_before, kind="stable")
        bounds = np.searchsorted(bytes_before[order], np.arange(257))
        for higher in np.flatnonzero(np.diff(bounds)):
            induced[higher].append(before[order[bounds[higher]:bounds[higher + 1]]])
    return np.concatenate(result)


def shares_prefix(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """For each sorted suffix, whether its common prefix with the one before it has ``depth`` bytes."""
    words = _eight_bytes(text)
    same = np.zeros(len(suffixes), bool)
    places = np.arange(1, len(suffixes))
    for done in [*range(0, depth - 7, 8), depth - 8]:
        one, two = suffixes[places - 1] + done, suffixes[places] + done
        inside = np.maximum(one, two) < len(text)
        places = places[inside][words[one[inside]] == words[two[inside]]]
    same[places] = True
    return same
