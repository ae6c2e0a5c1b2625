"""Number arrays as compact bytes, so that shuffles carry a few bytes for each number."""

from __future__ import annotations

import numpy as np


def pack(values: np.ndarray) -> bytes:
    """Unsigned numbers, grouped by byte place; places that are zero everywhere are left out."""
    values = values.astype(np.uint64, copy=False)
    width = (int(values.max()).bit_length() + 7) // 8 if len(values) else 0
    places = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + len(values).to_bytes(8, "little") + places.T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    width, count = packed[0], int.from_bytes(packed[1:9], "little")
    values = np.zeros((count, 8), np.uint8)
    values[:, :width] = np.frombuffer(packed, np.uint8, offset=9).reshape(width, count).T
    return values.reshape(-1).view(np.uint64)


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned numbers, as the first and the steps between them."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed), dtype=np.uint64)


def summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different keys in ascending order, and for each the sum of every array of counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *[np.add.reduceat(part[order], first) if len(first) else part[:0] for part in counts]


def look_up(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key its place among the ascending ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    places = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return places, known[places] == keys
