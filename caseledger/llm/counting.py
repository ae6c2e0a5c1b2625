"""Counts of hashed keys that no task could hold together, kept as packed parts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.llm.columns import fetch_numbers, least_of, typed_batch
from caseledger.llm.packing import pack, pack_sorted, summed, unpack, unpack_sorted
from caseledger.llm.words import mix

COUNTED = "part int, keys binary, n binary"
FILTER_BYTES = 1 << 25
#: Bytes of a filter that are sent to Spark's driver as one value, which it copies several times.
SENT_BYTES = 1 << 20


def by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each part, which keys belong to it, in their order."""
    part = (mix(keys) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return ((number, order[cuts[number]:cuts[number + 1]]) for number in range(parts)
            if cuts[number] < cuts[number + 1])


def count_keys(found: list[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """The different keys of ``found`` with their counts, packed by part."""
    keys = np.concatenate([np.zeros(0, np.uint64), *found])
    keys, n = summed(keys, np.ones(len(keys), np.int64))
    rows = [(part, pack_sorted(keys[at]), pack(n[at])) for part, at in by_part(keys, parts)]
    if rows:
        yield typed_batch(COUNTED, *zip(*rows))


def add_counts(part: pa.Table) -> pa.Table:
    """One row for a part: its keys that were counted twice or more over all rows."""
    keys, n = summed(np.concatenate([unpack_sorted(value.as_py()) for value in part["keys"]]),
                     np.concatenate([unpack(value.as_py()) for value in part["n"]]))
    return pa.Table.from_batches([typed_batch(COUNTED, [part["part"][0].as_py()], [pack_sorted(keys[n > 1])],
                                              [pack(n[n > 1])])])


def _least_count(counted: DataFrame, most: int) -> float:
    """The least count, to a quarter octave, that at most ``most`` keys of packed parts reach."""
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in batch.column(0).to_pylist():
                step, times = np.unique((np.log2(unpack(n)) * 4).astype(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([step, times], names=["step", "times"])

    octaves = (counted.select("n").mapInArrow(steps, "step bigint, times bigint").groupBy("step")
               .agg(F.sum("times").alias("times")))
    return least_of(*fetch_numbers(octaves), most)


def most_frequent(counted: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent keys of packed parts (keys, n), at most ``most``, in ascending order, and their counts."""
    least = _least_count(counted, most)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n = unpack(n).astype(np.int64)
                yield pa.RecordBatch.from_arrays([unpack_sorted(keys)[n >= least].view(np.int64), n[n >= least]],
                                                 names=["key", "n"])

    top, n = fetch_numbers(counted.select("keys", "n").mapInArrow(choose, "key bigint, n bigint"))
    order = np.argsort(top)
    return top[order].view(np.uint64), n[order]


class KeyFilter(NamedTuple):
    """A set of keys as bits, of a fixed size whatever the corpus.

    No key of it is ever missed.  Other keys may seem to be in it: the more, the more keys it has.
    """

    bits: np.ndarray

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is in the set."""
        part, place = _filter_places(keys, len(self.bits))
        return (self.bits[part, place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)


def _filter_places(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    width = np.uint64((FILTER_BYTES // parts + 1) * 8)
    return (mix(keys) % np.uint64(parts)).astype(np.int64), (mix(~keys) % width).astype(np.int64)


def filter_bits(counted: DataFrame, parts: int) -> DataFrame:
    """(part, start, bits): the bits of a filter with all keys of packed parts, in short stretches."""
    schema = "part int, start int, bits binary"

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, keys in zip(*[column.to_pylist() for column in batch.columns]):
                bits = np.zeros(FILTER_BYTES // parts + 1, np.uint8)
                place = _filter_places(unpack_sorted(keys), parts)[1]
                np.bitwise_or.at(bits, place >> 3, (128 >> (place & 7)).astype(np.uint8))
                for start in range(0, len(bits), SENT_BYTES):
                    yield typed_batch(schema, [part], [start], [bits[start:start + SENT_BYTES].tobytes()])

    return counted.select("part", "keys").mapInArrow(mark, schema)


def repeated_keys(counted: DataFrame, parts: int) -> KeyFilter:
    """All keys of packed parts."""
    bits = np.zeros((parts, FILTER_BYTES // parts + 1), np.uint8)
    for row in filter_bits(counted, parts).collect():
        bits[row.part, row.start:row.start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return KeyFilter(bits)
