"""Removing strings that an earlier document already has, found by suffix sorting.

Every byte is judged that lies in a string of ``length`` bytes which also starts in a document with a
smaller key.  No task could sort the suffixes of a whole corpus, so equal strings are first brought
together:

* The smallest hash of short runs of bytes inside a string names the group it belongs to.  Equal
  strings have equal smallest hashes, and neighbouring strings mostly share theirs, so a text falls
  into few pieces.
* Groups that only one document has can't repeat.  The others are marked in a bit filter of fixed
  size, which may let some more pass but never misses one.
* Equal pieces are sent once from each batch of documents, with the smallest and the largest key, so a
  passage that many documents share costs no more for each of them.
* Each part of the groups sorts its suffixes in two stages and compares neighbours.  A group whose pieces are all equal
  needs no sorting, as they repeat from end to end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.llm.columns import bound_batches, typed_batch
from caseledger.llm.packing import pack, pack_sorted, summed, unpack, unpack_sorted
from caseledger.llm.suffixes import shares_prefix, sort_suffixes
from caseledger.llm.words import mix, span_keys, text_bytes, text_slices

LENGTH = 50
#: Bytes of the runs whose hashes name groups.
RUN = 16
FILTER_BITS = 28
#: Text bytes that are searched at once, that are gathered before they are sent, and that one part answers for.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
PART_BYTES = 4 << 20
#: No byte of UTF-8 text, so it can't be part of a match.
_BREAK = np.uint8(0xFF)


def _run_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of runs, given as their first and second eight bytes."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + mix(second))


def _pieces(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes and offsets, and the first and last string start and the group of every piece."""
    data, offsets = text_bytes(texts)
    if len(data) < length:
        return data, offsets, *(np.zeros(0, np.int64),) * 2, np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(length + RUN, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    count = len(data)
    low = _run_hashes(eight[:count + length - RUN], eight[8:count + length - RUN + 8])
    span, width = 1, length - RUN + 1
    while span < width:  # smallest hash among ``span`` runs, then among twice as many
        step = min(span, width - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    starts = np.flatnonzero(np.repeat(offsets[1:], np.diff(offsets)) - np.arange(count) >= length)
    if not len(starts):
        return data, offsets, starts, starts, np.zeros(0, np.uint64)
    group = low[starts]
    first = np.concatenate([[True], (group[1:] != group[:-1]) | (starts[1:] != starts[:-1] + 1)])
    places = np.flatnonzero(first)
    # Smallest hashes are small numbers; mixed again, they spread evenly over parts and bits.
    return data, offsets, starts[places], starts[np.append(places[1:], len(starts)) - 1], mix(group[places])


def _batches(docs: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[pa.Array]]]:
    """Texts in slices of a few megabytes with their other columns."""
    for batch in docs:
        for first, end in text_slices(batch.column(0), SLICE_BYTES):
            yield batch.column(0).slice(first, end - first), [column.slice(first, end - first)
                                                              for column in batch.columns[1:]]


def _repeated_groups(docs: DataFrame, length: int, parts_log: int) -> np.ndarray:
    """A bit for every group that more than one document has; groups may share a bit."""
    schema = "part int, groups binary, documents binary"

    def send(groups: np.ndarray) -> Iterator[pa.RecordBatch]:
        groups, documents = summed(groups, np.ones(len(groups), np.int64))
        cuts = np.searchsorted(groups >> np.uint64(63 - parts_log) >> np.uint64(1), np.arange((1 << parts_log) + 1))
        full = np.flatnonzero(np.diff(cuts))
        yield typed_batch(schema, full, [pack_sorted(groups[cuts[part]:cuts[part + 1]]) for part in full],
                          [pack(documents[cuts[part]:cuts[part + 1]]) for part in full])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [np.zeros(0, np.uint64)], 0
        for texts, _ in _batches(batches):
            data, offsets, first, _, group = _pieces(texts, length)
            rows = np.searchsorted(offsets, first, side="right") - 1
            order = np.lexsort((group, rows))
            rows, group = rows[order], group[order]
            new = np.concatenate([[True], (group[1:] != group[:-1]) | (rows[1:] != rows[:-1])])
            found.append(group[new[:len(group)]])
            size += len(data)
            if size >= BATCH_BYTES:
                yield from send(np.concatenate(found))
                found, size = [np.zeros(0, np.uint64)], 0
        yield from send(np.concatenate(found))

    def mark(part: pa.Table) -> pa.Table:
        groups, documents = summed(np.concatenate([unpack_sorted(value.as_py()) for value in part["groups"]]),
                                   np.concatenate([unpack(value.as_py()) for value in part["documents"]]))
        bits = np.zeros(1 << (FILTER_BITS - parts_log), bool)
        bits[(groups[documents > 1] >> np.uint64(64 - FILTER_BITS)).astype(np.int64) & (len(bits) - 1)] = True
        return pa.table({"part": part["part"][:1], "bits": [np.packbits(bits).tobytes()]})

    marked = docs.select("text").mapInArrow(run, schema).groupBy("part").applyInArrow(mark, "part int, bits binary")
    bits = np.zeros((1 << parts_log, 1 << (FILTER_BITS - parts_log - 3)), np.uint8)
    for row in marked.toLocalIterator():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def _send_pieces(docs: DataFrame, repeated, length: int, parts: int) -> DataFrame:
    """Pieces of repeated groups by part, and for each batch (a part below 0) which documents have them where.

    Both kinds number a batch's different pieces alike.  Keys travel as unsigned numbers of the same order.
    """
    schema = "part int, batch bigint, text binary, sizes binary, low binary, high binary, first bigint"

    def send(found: list[tuple], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        start, end, group, key, name, within = (np.concatenate(column) for column in zip(*found))
        if not len(start):
            return
        data, part = np.concatenate(texts), group % np.uint64(parts)
        batch = int(mix(name).sum(dtype=np.uint64).astype(np.int64))  # the same if the task runs again
        content = span_keys(data, start, end)
        order = np.lexsort((key, content, part))
        new = np.flatnonzero(np.concatenate([[True], content[order][1:] != content[order][:-1]]))
        lowest, highest = order[new], order[np.append(new[1:], len(order)) - 1]
        number = np.empty(len(order), np.int64)
        number[order] = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))
        cuts = np.searchsorted(part[lowest], np.arange(parts + 1))
        for own in np.flatnonzero(np.diff(cuts)):
            low, high = lowest[cuts[own]:cuts[own + 1]], highest[cuts[own]:cuts[own + 1]]
            text = zlib.compress(data[_ranges(start[low], end[low] - start[low])].tobytes(), 1)
            yield typed_batch(schema, [own], [batch], [text], [pack(end[low] - start[low])], [pack(key[low])],
                              [pack(key[high])], [cuts[own]])
        yield typed_batch(schema, [-1 - batch % (1 << 30)], [batch], [pack(name)], [pack(within)], [pack(number)],
                          [pack(key)], [0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, kept, size = [], [], 0
        for texts, (keys, names) in _batches(batches):
            data, offsets, first, last, group = _pieces(texts, length)
            bit = (group >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            met = (repeated.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)
            first, last, group = first[met], last[met], group[met]
            rows = np.searchsorted(offsets, first, side="right") - 1
            keys, names = (np.asarray(column).view(np.uint64) for column in (keys, names))
            found.append((first + size, last + length + size, group, keys[rows] ^ np.uint64(1 << 63), names[rows],
                          first - offsets[rows]))
            kept.append(data)
            size += len(data)
            if size >= BATCH_BYTES:
                yield from send(found, kept)
                found, kept, size = [], [], 0
        if found:
            yield from send(found, kept)

    return docs.select("text", "key", "name").mapInArrow(run, schema)


def _ranges(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one after another."""
    return np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _alone(data: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """For each of some different pieces, whether no other is in its group.  Their first strings name the groups."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    low = _run_hashes(eight[start], eight[start + 8])
    for step in range(1, length - RUN + 1):
        np.minimum(low, _run_hashes(eight[start + step], eight[start + step + 8]), out=low)
    _, group, counts = np.unique(low, return_inverse=True, return_counts=True)
    return counts[group] == 1


def _smallest_keys(data: np.ndarray, start: np.ndarray, sizes: np.ndarray, owner: np.ndarray,
                   length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of string starts in different pieces: the piece, first and last start, and the smallest key of all that have it."""
    if not len(start):
        return *(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.full(int((sizes + 1).sum()), _BREAK)  # each piece is followed by a break
    text[_ranges(begins, sizes)] = data[_ranges(start, sizes)]
    of = np.repeat(np.arange(len(start)), sizes + 1)
    whole = np.arange(len(text)) - begins[of] <= sizes[of] - length
    suffixes = sort_suffixes(text, length)
    suffixes = suffixes[whole[suffixes]]
    groups = np.flatnonzero(~shares_prefix(text, suffixes, length))
    least = np.zeros(len(text), np.uint64)
    least[suffixes] = np.repeat(np.minimum.reduceat(owner[of[suffixes]], groups),
                                np.diff(np.append(groups, len(suffixes))))
    places = np.flatnonzero(whole)
    cut = np.concatenate([[True], (of[places][1:] != of[places][:-1]) | (least[places][1:] != least[places][:-1])])
    first = places[cut]
    last = places[np.append(np.flatnonzero(cut)[1:], len(places)) - 1]
    return of[first], first - begins[of[first]], last - begins[of[first]], least[first]


FOUND = "batch bigint, answer boolean, one binary, two binary, three binary, four binary"


def _compare(pieces: pa.Table, length: int) -> pa.Table:
    """For each batch, the ranges of string starts in its pieces that a smaller document than some of its own has.

    A range has the piece's number, first and last start, and the smallest key.  The places of a batch's pieces pass
    through.
    """
    if pieces["part"][0].as_py() < 0:
        columns = [pieces[name] for name in ("text", "sizes", "low", "high")]
        return pa.table([pieces["batch"], pa.array([False] * len(pieces)), *columns],
                        names=[field.split()[0] for field in FOUND.split(", ")])
    columns = {name: pieces[name].to_pylist() for name in pieces.column_names}
    data = np.frombuffer(b"".join(map(zlib.decompress, columns["text"])), np.uint8)
    sizes, low, high = (np.concatenate([unpack(value) for value in columns[name]]) for name in ("sizes", "low", "high"))
    sizes = sizes.astype(np.int64)
    start = np.cumsum(sizes) - sizes
    content = span_keys(data, start, start + sizes)
    order = np.argsort(content)
    new = np.flatnonzero(np.concatenate([[True], content[order][1:] != content[order][:-1]]))
    owner = np.minimum.reduceat(low[order], new)
    kind = np.empty(len(order), np.int64)
    kind[order] = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))
    one = order[new]
    alone = _alone(data, start[one], length)
    several, single = np.flatnonzero(~alone), np.flatnonzero(alone)
    of, first, last, least = _smallest_keys(data, start[one[several]], sizes[one[several]], owner[several], length)
    of, first, last, least = (np.concatenate(column) for column in (
        (several[of], single), (first, np.zeros(len(single), np.int64)), (last, sizes[one[single]] - length),
        (least, owner[single])))
    by_kind = np.argsort(of, kind="stable")
    first, last, least = first[by_kind], last[by_kind], least[by_kind]
    runs = np.searchsorted(of[by_kind], np.arange(len(one) + 1))
    # Every piece takes over the ranges of its kind.
    counts = np.diff(runs)[kind]
    piece, run = np.repeat(np.arange(len(kind)), counts), _ranges(runs[kind], counts)
    later = least[run] < high[piece]
    piece, run = piece[later], run[later]
    lengths = [unpack(value).size for value in columns["sizes"]]
    number = np.arange(len(kind)) + np.repeat(np.array(columns["first"]) - np.cumsum(lengths) + lengths, lengths)
    bounds = np.searchsorted(piece, np.append(0, np.cumsum(lengths)))
    return pa.table({"batch": pa.array(columns["batch"], pa.int64()), "answer": [True] * len(lengths), **{
        name: [pack(values[low:high]) for low, high in zip(bounds[:-1], bounds[1:])]
        for name, values in (("one", number[piece]), ("two", first[run]), ("three", last[run]), ("four", least[run]))}})


def _resolve(found: pa.Table, length: int) -> pa.Table:
    """(name, starts, ends) of what each document of a batch has from smaller documents."""
    answers = found["answer"].to_pylist()

    def joined(column: str, answer: bool) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *[unpack(value.as_py()) for value, kind
                                                         in zip(found[column], answers) if kind == answer]])

    name, within, number, key = (joined(column, False) for column in ("one", "two", "three", "four"))
    answered, begin, end, owner = (joined(column, True) for column in ("one", "two", "three", "four"))
    order = np.argsort(answered, kind="stable")
    low, high = (np.searchsorted(answered[order], number, side=side) for side in ("left", "right"))
    at, run = np.repeat(np.arange(len(number)), high - low), order[_ranges(low, high - low)]
    later = owner[run] < key[at]
    at, run = at[later], run[later]
    names, row = np.unique(name[at], return_inverse=True)
    # Ranges of all documents on one line, far apart, so that touching ones join by a running maximum.
    far = np.int64(1 << 40)
    start = (within[at] + begin[run]).astype(np.int64) + row * far
    end = (within[at] + end[run]).astype(np.int64) + length + row * far
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate(end[order]) if len(order) else end
    new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]])[:len(start)])
    starts, ends = start[new], reach[np.append(new[1:], len(start)) - 1] if len(new) else reach
    offsets = pa.array(np.searchsorted(starts // far, np.arange(len(names) + 1)), pa.int32())
    return pa.table({"name": names.view(np.int64), "starts": pa.ListArray.from_arrays(offsets, starts % far),
                     "ends": pa.ListArray.from_arrays(offsets, ends % far)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The other columns of each row, its numbers of bytes, removed bytes and spans, and the kept bytes."""
    for batch in batches:
        for texts, (starts, ends, *others) in _batches([batch]):
            data, offsets = text_bytes(texts)
            removed, spans, kept = [], [], []
            for row, (begins, stops) in enumerate(zip(starts.to_pylist(), ends.to_pylist())):
                text, at, left = data[offsets[row]:offsets[row + 1]].tobytes(), 0, []
                for begin, stop in zip(begins or (), stops or ()):
                    left.append(text[at:begin])
                    at = stop
                kept.append(b"".join([*left, text[at:]]))
                removed.append(len(text) - len(kept[-1]))
                spans.append(len(begins or ()))
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())],
                names=[*batch.schema.names[3:], "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept) for every row of ``docs``: its text without repeated strings.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a smaller ``key``, a
    whole number; strings are judged on the input, and matches never cross documents.  ``kept`` holds the bytes left,
    which may begin or end within a character.  Rows of equal keys remove nothing from each other.  A null key is
    neither smaller nor larger, so the row keeps all.  Null and empty texts have no bytes.  An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    docs = bound_batches(docs).select(F.col(text).alias("text"), F.col(key).cast("long").alias("key"),
                                      F.xxhash64(key, text).alias("name"))
    known = docs.where("key IS NOT NULL AND text IS NOT NULL")
    total = known.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first().n
    parts_log = min(max(int(total) // (4 * PART_BYTES), 1).bit_length() - 1, FILTER_BITS - 8)
    repeated = spark.sparkContext.broadcast(_repeated_groups(known, length, parts_log))
    spans = (_send_pieces(known, repeated, length, int(total) // PART_BYTES + 1)
             .groupBy("part").applyInArrow(lambda pieces: _compare(pieces, length), FOUND)
             .groupBy("batch").applyInArrow(lambda found: _resolve(found, length),
                                            "name bigint, starts array<bigint>, ends array<bigint>")
             .dropDuplicates(["name"]).select(F.col("name").alias("_name"), "starts", "ends"))
    return (docs.join(spans, F.col("name") == F.col("_name"), "left").select("text", "starts", "ends", "key")
            .mapInArrow(_cut, "key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
            .withColumnRenamed("key", key))
