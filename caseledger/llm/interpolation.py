"""Scoring texts by deleted interpolation of word, word-pair and uniform estimates.

The estimates are maximum-likelihood counts of the training documents.  How much each one weighs
depends on how often the preceding word was seen; the weights are learned by expectation
maximisation on training documents that are held out of the counts, and the final score uses the
counts of all training documents.

Word and pair counts grow with the corpus, so no task holds them all.  The most frequent ones, up to
a fixed number, are known to every task, which covers most of the running text.  Counts of other words
are joined to the texts that have them, and other pairs meet their counts in packed parts of bounded
size.  A score doesn't depend on which counts are known to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.llm.columns import add_text_columns, bound_batches, fetch_numbers, least_count, typed_batch
from caseledger.llm.counting import by_part, most_frequent
from caseledger.llm.packing import look_up, pack, pack_sorted, summed, unpack, unpack_sorted
from caseledger.llm.words import mix, split_words, text_bytes, text_slices
from caseledger.session import run_folder

#: Bounds on what every task holds of the word and pair counts, about 50 MB together.
MOST_WORDS = (1 << 20) - 2
MOST_PAIRS = 1 << 20
#: Running words whose pairs are counted in one part, and gathered before they are sent.
PART_WORDS = 1 << 20
ROUNDS = 30

#: The end of a text, which is a token and also what comes before its first word.
END = np.uint64(0)
#: Keys of pairs with a word that isn't frequent are hashes and start here; others state the places of both words.
_HASHED = np.uint64(1 << 62)
_PLACE_BITS = np.uint64(20)
_STEPS_PER_OCTAVE = 4
_COUNTS = "array<struct<word:bigint,n:bigint,partial:bigint>>"


class Words(NamedTuple):
    """The end and frequent words in ascending order, with their training tokens and those of them not held out."""

    keys: np.ndarray
    counts: np.ndarray
    partial: np.ndarray


class Tokens(NamedTuple):
    """Tokens of some texts: row, key, place among the frequent words (else -1), and counts as in ``Words``."""

    row: np.ndarray
    key: np.ndarray
    place: np.ndarray
    n: np.ndarray
    partial: np.ndarray


class Pairs(NamedTuple):
    """Keys of pairs, how often each occurs, and the counts of both words for those keys that are hashes."""

    keys: np.ndarray
    n: np.ndarray
    partial: np.ndarray
    before: np.ndarray
    after: np.ndarray


class Model(NamedTuple):
    """What scoring needs beside the counts of rare words and pairs; ``kinds`` counts all words and an unseen one."""

    words: Words
    total: int
    kinds: int
    weights: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every token, each row's words and then its end."""
    words = split_words(*text_bytes(texts))
    lengths = np.bincount(words.row, minlength=len(texts)) + 1
    keys = np.full(len(words.key) + len(texts), END, np.uint64)
    rows = np.repeat(np.arange(len(texts)), lengths)
    inner = np.ones(len(keys), bool)
    inner[np.cumsum(lengths) - 1] = False
    keys[inner] = np.maximum(words.key, np.uint64(1))
    return rows, keys


def _counted_tokens(texts: pa.Array, rare: pa.ListArray, words: Words) -> Tokens:
    """The tokens with their counts, from the frequent words and from the ``rare`` ones that came with the texts."""
    rows, keys = _tokens(texts)
    places, known = look_up(keys, words.keys)
    n, partial = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    n[known], partial[known] = words.counts[places[known]], words.partial[places[known]]
    own, *counts = map(np.asarray, rare.flatten().flatten())
    if len(own):
        order = np.argsort(own.view(np.uint64))
        at, found = look_up(keys, own.view(np.uint64)[order])
        n[found], partial[found] = (part[order[at[found]]] for part in counts)
    return Tokens(rows, keys, np.where(known, places, -1), n, partial)


def _pair_keys(tokens: Tokens) -> np.ndarray:
    """The key of each token with the one before it.

    Every text closes with an end, so what comes before the first word of the next one is right, too.
    """
    before = np.roll(tokens.place, 1)
    keys = (before.astype(np.uint64) << _PLACE_BITS) | tokens.place.astype(np.uint64)
    rare = np.flatnonzero((before < 0) | (tokens.place < 0))
    keys[rare] = mix(mix(tokens.key[rare - 1] + np.uint64(1)) + tokens.key[rare]) >> np.uint64(2) | _HASHED
    return keys


def _word_counts(keys: np.ndarray, counts: np.ndarray, before: np.ndarray, after: np.ndarray) -> list[np.ndarray]:
    """Counts of the first and of the second words of pairs: as given for hashed keys, else by place."""
    hashed = keys >= _HASHED
    near, found = keys[~hashed], []
    for places, given in ((near >> _PLACE_BITS, before), (near & np.uint64((1 << 20) - 1), after)):
        part = np.zeros(len(keys), np.int64)
        part[~hashed], part[hashed] = counts[places.astype(np.int64)], given
        found.append(part)
    return found


def merged(column: Callable[[str], list[np.ndarray]]) -> Iterator[np.ndarray]:
    """The columns of ``Pairs`` in turn: the different pairs in ascending order, with their counts added up.

    ``column`` gives the arrays of a column by its name.  Only one column is held at a time, beside the order of the keys.
    """
    keys = np.concatenate(column("keys"))
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    ordered = ordered[first]
    given = np.cumsum(keys >= _HASHED)[order[first[ordered >= _HASHED]]] - 1
    del keys
    yield ordered
    del ordered
    for name in ("n", "partial"):
        yield np.add.reduceat(np.concatenate(column(name), dtype=np.int64, casting="unsafe")[order], first)
    del order, first
    for name in ("before", "after"):
        yield np.concatenate(column(name))[given]


def _count_words(docs: DataFrame) -> DataFrame:
    """(word, n, partial): training tokens of every word, and how many of them aren't held out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.asarray(batch.column(1)).astype(np.int64)
            for first, end in text_slices(batch.column(0)):
                rows, keys = _tokens(batch.column(0).slice(first, end - first))
                keys, n, partial = summed(keys, np.ones(len(keys), np.int64), kept[first:end][rows])
                yield pa.RecordBatch.from_arrays([keys.view(np.int64), n, partial], names=["word", "n", "partial"])

    return (docs.select("text", F.col("counted").cast("int")).mapInArrow(run, "word bigint, n bigint, partial bigint")
            .groupBy("word").agg(F.sum("n").alias("n"), F.sum("partial").alias("partial")))


def _with_rare_counts(docs: DataFrame, counts: DataFrame, words) -> DataFrame:
    """``docs`` with ``rare``: the counts of those of its words that aren't frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in text_slices(batch.column(0)):
                rows, keys = _tokens(batch.column(0).slice(first, end - first))
                rare = ~look_up(keys, words.value.keys)[1]
                names = np.asarray(batch.column(1))[first:end][rows[rare]]
                yield pa.RecordBatch.from_arrays([names, keys[rare].view(np.int64)], names=["_of", "word"])

    listed = (docs.select("text", "name").mapInArrow(run, "_of bigint, word bigint").distinct().join(counts, "word")
              .groupBy("_of").agg(F.collect_list(F.struct("word", "n", "partial")).alias("_rare")))
    return (docs.join(listed, F.col("name") == F.col("_of"), "left")
            .withColumn("rare", F.coalesce("_rare", F.array().cast(_COUNTS))).drop("_of", "_rare"))


def _count_pairs(docs: DataFrame, words, parts: int) -> DataFrame:
    """(part, keys, n, partial, before, after): packed ``Pairs`` of the training documents.

    Counts of words are those of tokens that aren't held out.
    """
    schema = "part int, keys binary, n binary, partial binary, before binary, after binary"

    def packed(part: int, columns: Iterable[np.ndarray]) -> tuple:
        columns = iter(columns)
        return part, pack_sorted(next(columns)), *map(pack, columns)

    def flush(found: list[Pairs]) -> Iterator[pa.RecordBatch]:
        pairs = Pairs(*merged(lambda name: [getattr(part, name) for part in found]))
        near = len(pairs.keys) - len(pairs.before)
        rows = []
        for number, at in by_part(pairs.keys, parts):
            hashed = at[at >= near] - near
            rows.append(packed(number, Pairs(*[part[at] for part in pairs[:3]], *[part[hashed] for part in pairs[3:]])))
        yield typed_batch(schema, *zip(*rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            kept = np.asarray(batch.column(1)).astype(np.int8)
            for first, end in text_slices(batch.column(0)):
                tokens = _counted_tokens(*[batch.column(at).slice(first, end - first) for at in (0, 2)], words.value)
                keys = _pair_keys(tokens)
                hashed = keys >= _HASHED
                found.append(Pairs(keys, np.ones(len(keys), np.int8), kept[first:end][tokens.row],
                                   np.roll(tokens.partial, 1)[hashed], tokens.partial[hashed]))
                size += len(keys)
                if size >= PART_WORDS:
                    yield from flush(found)
                    found, size = [], 0
        if found:
            yield from flush(found)

    def add(group: pa.Table) -> pa.Table:
        def column(name: str) -> list[np.ndarray]:
            return [(unpack_sorted if name == "keys" else unpack)(value.as_py()) for value in group[name]]

        return pa.Table.from_batches([typed_batch(schema, *zip(packed(group["part"][0].as_py(), merged(column))))])

    return (docs.select("text", F.col("counted").cast("int"), "rare").mapInArrow(run, schema)
            .groupBy("part").applyInArrow(add, schema))


def _estimates(before: np.ndarray, after: np.ndarray, pairs: np.ndarray, total: int,
               kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each pair's first word, and the pair, word and uniform estimates of its second."""
    estimates = np.stack([pairs / np.maximum(before, 1), after / max(total, 1), np.full(len(pairs), 1 / kinds)])
    return np.log2(before + 1).astype(np.int64), estimates


def _learn_weights(pairs: DataFrame, words, total: int, kinds: int) -> np.ndarray:
    """Mixture weights by bucket, from the held-out pairs.

    Pairs count by bucket and by the ratios of their estimates in steps of a quarter octave, so the table that the
    rounds of expectation maximisation run over has a bounded size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                partial = unpack(row["partial"])
                held_out = unpack(row["n"]) - partial
                ends = _word_counts(unpack_sorted(row["keys"]), words.value.partial, unpack(row["before"]),
                                    unpack(row["after"]))
                before, after, partial, held_out = (part[held_out > 0] for part in (*ends, partial, held_out))
                bucket, estimates = _estimates(before, after, partial, total, kinds)
                ratios = np.log2(np.maximum(estimates[:2] / estimates[2], 2.0 ** -30)) * _STEPS_PER_OCTAVE
                steps = np.round(ratios).astype(np.int64) + 1024
                cells, times = summed((bucket.astype(np.uint64) << np.uint64(24))
                                      | (steps[0].astype(np.uint64) << np.uint64(12)) | steps[1].astype(np.uint64),
                                      held_out.astype(np.int64))
                yield pa.RecordBatch.from_arrays([cells.view(np.int64), times], names=["cell", "times"])

    cells = (pairs.select(*Pairs._fields).mapInArrow(run, "cell bigint, times bigint")
             .groupBy("cell").agg(F.sum("times").alias("times")))
    cell, times = fetch_numbers(cells)
    bucket, steps = cell >> 24, np.stack([(cell >> 12) & 4095, cell & 4095]) - 1024
    ratios = np.concatenate([np.where(steps > -30 * _STEPS_PER_OCTAVE, 2.0 ** (steps / _STEPS_PER_OCTAVE), 0),
                             np.ones((1, len(cell)))])
    weights = np.full((64, 3), 1 / 3)
    for _ in range(ROUNDS):
        shares = weights[bucket].T * ratios
        shares *= times / shares.sum(axis=0)
        # One token a bucket is split evenly before counting, so no weight is ever 0.
        weights = np.stack([np.bincount(bucket, share, 64) for share in shares], axis=1) + 1 / 3
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def _log_odds(before: np.ndarray, after: np.ndarray, pairs: np.ndarray, model: Model) -> np.ndarray:
    """The log10 probability of each pair's second word after its first, from the counts of both and of the pair."""
    bucket, estimates = _estimates(before, after, pairs, model.total, model.kinds)
    return np.log10((model.weights[bucket].T * estimates).sum(axis=0))


def _score(docs: DataFrame, pairs: DataFrame, model, parts: int) -> DataFrame:
    """(name, score) for every document name; rows of the same name add up."""
    schema = ("part int, batch bigint, names binary, lengths binary, keys binary, before binary, after binary, "
              "done binary")
    answer = "batch bigint, names binary, scores binary"

    def begin(texts: pa.Array, rare: pa.Array) -> tuple[np.ndarray, ...]:
        """Scores of the pairs whose counts are known here; numbers, keys and word counts of the others."""
        tokens = _counted_tokens(texts, rare, model.value.words)
        keys, before = _pair_keys(tokens), np.roll(tokens.n, 1)
        places, known = look_up(keys, model.value.pairs)
        seen = np.zeros(len(keys), np.int64)
        seen[known] = model.value.pair_counts[places[known]]
        known |= (before == 0) | (tokens.n == 0)  # a pair with an unseen word is unseen
        done = np.bincount(tokens.row[known], _log_odds(before[known], tokens.n[known], seen[known], model.value),
                           len(texts))
        hashed = ~known & (keys >= _HASHED)
        return (done, np.bincount(tokens.row[~known], minlength=len(texts)), keys[~known], before[hashed],
                tokens.n[hashed])

    def flush(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        names, done, lengths, keys, before, after = (np.concatenate(part) for part in zip(*found))
        batch = int(names[:1].view(np.int64)[0])  # the same if the task runs again
        yield typed_batch(schema, [batch % parts], [batch], [pack(names)], *[[b""]] * 4, [done.tobytes()])
        rows, hashed = np.repeat(np.arange(len(names)), lengths), keys >= _HASHED
        place = np.cumsum(hashed) - 1
        sent = []
        for number, at in by_part(keys, parts):
            own, lengths = np.unique(rows[at], return_counts=True)
            given = place[at[hashed[at]]]
            sent.append((number, batch, *map(pack, (names[own], lengths, keys[at], before[given], after[given])), b""))
        if sent:
            yield typed_batch(schema, *zip(*sent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            names = np.asarray(batch.column(1)).view(np.uint64)
            for first, end in text_slices(batch.column(0)):
                found.append((names[first:end], *begin(*[batch.column(at).slice(first, end - first) for at in (0, 2)])))
                size += end - first + len(found[-1][3])
                if size >= PART_WORDS:
                    yield from flush(found)
                    found, size = [], 0
        if found:
            yield from flush(found)

    def answer_part(asked: pa.Table, counted: pa.Table) -> pa.Table:
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        for keys, n in zip(counted["keys"], counted["n"]):
            known, counts = unpack_sorted(keys.as_py()), unpack(n.as_py())
        rows = []
        for row in asked.to_pylist():
            scores = np.frombuffer(row["done"], np.float64)
            if row["keys"]:
                keys, lengths, before, after = (unpack(row[name]) for name in ("keys", "lengths", "before", "after"))
                places, found = look_up(keys, known)
                seen = np.zeros(len(keys), np.int64)
                seen[found] = counts[places[found]]
                odds = _log_odds(*_word_counts(keys, model.value.words.counts, before, after), seen, model.value)
                scores = np.add.reduceat(odds, np.cumsum(lengths.astype(np.int64)) - lengths.astype(np.int64))
            rows.append((row["batch"], row["names"], scores.tobytes()))
        return pa.Table.from_batches([typed_batch(answer, *(zip(*rows) if rows else [[]] * 3))])

    def add(group: pa.Table) -> pa.Table:
        names = np.concatenate([unpack(value.as_py()) for value in group["names"]])
        scores = np.concatenate([np.frombuffer(value.as_py(), np.float64) for value in group["scores"]])
        names, scores = summed(names, scores)
        return pa.table({"name": names.view(np.int64), "score": scores})

    asked = docs.select("text", "name", "rare").mapInArrow(run, schema)
    return (asked.groupBy("part").cogroup(pairs.groupBy("part")).applyInArrow(answer_part, answer)
            .groupBy("batch").applyInArrow(add, "name bigint, score double")
            .groupBy("name").agg(F.sum("score").alias("score")))


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, training, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Tokens are the words of a text, A-Z taken as a-z, and its end; a null or empty text has only its end.  ``training``
    marks the rows to learn from; null counts as true.  ``base_score`` sums the log10 estimates of single tokens, each
    count raised by a half; ``score`` is the model's log10 probability of the text.  Repeated rows agree.  Without
    training rows all counts are 0.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "scores")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # One in eight training texts is held out while the weights are learned.
    docs = bound_batches(docs).select(
        F.col(text).alias("text"), F.col(key).alias("key"), F.xxhash64(key, text).alias("name"),
        F.coalesce(training, F.lit(True)).alias("learn"), (F.xxhash64(text) % 8 != 0).alias("counted"))
    learned = docs.where("learn")
    counts = written(_count_words(learned), "words")
    total, partial, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("partial"), F.lit(0)),
                                       F.count("*")).first()
    frequent = fetch_numbers(counts.where((F.col("n") >= least_count(counts, MOST_WORDS)) | (F.col("word") == 0)))
    order = np.argsort(frequent[0].view(np.uint64))
    words = Words(frequent[0].view(np.uint64)[order], frequent[1][order], frequent[2][order])
    shared_words = spark.sparkContext.broadcast(words)
    if kinds > len(words.keys):
        docs = written(_with_rare_counts(docs, counts, shared_words), "texts")
    else:
        docs = docs.withColumn("rare", F.array().cast(_COUNTS))
    parts = int(total) // PART_WORDS + 1
    pairs = written(_count_pairs(docs.where("learn"), shared_words, parts), "pairs")
    weights = _learn_weights(pairs, shared_words, partial, kinds + 1)
    model = spark.sparkContext.broadcast(Model(words, total, kinds + 1, weights, *most_frequent(pairs, MOST_PAIRS)))
    scores = _score(docs, pairs, model, parts)

    def describe(texts: pa.Array, rare: pa.Array) -> dict:
        tokens = _counted_tokens(texts, rare, shared_words.value)
        return {"n_tokens": np.bincount(tokens.row, minlength=len(texts)),
                "n_known": np.bincount(tokens.row[tokens.n > 0], minlength=len(texts)),
                "logs": np.bincount(tokens.row, np.log10(tokens.n + 0.5), len(texts))}

    rows = written(add_text_columns(docs.select("text", "key", "learn", "name", "rare"), "text", describe,
                                    "n_tokens bigint, n_known bigint, logs double", keep_text=False, beside=("rare",))
                   .drop("rare"), "rows")
    # Rows that agree in key and text share a name, so what was added up by name is dealt among them.
    shared = (rows.groupBy(F.col("name").alias("_name")).agg(F.count("*").alias("copies"))
              .join(scores, F.col("_name") == F.col("name")).drop("name"))
    all_tokens = float(np.log10(total + 0.5 * (kinds + 1)))
    return (rows.join(shared, F.col("name") == F.col("_name"))
            .select(F.col("key").alias(key), F.col("learn").alias("training"), "n_tokens", "n_known",
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("logs") - F.col("n_tokens") * all_tokens).alias("base_score"),
                    (F.col("score") / F.col("copies")).alias("score")))
