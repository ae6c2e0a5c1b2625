"""Ranked search: the documents whose words fit each item best, found by branch and bound in trees of documents.

Only the words of the items matter.  Each document becomes a list of those that it has, the most frequent first, and a
task puts its documents' lists into a tree in which equal beginnings share a path.  Every subtree knows how often each
word occurs in one of its documents at most, and how short they are at least.  That bounds the score of all of them, so
a search goes down the best branch first and leaves out those that can't reach the best documents found so far.

Items are a given set of queries.  They are dealt into blocks of bounded size, and each block is searched in one pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from heapq import nsmallest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from caseledger.llm.columns import bound_batches, fetch_numbers
from caseledger.llm.packing import look_up, pack, summed, unpack
from caseledger.llm.words import ALPHANUMERIC, split_words, text_bytes, text_slices
from caseledger.session import run_folder

BEST = 10
#: Text bytes of the items that are searched together.
BLOCK_BYTES = 1 << 18
#: Documents of one tree, and of one leaf at the end of a path.
TREE_DOCUMENTS = 1 << 14
LEAF_DOCUMENTS = 64


class Items(NamedTuple):
    """Queries as word numbers: the words of each, and how often it has them."""

    words: list[np.ndarray]
    repeats: list[np.ndarray]


class Weights(NamedTuple):
    """What the scores need to know of all documents."""

    documents: int
    total_words: int
    place: np.ndarray  # of each word, the most frequent first
    weight: np.ndarray  # of each word, by place


def _word_keys(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of texts: their first row, the number of words of each row, and the row and hash of every word."""
    for first, end in text_slices(texts):
        words = split_words(*text_bytes(texts.slice(first, end - first)), ALPHANUMERIC)
        yield first, np.bincount(words.row, minlength=end - first), words.row, words.key


def _read_items(texts: pa.Array) -> tuple[np.ndarray, Items]:
    """The different words of all items in ascending order, and each item's words as places among them."""
    found = [keys[np.searchsorted(rows, row):np.searchsorted(rows, row, side="right")]
             for _, counts, rows, keys in _word_keys(texts) for row in range(len(counts))]
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    parts = [np.unique(np.searchsorted(known, keys), return_counts=True) for keys in found]
    return known, Items([words for words, _ in parts], [repeats for _, repeats in parts])


def _document_vectors(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """(key, n, words, times): each document's number of words, and how often it has which of the ``known`` ones."""
    context = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, totals, rows, keys in _word_keys(batch.column(1)):
                place, there = look_up(keys, context.value)
                width = np.uint64(len(context.value) + 1)
                pair, times = summed(rows[there].astype(np.uint64) * width + place[there].astype(np.uint64),
                                     np.ones(there.sum(), np.int64))
                cuts = np.searchsorted(pair, np.arange(len(totals) + 1).astype(np.uint64) * width)
                spans = list(zip(cuts[:-1], cuts[1:]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(totals)), pa.array(totals),
                     pa.array([pack(pair[one:two] % width) for one, two in spans], pa.binary()),
                     pa.array([pack(times[one:two]) for one, two in spans], pa.binary())],
                    names=["key", "n", "words", "times"])

    schema = StructType([docs.schema["key"], *StructType.fromDDL("n bigint, words binary, times binary")])
    return docs.select("key", "text").mapInArrow(count, schema)


def _weigh(vectors: DataFrame, words: int) -> Weights:
    """Counts over all documents: how many there are, their words, and how many have each word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(words, np.int64)
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                having[unpack(packed).astype(np.int64)] += 1
        yield pa.RecordBatch.from_arrays([np.flatnonzero(having), having[having > 0]], names=["word", "having"])

    documents, total = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    counted = vectors.select("words").mapInArrow(count, "word bigint, having bigint").groupBy("word").agg(F.sum("having"))
    found, times = fetch_numbers(counted)
    having = np.zeros(words, np.int64)
    having[found] = times
    order = np.argsort(-having, kind="stable")
    place = np.empty(words, np.int64)
    place[order] = np.arange(words)
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * one + 1))) for one in having[order].tolist()]
    return Weights(documents, total, place, np.array(weight, np.int64))


def _part(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A word's part of a score before its weight: it grows with the word's count and falls with the length."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


class DocumentTree:
    """Documents as paths of words, each subtree with its greatest word counts and its least length."""

    def __init__(self, words: list[np.ndarray], times: list[np.ndarray], lengths: np.ndarray, width: int):
        paths = [part.astype(">u4").tobytes() for part in words]
        self.order = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        self.lengths = lengths[self.order]
        self.starts = np.cumsum([0, *[len(words[row]) for row in self.order]])
        self.words = np.concatenate([np.zeros(0, np.int64), *[words[row] for row in self.order]])
        self.times = np.concatenate([np.zeros(0, np.int64), *[times[row] for row in self.order]])
        self.spans: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self._grow(width)

    def _grow(self, width: int) -> None:
        """Split the sorted documents by the next word of their paths until few are left at each end."""
        sizes = np.diff(self.starts)
        self.spans.append((0, len(self.order)))
        depths, node = [0], 0
        while node < len(self.spans):
            (first, end), depth = self.spans[node], depths[node]
            self.children.append([])
            if end - first > LEAF_DOCUMENTS and sizes[first:end].max() > depth:
                at = np.minimum(self.starts[first:end] + depth, len(self.words) - 1)
                following = np.where(sizes[first:end] > depth, self.words[at], -1)
                cuts = first + np.flatnonzero(np.diff(following, prepend=-2))
                for one, two in zip(cuts, [*cuts[1:], end]):
                    self.children[node].append(len(self.spans))
                    self.spans.append((int(one), int(two)))
                    depths.append(depth + 1)
            node += 1
        self.most_times = np.zeros((len(self.spans), width), np.int32)
        self.least_length = np.zeros(len(self.spans), np.int64)
        for node in reversed(range(len(self.spans))):
            first, end = self.spans[node]
            self.least_length[node] = self.lengths[first:end].min()
            if self.children[node]:
                self.most_times[node] = self.most_times[self.children[node]].max(axis=0)
            else:
                part = slice(self.starts[first], self.starts[end])
                np.maximum.at(self.most_times[node], self.words[part], self.times[part])

    def search(self, words: np.ndarray, worth: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Documents and scores of each leaf that may reach ``least``; the caller may send a higher one each time."""
        worth_of = np.zeros(self.most_times.shape[1], np.int64)
        worth_of[words] = worth
        open_nodes = [(np.inf, 0)]
        while open_nodes:
            bound, node = open_nodes.pop()
            if bound < least:
                continue
            if self.children[node]:
                nodes = np.array(self.children[node])
                bounds = _part(self.most_times[np.ix_(nodes, words)].astype(np.int64), self.least_length[nodes, None]) @ worth
                best_last = np.argsort(bounds)
                open_nodes += [(bounds[at], nodes[at]) for at in best_last if bounds[at] >= least]
                continue
            first, end = self.spans[node]
            part = slice(self.starts[first], self.starts[end])
            sizes = np.diff(self.starts[first:end + 1])
            parts = worth_of[self.words[part]] * _part(self.times[part], np.repeat(self.lengths[first:end], sizes))
            sums = np.concatenate([[0], np.cumsum(parts)])
            ends = self.starts[first:end + 1] - self.starts[first]
            raised = yield self.order[first:end], sums[ends[1:]] - sums[ends[:-1]]
            least = max(least, raised or 0)


def _search_tree(tree: DocumentTree, keys: list, items: Items, weights: Weights, best: list[list], most: int) -> None:
    """Bring the best documents of every item, as (-score, key is null, key), up to date with those of a tree."""
    for number, (words, repeats) in enumerate(zip(items.words, items.repeats)):
        places = weights.place[words]
        least = -best[number][-1][0] if len(best[number]) == most else 1
        leaves = tree.search(places, weights.weight[places] * repeats, least)
        found = next(leaves, None)
        while found:
            rows, scores = found
            fitting = np.flatnonzero(scores >= least)
            if len(fitting):
                new = [(-score, keys[row] is None, keys[row])
                       for row, score in zip(rows[fitting].tolist(), scores[fitting].tolist())]
                best[number] = nsmallest(most, best[number] + new, key=lambda one: one[:2] if one[1] else one)
                least = -best[number][-1][0] if len(best[number]) == most else 1
            try:
                found = leaves.send(least)
            except StopIteration:
                break


def _search_block(docs: DataFrame, texts: pa.Array, most: int, folder: str) -> DataFrame:
    """(number, key, score): the best documents of each item of a block, found by every task for its own documents."""
    spark = docs.sparkSession
    known, items = _read_items(texts)
    _document_vectors(docs, known).write.parquet(folder)
    vectors = spark.read.parquet(folder)
    shared = spark.sparkContext.broadcast((items, _weigh(vectors, len(known))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best: list[list] = [[] for _ in items.words]
        for batch in batches:
            for first in range(0, len(batch), TREE_DOCUMENTS):
                keys, n, words, times = batch.slice(first, TREE_DOCUMENTS).columns
                placed = [weights.place[unpack(part).astype(np.int64)] for part in words.to_pylist()]
                order = [np.argsort(part) for part in placed]
                lengths = 25 + 75 * n.to_numpy() * weights.documents // max(weights.total_words, 1)
                tree = DocumentTree([part[by] for part, by in zip(placed, order)],
                                    [unpack(part).astype(np.int64)[by] for part, by in zip(times.to_pylist(), order)],
                                    lengths, len(weights.place))
                _search_tree(tree, keys.to_pylist(), items, weights, best, most)
        rows = [(number, key, -score) for number, found in enumerate(best) for score, _, key in found]
        if rows:
            numbers, keys, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(keys, batch.schema.field(0).type),
                                              pa.array(scores, pa.int64())], names=["number", "key", "score"])

    schema = StructType([StructField("number", LongType()), docs.schema["key"], StructField("score", LongType())])
    return vectors.mapInArrow(search, schema)


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                   item_text: str = "text", most: int = BEST) -> DataFrame:
    """(item, rank, key, score): the ``most`` documents that score highest for each item, equal scores by key.

    Words are runs of letters, digits and characters beyond ASCII, A-Z taken as a-z.  A word that few documents have
    weighs more, repeats in a document count less and less, and so do words of long documents.  Documents without a word
    of the item aren't listed, so null and empty texts never are.  Repeated rows of ``docs`` are documents of their own,
    and null keys come last among equals.  Items that agree in name and text are one; others of the same name are ranked
    apart.  Empty tables give an empty result.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "search")
    docs = bound_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text"))
    items = items.select(F.col(item).alias("item"), F.coalesce(item_text, F.lit("")).alias("text")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks, found = size // BLOCK_BYTES + 1, []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).toArrow().combine_chunks()
        if len(block):
            best = _search_block(docs, block["text"].combine_chunks(), most, f"{folder}/vectors{number}")
            names = spark.createDataFrame(block.select(["item"]).append_column("number", pa.array(range(len(block)))))
            order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("key"))
            found.append(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
                         .join(F.broadcast(names), "number").select("item", "rank", "key", "score"))
    if not found:
        found = [docs.limit(0).join(items.limit(0)).selectExpr("item", "0 AS rank", "key", "0L AS score")]
    return reduce(DataFrame.union, found).select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")
