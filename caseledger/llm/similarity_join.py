"""Documents whose sets of word shingles are alike: an exact join by several token orders.

Two sets can only reach the wanted Jaccard similarity if they share a token among the first few of
each, under any order of all tokens.  So documents meet only where their prefixes do, and a pair must
meet under every one of several orders before its sets are compared.

* Texts with equal sets count as one set, so copies are compared once.
* Two sets have no more tokens in common than either has that occur elsewhere at all.  A set with too few of those is
  like no other and goes no further; only the rest are kept whole.
* Tokens that occur once come first in every order, and never leave their task; they are counted over all documents.
* A pair that meets is judged by short sketches first, which show most differences; only then are the sets compared.
* Sets that share a token are first compared with a few of them, drawn alike for all tokens.  Alike ones form a
  component, and only sets of different components are compared further.  Large groups of near copies
  therefore need a few comparisons for each member.
* A pair of the rest is taken up at the first token that both have, however many more they share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.llm.columns import add_text_columns, bound_batches
from caseledger.llm.components import connected_components
from caseledger.llm.counting import COUNTED, KeyFilter, add_counts, count_keys, repeated_keys
from caseledger.llm.words import mix, shingles, split_words, text_bytes, text_slices
from caseledger.session import run_folder

SHINGLE_WORDS = 5
PERCENT = 80
ORDERS = 3
#: Sets of each token that all others are compared with before the remaining pairs are.
PIVOTS = 4
#: Low bits of a token's hash that its count leaves out.
SHORTENED = np.uint64(24)
#: Text bytes whose tokens are counted together.
PART_BYTES = 8 << 20
#: 64-bit numbers in a sketch.
SKETCH = 16
#: A set's first tokens under an order, which show where a pair met before.
FIRST = 8
#: A set as it is stored.
SET = "name bigint, size bigint, common bigint, sketch array<bigint>, tokens array<bigint>"


def token_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The different shingles of each text, as sorted hashes."""
    split = split_words(*text_bytes(texts))
    rows, grams = shingles(split, len(texts), words)
    cuts = np.searchsorted(rows, np.arange(len(texts) + 1))
    sets = []
    for first, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        tokens = np.sort(grams[first:end])
        sets.append(tokens[np.concatenate([[True], tokens[1:] != tokens[:-1]])] if len(tokens) else tokens)
    return sets


def set_name(tokens: np.ndarray) -> int | None:
    """A 64-bit name that equal sets share; null for the empty set."""
    if not len(tokens):
        return None
    total = mix(tokens ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64) + np.uint64(len(tokens))
    return int(mix(np.array([total]))[0].astype(np.int64))


def prefix(tokens: np.ndarray, repeated: KeyFilter, order: int, percent: int) -> np.ndarray:
    """The first tokens under an order, as many as two alike sets can't both do without, that other texts may have."""
    length = len(tokens) - _least_part(len(tokens), percent) + 1
    elsewhere = repeated.has(tokens >> SHORTENED)
    length -= len(tokens) - int(elsewhere.sum())
    tokens = tokens[elsewhere]
    if length <= 0 or length >= len(tokens):
        return tokens[:max(length, 0)]
    places = mix(tokens + np.uint64(order * 0x9E3779B97F4A7C15 % (1 << 64))) if order else tokens
    return tokens[np.argpartition(places, length - 1)[:length]]


def _least_part(size: int, percent: int) -> int:
    """How many of its tokens a set shares at least with any that is alike."""
    return (percent * size + 99) // 100


def sketch(tokens: np.ndarray) -> np.ndarray:
    """For each of 64 * ``SKETCH`` groups of tokens, one bit: whether the set has an odd number of them.

    The sketches of two sets differ in no more bits than the sets differ in tokens.
    """
    odd = np.bincount((tokens % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _repeated_tokens(docs: DataFrame, words: int, written: Callable[[DataFrame, str], DataFrame]) -> KeyFilter:
    """The shortened hashes of tokens that several documents have, counted over all of them."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first().n
    parts = int(size) // PART_BYTES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for first, end in text_slices(batch.column(0)):
                texts = batch.column(0).slice(first, end - first)
                found += [tokens >> SHORTENED for tokens in token_sets(texts, words)]
                held += text_bytes(texts)[1][-1]
                if held >= PART_BYTES:
                    yield from count_keys(found, parts)
                    found, held = [], 0
        yield from count_keys(found, parts)

    counted = docs.select("text").mapInArrow(count, COUNTED).groupBy("part").applyInArrow(add_counts, COUNTED)
    return repeated_keys(written(counted, "counts"), parts)


def _once_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, but each name (the first column) once for a task however many copies it has."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        names = batch.column(0).to_numpy()
        first = np.unique(names, return_index=True)[1]
        new = np.sort(first[~np.isin(names[first], seen)])
        seen = np.union1d(seen, names[new])
        yield batch.take(pa.array(new))


def _postings(sets: DataFrame, repeated: Broadcast, percent: int) -> DataFrame:
    """(name, order, tokens): the first tokens of each set under each order that another set has there too.

    Tokens that lead to the same sets count as one, named by those sets: near copies share many such tokens.  Orders are
    numbered 1, 2, 4 and so on.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order in range(ORDERS):
                chosen = [prefix(part.values.to_numpy().view(np.uint64), repeated.value, order, percent)
                          for part in batch.column(1)]
                flat = np.concatenate([np.zeros(0, np.uint64), *chosen]).view(np.int64)
                names = np.repeat(batch.column(0).to_numpy(), [len(part) for part in chosen])
                yield pa.RecordBatch.from_arrays([flat, names, np.full(len(flat), 1 << order, np.int32)],
                                                 names=["token", "name", "order"])

    each = sets.select("name", "tokens").mapInArrow(spread, "token bigint, name bigint, order int")
    group = Window.partitionBy("token", "order")
    return (each.withColumns({"low": F.min("name").over(group), "high": F.max("name").over(group),
                              "all": F.bit_xor(F.xxhash64("name")).over(group)}).where("low < high")
            .groupBy("name", "order").agg(F.collect_set(F.xxhash64("order", "low", "high", "all")).alias("tokens")))


def _drawn(sets: DataFrame) -> DataFrame:
    """``sets`` without their tokens and with each number of the sketch as a column, which is faster to compare."""
    return sets.select("name", "size", "common", *[F.col("sketch")[at].alias(f"sketch{at}") for at in range(SKETCH)])


def _near(one: str, two: str, percent: int) -> Column:
    """Whether two sets, as ``_drawn`` gives them, can reach the similarity by their sketches."""
    differ = sum(F.bit_count(F.col(f"{one}.sketch{at}").bitwiseXOR(F.col(f"{two}.sketch{at}"))) for at in range(SKETCH))
    return (100 + percent) * differ <= (100 - percent) * (F.col(f"{one}.size") + F.col(f"{two}.size"))


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of names whose sets reach the similarity."""
    drawn = _drawn(sets)
    near = (pairs.join(drawn.alias("one"), F.col("a") == F.col("one.name"))
            .join(drawn.alias("two"), F.col("b") == F.col("two.name"))
            .where(_may_be_alike("one", "two", percent) & _near("one", "two", percent)).select("a", "b"))
    one = sets.select(F.col("name").alias("a"), F.col("tokens").alias("_one"))
    two = sets.select(F.col("name").alias("b"), F.col("tokens").alias("_two"))
    both = F.size(F.array_intersect("_one", "_two"))
    return (near.join(one, "a").join(two, "b").withColumns({"both": both, "all": F.size("_one") + F.size("_two")})
            .where(100 * F.col("both") >= percent * (F.col("all") - F.col("both"))).select("a", "b"))


def _may_be_alike(one: str, two: str, percent: int) -> Column:
    """Whether two sets, columns with their fields, can reach the similarity with all tokens that they may share."""
    common = F.least(f"{one}.common", f"{two}.common")
    return 100 * common >= percent * (F.col(f"{one}.size") + F.col(f"{two}.size") - common)


def _meetings_with_some(postings: DataFrame) -> DataFrame:
    """Pairs of each set with ``PIVOTS`` sets of each token that it has under the first order."""
    group = Window.partitionBy("token")
    some = [F.min(F.struct(F.xxhash64(F.lit(step), "name"), "name")).over(group)["name"] for step in range(PIVOTS)]
    return (postings.where("order = 1").select("name", F.explode("tokens").alias("token"))
            .select("name", F.array_distinct(F.array(*some)).alias("some"))
            .select("name", F.explode("some").alias("other")).where("name != other")
            .select(F.least("name", "other").alias("a"), F.greatest("name", "other").alias("b")).distinct())


def first_meetings(postings: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, order) for the sets of different components that share a token under an order and are near by their sketches.

    However many tokens a pair shares, it comes up at the first one, or at few if its sets' first tokens differ.
    """
    group = Window.partitionBy("token")
    first = F.slice(F.array_sort("tokens"), 1, FIRST)
    placed = (postings.join(components, F.col("name") == F.col("node"), "left")
              .select("name", "order", F.coalesce("component", "name").alias("component"), first.alias("first"),
                      F.explode("tokens").alias("token"))
              .withColumns({"low": F.min("component").over(group), "high": F.max("component").over(group)})
              .where("low < high").drop("low", "high")
              .withColumn("before", F.filter("first", lambda token: token < F.col("token"))).drop("first")
              .join(_drawn(sets), "name"))
    one, two = placed.alias("one"), placed.alias("two")
    # Sets that share one of the tokens before this one have met there.
    return (one.join(two, (F.col("one.token") == F.col("two.token")) & (F.col("one.name") < F.col("two.name"))
                     & (F.col("one.component") != F.col("two.component"))
                     & _may_be_alike("one", "two", percent) & _near("one", "two", percent)
                     & ~F.arrays_overlap("one.before", "two.before"))
            .select(F.col("one.name").alias("a"), F.col("two.name").alias("b"), "one.order"))


def _meetings(postings: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that meet under every order: they are looked for under the first and tried under the others."""
    found = first_meetings(postings.where("order = 1"), components, sets, percent).select("a", "b")
    others = postings.where("order > 1")
    one = others.select(F.col("name").alias("a"), "order", F.col("tokens").alias("_one"))
    two = others.select(F.col("name").alias("b"), "order", F.col("tokens").alias("_two"))
    return (found.join(one, "a").join(two, ["b", "order"]).where(F.arrays_overlap("_one", "_two"))
            .groupBy("a", "b").agg(F.bit_or("order").alias("orders"))
            .where(F.col("orders") == (1 << ORDERS) - 2).select("a", "b"))


def _grouped(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """(key, text_name, size, component) for every row; equal sets and linked ones share a component."""
    spark = docs.sparkSession
    folder = run_folder(spark, "similar")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = bound_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text"),
                                      F.xxhash64(text).alias("text_name"))
    repeated = spark.sparkContext.broadcast(_repeated_tokens(docs, words, written))

    def describe(texts: pa.Array) -> dict:
        sets = token_sets(texts, words)
        common = [int(repeated.value.has(tokens >> SHORTENED).sum()) for tokens in sets]
        kept = [tokens[:len(tokens) if shared >= _least_part(len(tokens), percent) else 0]
                for tokens, shared in zip(sets, common)]
        return {"name": [set_name(tokens) for tokens in sets], "size": [len(tokens) for tokens in sets],
                "common": common, "sketch": [sketch(tokens) if len(tokens) else None for tokens in kept],
                "tokens": [tokens.view(np.int64) for tokens in kept]}

    named = written(add_text_columns(docs, "text", describe, SET, keep_text=False), "named")
    sets = written(named.where(F.size("tokens") > 0).select("name", "size", "common", "sketch", "tokens")
                   .mapInArrow(_once_each, SET).dropDuplicates(["name"]), "sets")
    postings = written(_postings(sets, repeated, percent), "postings")
    repeated.destroy()

    components = connected_components(written(_alike(_meetings_with_some(postings), sets, percent), "links"))
    found = _alike(_meetings(postings, components, sets, percent), sets, percent).checkpoint()
    if not found.isEmpty():
        components = connected_components(components.select("node", "component").toDF("a", "b").union(found))

    return (named.join(components, F.col("name") == F.col("node"), "left")
            .select("key", "text_name", "size", F.coalesce("component", "name").alias("component")))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``.

    Texts are alike if their sets of ``words``-word shingles, A-Z taken as a-z, have a Jaccard similarity of
    ``percent`` or more; a text with fewer words has all of them as its one shingle.  ``component_id`` is the smallest
    key that links lead to, the row's own included.  Null texts and those without words have no shingles and no links.
    Repeated rows and keys stay apart as rows.  Null keys are never the smallest.  An empty table gives an empty result.
    """
    placed = _grouped(docs, key, text, words, percent)
    lowest = (placed.where("component IS NOT NULL").groupBy(F.col("component").alias("_component"))
              .agg(F.min("key").alias("lowest")))
    return (placed.join(lowest, F.col("component") == F.col("_component"), "left")
            .select(F.col("key").alias(key), F.col("size").alias("n_shingles"),
                    F.coalesce("lowest", "key").alias("component_id")))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                     percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group that links connect: the one with the smallest key.

    Rows that agree in key and text are one document.  A null key comes after all others.  Texts without words are in
    no group and stay.
    """
    placed = _grouped(docs, key, text, words, percent).where("component IS NOT NULL").checkpoint()
    order = F.struct(F.col("key").isNull(), "key", "text_name")
    kept = placed.groupBy(F.col("component").alias("_component")).agg(F.min(order).alias("_kept"))
    dropped = (placed.join(kept, F.col("component") == F.col("_component")).where(order != F.col("_kept"))
               .select(F.xxhash64("key", "text_name").alias("_row")).distinct())
    return (docs.withColumn("_row", F.xxhash64(F.col(key), F.xxhash64(text))).join(dropped, "_row", "left_anti")
            .dropDuplicates(["_row"]).drop("_row"))
