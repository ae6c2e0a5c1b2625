"""Mixing sources to target weights, by fitting each source's word budget exactly.

A source's budget is some whole passes over its documents and a rest.  Documents are counted by
exact length; most of the rest is spread over all lengths alike, and bounded-knapsack dynamic
programming over what then remains picks lengths whose sum meets it.  Which documents of a
length are taken follows a seeded hash, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KNAPSACK_WORDS = 1 << 18
MOST_PASSES = 2.0


def word_count(text: Column) -> Column:
    """The number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_words(sizes: DataFrame, weights: DataFrame, share: float) -> DataFrame:
    """The word target of each source: ``share`` of all words dealt by weight, at most twice the source.

    ``sizes`` has (source, source_size), ``weights`` has (source, weight), a row per source each.
    The excess over a source's limit is dealt again by weight among the others until none is above.
    """
    weights = weights.select(F.col("source").alias("_of"), F.col("weight").cast("double").alias("weight"))
    table = (sizes.join(weights, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
             .withColumn("limit", F.col("source_size") * MOST_PASSES))
    # Sources reach their limit in the order of limit / weight.  ``level`` is what a unit of weight gets once
    # those before are full; it rises up to the first source that stays below its limit and falls after it, so
    # its greatest value is the one that holds.  The window has one row per source.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (table.withColumn("level", level)
            .select("source", "source_size",
                    F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target")))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come to ``budget`` or next to it."""
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(lengths), np.int64)
    if budget >= total:
        return counts.copy()
    shares = counts * (budget / total)
    taken = np.minimum(shares.astype(np.int64), counts)
    left = budget - int((taken * lengths).sum())
    for at in np.argsort(taken - shares, kind="stable"):  # the largest fractions first
        if left <= KNAPSACK_WORDS // 2:
            break
        if taken[at] < counts[at] and lengths[at] <= left:
            taken[at] += 1
            left -= int(lengths[at])
    # Bit s of ``sums`` tells whether s words can be reached; ``made_by`` holds the step that first reached each.
    sums, steps, size = 1, [], left + 1
    made_by = np.full(size, -1, np.int32)
    within = (1 << size) - 1
    for at in np.flatnonzero((counts > taken) & (lengths > 0) & (lengths <= left)):
        free, some = int(counts[at] - taken[at]), 1
        while free > 0 and some * int(lengths[at]) <= left:
            some = min(some, free)
            new = (sums << (some * int(lengths[at]))) & within & ~sums
            if new:
                bits = np.unpackbits(np.frombuffer(new.to_bytes(size // 8 + 1, "little"), np.uint8), bitorder="little")
                made_by[np.flatnonzero(bits[:size])] = len(steps)
                steps.append((at, some))
                sums |= new
            free -= some
            some *= 2
        if sums >> left & 1:
            break
    reached = sums.bit_length() - 1
    while reached > 0:
        at, some = steps[made_by[reached]]
        taken[at] += some
        reached -= some * int(lengths[at])
    return taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    lengths, counts = rows["size"].to_numpy(np.int64), rows["documents"].to_numpy(np.int64)
    total, target = int((lengths * counts).sum()), float(rows["target"].iloc[0])
    passes = int(target // total) if total else 0
    rows["passes"] = passes
    rows["extra"] = fit_budget(lengths, counts, round(target) - passes * total)
    return rows[["source", "size", "documents", "source_size", "target", "passes", "extra"]]


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, seed: int = 17,
                source: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes the document.

    Without ``weights`` (source, weight), sources weigh 5, 2, 1, repeating, in the order of their names, null
    last.  A null or empty text has size 0 and is never taken.  Rows that agree in key and text are
    taken or left together.  An empty table gives an empty result.  An input column with the name of a result
    column is replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    sized = (docs.drop(*[name for name in added if name not in (source, text, key)])
             .withColumns({"_size": word_count(F.col(text)), "_source": F.col(source),
                           "_draw": F.xxhash64(F.lit(seed), F.col(key), F.col(text))}))
    thin = sized.select(F.col("_source").alias("source"), F.col("_size").alias("size"), F.col("_draw").alias("draw"))
    counts = thin.groupBy("source", "size").agg(F.count("*").alias("documents"))
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        weights = sizes.select("source", F.element_at(F.array(*map(F.lit, (5.0, 2.0, 1.0))),
                                                      (place % 3 + 1).cast("int")).alias("weight"))
    targets = target_words(sizes, weights, share).withColumnRenamed("source", "_of")
    plan = (counts.join(targets, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
            .groupBy("source").applyInPandas(_fit_source, "source string, size long, documents long, source_size long, "
                                                          "target double, passes int, extra long")
            .checkpoint())
    cuts = _last_draws(thin, plan.where("extra > 0 AND extra < documents"))
    plan = (plan.join(cuts, F.col("source").eqNullSafe(F.col("_of")) & (F.col("size") == F.col("_length")), "left")
            .select(F.col("source").alias("_of"), F.col("size").alias("_length"), "source_size", "target", "passes",
                    F.when(F.col("extra") >= F.col("documents"), F.lit(2 ** 63 - 1))
                    .otherwise(F.col("cut")).alias("cut")))
    copies = F.col("passes") + F.coalesce(F.col("_draw") <= F.col("cut"), F.lit(False)).cast("int")
    return (sized.join(plan, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_size") == F.col("_length")))
            .withColumns({"size": F.col("_size"), "copies": F.when(F.col("_size") > 0, copies).otherwise(0)})
            .drop("_size", "_source", "_draw", "_of", "_length", "passes", "cut"))


def _last_draws(thin: DataFrame, plan: DataFrame) -> DataFrame:
    """The ``extra``-th smallest draw of each source and length.

    A group's draws are uniform, so they are first counted in about as many equal bins as each bin
    then has rows; only the bin that holds the wanted draw is sorted.  No task sees a whole group.
    """
    wanted = plan.select(F.col("source").alias("_of"), F.col("size").alias("_length"), "extra",
                         F.ceil(F.sqrt("documents")).alias("bins"))
    place = (F.col("draw") / F.lit(2.0 ** 64) + 0.5) * F.col("bins")
    binned = (thin.join(wanted, F.col("source").eqNullSafe(F.col("_of")) & (F.col("size") == F.col("_length")))
              .select("_of", "_length", "extra", "draw", F.floor(place).alias("bin")))
    counted = binned.groupBy("_of", "_length", "extra", "bin").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("_of", "_length").orderBy("bin"))
    bins = (counted.withColumn("upto", upto).where("upto >= extra AND upto - n < extra")
            .select(F.col("_of").alias("_in"), F.col("_length").alias("_long"), F.col("bin").alias("_bin"),
                    (F.col("extra") - F.col("upto") + F.col("n")).alias("nth")))
    rank = F.row_number().over(Window.partitionBy("_of", "_length", "bin").orderBy("draw"))
    return (binned.join(bins, F.col("_of").eqNullSafe(F.col("_in")) & (F.col("_length") == F.col("_long"))
                        & (F.col("bin") == F.col("_bin")))
            .withColumn("rank", rank).where("rank = nth").select("_of", "_length", F.col("draw").alias("cut")))


def repeat_taken(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
