"""Repairs conversations so that their roles take turns, with the cheapest edits.

A repaired conversation is empty, or it is an optional system turn and then pairs of a user's and an assistant's turn.
Turns can be kept, given another role, deleted or inserted.  The edits of a conversation are a path through a lattice:
one node for each turn that is dealt with and each role that came last.

An auction finds the cheapest paths.  Every node has a price, which never exceeds what the rest of the way costs.  A path
grows by the arc that is cheapest including the price at its end.  Where no arc is worth the price of the last node, that
price rises and the path shrinks by one.  The paths start from the last turn, so that earlier ones end where a later one
went.  Then an arc lies on a cheapest path if it costs just the difference of its prices, and the least string of edits is
traced along such arcs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseledger.session import run_folder

SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: The last role of a path: none yet, system, user or assistant; and the role that an edit can add after each.
NONE, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
PLAN = "cost bigint, audit string, lines array<struct<row: int, role: string>>"


class Arc(NamedTuple):
    """An edit: its cost, initial and target, the number of turns dealt with and the last role."""

    cost: int
    initial: str
    target: tuple[int, int]


def _arcs(codes: str, node: tuple[int, int]) -> list[Arc]:
    """The edits that can follow a node; ``codes`` has a letter for each turn, see ``_turn_code``."""
    place, last = node
    arcs = [Arc(INSERT, "I", (place, FOLLOWING[last]))]
    if place < len(codes):
        code = codes[place]
        arcs.append(Arc(DELETE, "D", (place + 1, last)))
        if code != "d":
            more = TRUNCATED if code.isupper() else 0
            arcs.append(Arc(REROLE + more, "R", (place + 1, FOLLOWING[last])))
            role = "-sua".find(code.lower())
            if role == FOLLOWING[last] or (role, last) == (SYSTEM, NONE):
                arcs.append(Arc(more, "K", (place + 1, role)))
    return arcs


def _prices(codes: str) -> dict[tuple[int, int], int]:
    """What the cheapest way from each node to the end costs, found by an auction for each node, the last ones first."""
    prices = {(len(codes), NONE): 0, (len(codes), ASSISTANT): 0}
    settled = set(prices)
    for place in range(len(codes), -1, -1):
        for last in range(4):
            path = [(place, last)]
            while path[-1] not in settled:
                cost, target = min((arc.cost + prices.get(arc.target, 0), arc.target) for arc in _arcs(codes, path[-1]))
                if prices.get(path[-1], 0) < cost:
                    prices[path[-1]] = cost
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(target)
            settled.update(path)
            for node in path:
                prices.setdefault(node, 0)
    return prices


@lru_cache(maxsize=1 << 14)
def plan_repair(codes: str) -> tuple[int, str, list[dict]]:
    """The cost of the cheapest edits, the least string of their initials, and the lines that they leave.

    A line has the number of its turn, from 1, or 0 for an inserted one, and its new role, or null if it keeps its own.
    """
    prices, steps = _prices(codes), []
    nodes = {(0, NONE)}
    ends = {(len(codes), NONE), (len(codes), ASSISTANT)}
    # All nodes that one string of edits leads to have dealt with the same turns, so there are four at most.
    while not nodes & ends:
        tight = [(arc.initial, arc.target, node) for node in nodes for arc in _arcs(codes, node)
                 if prices[node] == arc.cost + prices[arc.target]]
        least = min(tight)[0]
        steps.append((least, {target: node for initial, target, node in tight if initial == least}))
        nodes = set(steps[-1][1])
    node, lines = min(nodes & ends), []
    for initial, sources in reversed(steps):
        if initial != "D":
            lines.append({"row": 0 if initial == "I" else node[0], "role": None if initial == "K" else ROLE_NAMES[node[1]]})
        node = sources[node]
    return prices[0, NONE], "".join(initial for initial, _ in steps), lines[::-1]


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"cost": pa.int64(), "audit": pa.string(),
             "lines": pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))}
    for batch in batches:
        found = zip(*map(plan_repair, batch.column("codes").to_pylist())) if len(batch) else [[], [], []]
        yield pa.RecordBatch.from_arrays(
            batch.columns[:-1] + [pa.array(list(part), kind) for part, kind in zip(found, types.values())],
            names=batch.schema.names[:-1] + list(types))


def _turn_code(fault: Column, role: Column) -> Column:
    """``d`` for a turn that must go, else its role's initial or ``x``, as a capital if the text is cut off."""
    initial = F.substring(role, 1, 1)
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(fault.isin("blank", "duplicate"), "d").when(fault == "truncated", F.upper(code)).otherwise(code)


def _number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with their place in the conversation, their fault, and what they add to the counts."""
    order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    ends = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    pair = F.concat(F.substring(F.lag("role").over(order), 1, 1), F.substring("role", 1, 1))
    numbered = turns.withColumns({
        "row": F.row_number().over(order),
        "illegal": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))})
    same = Window.partitionBy("conversation", F.xxhash64("role", "text"), "role").orderBy("row")
    return numbered.withColumn("fault", F.when(ends == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
                               .when(~ends.isin(".", "!", "?"), "truncated"))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report with one row for each conversation, and the repaired turns.

    The report gives the missing turn numbers (``gaps``), the turns that are ``blank``, ``duplicate`` or ``truncated``
    (the first that applies), the neighbours whose roles can't follow each other (``illegal``), the ``cost`` of the
    repair, and the initials of its edits (``audit``).  Blank and duplicate turns are deleted.  The repaired turns have
    their place from 1, their role and text, and keep no other columns.

    Turns go by their number, those without one first, then by role and text.  Null roles and texts count as empty, and a
    role that is empty or unknown fits nowhere.  Null conversations are one.  Repeated rows are duplicates.  An empty
    table gives empty results.  One task plans a whole conversation, from one letter for each turn; texts stay apart.
    """
    spark, folder = turns.sparkSession, run_folder(turns.sparkSession, "conversations")
    columns = [F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
               F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")]
    _number_turns(turns.select(*columns)).write.parquet(f"{folder}/turns")
    numbered = spark.read.parquet(f"{folder}/turns")

    coded = F.array_sort(F.collect_list(F.struct("row", _turn_code(F.col("fault"), F.col("role")).alias("code"))))
    reports = numbered.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"), F.array_join(coded["code"], "").alias("codes"))
    schema = StructType(reports.schema.fields[:-1] + StructType.fromDDL(PLAN).fields)
    reports.mapInArrow(_plans, schema).write.parquet(f"{folder}/reports")
    reports = spark.read.parquet(f"{folder}/reports")

    lines = reports.select("conversation", F.posexplode("lines").alias("place", "line"))
    own = numbered.select(F.col("conversation").alias("_conversation"), "row", F.col("role").alias("_role"), "text")
    repaired = lines.join(own, F.col("conversation").eqNullSafe(F.col("_conversation"))
                          & (F.col("line.row") == F.col("row")), "left")
    return (reports.drop("lines").withColumnRenamed("conversation", conversation),
            repaired.select(F.col("conversation").alias(conversation), (F.col("place") + 1).alias("place"),
                            F.coalesce("line.role", "_role").alias(role), F.coalesce("text", F.lit("")).alias(text)))
