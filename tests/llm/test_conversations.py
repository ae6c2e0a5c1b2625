"""Repairs of conversations against a search through all strings of edits."""

from __future__ import annotations

import heapq
import re
from itertools import product

import pytest

from caseledger.llm.conversations import plan_repair, repair_conversations


def cheapest(codes):
    """Cost and least edits, by trying all strings of edits in the order of their cost."""
    open_edits = [(0, "", 0, "")]
    seen = set()
    while open_edits:
        cost, edits, place, roles = heapq.heappop(open_edits)
        if place == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = (place, roles[-1:], bool(roles))
        if (state, edits) in seen or not re.fullmatch("s?(ua)*u?", roles) or cost > 4 * len(codes):
            continue
        seen.add((state, edits))
        for role in "ua":
            heapq.heappush(open_edits, (cost + 3, edits + "I", place, roles + role))
        if place < len(codes):
            heapq.heappush(open_edits, (cost + 4, edits + "D", place + 1, roles))
            code = codes[place]
            if code != "d":
                more = 3 * code.isupper()
                heapq.heappush(open_edits, (cost + more, edits + "K", place + 1, roles + code.lower()))
                for role in "ua":
                    heapq.heappush(open_edits, (cost + 3 + more, edits + "R", place + 1, roles + role))
    raise AssertionError(codes)


@pytest.mark.parametrize("length,letters", [(0, "s"), (1, "suaxdAU"), (2, "suaxdAU"), (3, "suaxdA"), (4, "sua")])
def test_all_short_conversations(length, letters):
    for codes in map("".join, product(letters, repeat=length)):
        cost, edits, lines = plan_repair(codes)
        assert (cost, edits) == cheapest(codes), codes
        kept = iter(lines)
        roles = "".join(line["role"][0] if line["role"] else codes[line["row"] - 1].lower() for line in kept)
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_long_conversation():
    cost, edits, lines = plan_repair("s" + "uau" * 3000)
    assert len(lines) == edits.count("K") + edits.count("R") + edits.count("I")
    assert cost == 3 * edits.count("R") + 3 * edits.count("I") + 4 * edits.count("D")


def test_odd_turns(spark):
    # Made-up turns: nulls, blanks, repeats, a gap, equal numbers, a cut-off text and an unknown role.
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Yes"), (2, None, None, None),
            (None, 5, "user", "Alone?"), (3, 1, "tool", "x."), (3, 2, "assistant", "y. \n")]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id int, turn long, role string, text string, place string")
    report, repaired = repair_conversations(turns)
    assert {row.conv_id: tuple(row)[1:] for row in report.collect()} == {
        1: (2, 0, 1, 1, 1, 7, "KDK"), 2: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 0, 3, "KI"), 3: (0, 0, 0, 0, 1, 3, "RK")}
    assert sorted(map(tuple, repaired.collect()), key=str) == sorted([
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes"), (None, 1, "user", "Alone?"), (None, 2, "assistant", ""),
        (3, 1, "user", "x."), (3, 2, "assistant", "y. \n")], key=str)
    assert [part.count() for part in repair_conversations(turns.limit(0))] == [0, 0]
