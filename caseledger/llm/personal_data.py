"""Personal data in documents: patterns, and a conditional random field that keeps mentions consistent.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  Later mentions of the
same data often lack what the pattern needs: a phone number without its country code, a card number
with dots, the name part of an address alone.  Such mentions are nodes of a skip-chain conditional
random field.  Neighbouring mentions share a potential, and so do distant ones with equal or similar
content; loopy message passing over both kinds of links decides each mention's label.  Mentions that
a pattern has found keep their label.  The potentials come from counts over all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.llm.columns import add_text_columns
from caseledger.llm.words import row_sums, text_bytes

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A number of several groups, as people write phone and card numbers.
_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9]++(?:[().\x20-]{1,2}[0-9]++)*+")
_GROUP = re.compile("[0-9]++")
_HAS_CLUE = np.isin(np.arange(256), list(b"0123456789@"))

SIMILAR_DIGITS = 9
MOST_DIGITS = 19
ROUNDS = 10
#: Agreeing links that are taken as seen for each label before counting.
PRIOR_AGREEMENTS = 20
#: Patterns overlook mentions, so counts of open mentions say little about them: their pull is limited.
MOST_SHAPE_WEIGHT = 2.0
MOST_CHAIN_WEIGHT = 0.5


class Span(NamedTuple):
    """A mention: position in ``KINDS`` (``NONE`` if open), first character, end character and content."""

    kind: int
    start: int
    end: int
    content: str


def _emails(text: str) -> Iterator[Span]:
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span(0, start, domain.end(), text[start:at].lower())
            after = domain.end()
        at = text.find("@", max(after, at + 1))


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by position; matches of a kind don't overlap."""
    found = list(_emails(text))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match.groups()]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            found.append(Span(1, *match.span(), _digits(match[0])))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(Span(2, *match.span(), digits))
    for match in _PHONE.finditer(text):
        digits = _digits(match[0])
        if 10 <= len(digits) <= 15:
            found.append(Span(3, *match.span(), digits))
    return sorted(found, key=lambda span: (span.start, span.kind))


def _spellings(found: list[Span]) -> set[str]:
    """The digits of found numbers, also without a country code or with a zero in its place."""
    known = {span.content for span in found if span.kind in (2, 3)}
    short = {digits[code:] for digits in known for code in (1, 2, 3) if len(digits) - code > SIMILAR_DIGITS}
    return known | short | {f"0{digits}" for digits in short}


def _numbers(text: str, known: set[str]) -> Iterator[Span]:
    """Runs of digit groups, cut where a known number begins and ends.

    So a list that repeats a number has a mention for each, and a date before one is a mention of its own.
    """
    for run in _NUMBER.finditer(text):
        groups = [match.span() for match in _GROUP.finditer(text, *run.span())] if known else []
        start, at = run.start(), 0
        while at < len(groups):
            digits, end = "", None
            for stop in range(at, len(groups)):
                digits += text[slice(*groups[stop])]
                if len(digits) > MOST_DIGITS:
                    break
                if digits in known:
                    end = stop
            if end is None:
                at += 1
                continue
            first = groups[at][0] - (text[groups[at][0] - 1:groups[at][0]] == "(" and groups[at][0] > run.start())
            if at and start < groups[at - 1][1]:
                yield Span(NONE, start, groups[at - 1][1], _digits(text[start:groups[at - 1][1]]))
            yield Span(NONE, first, groups[end][1], _digits(text[first:groups[end][1]]))
            at = end + 1
            start = groups[at][0] if at < len(groups) else run.end()
        if start < run.end():
            yield Span(NONE, start, run.end(), _digits(text[start:run.end()]))


def open_mentions(text: str, found: list[Span]) -> list[Span]:
    """Numbers, and names of found addresses, that no pattern span touches."""
    mentions = list(_numbers(text, _spellings(found)))
    names = {span.content for span in found if span.kind == 0 and len(span.content) >= 5}
    if names:
        # Words are looked up, so that many addresses cost no more than one.
        mentions += [Span(NONE, *match.span(), match[0].lower()) for match in re.finditer(r"[A-Za-z0-9._%+-]+", text)
                     if match[0].lower() in names and not match[0].isdigit()]
    mentions = [span for span in mentions if len(span.content) >= 5]
    mentions.sort(key=lambda span: span.start)
    free, after, place, taken = [], 0, 0, sorted((span.start, span.end) for span in found)
    reach = 0
    for span in mentions:
        while place < len(taken) and taken[place][0] < span.end:
            reach = max(reach, taken[place][1])
            place += 1
        if span.start >= max(after, reach):
            free.append(span)
            after = span.end
    return free


def shape(span: Span) -> str:
    """What a mention looks like without the clues that the patterns rest on."""
    return f"digits {min(len(span.content), MOST_DIGITS)}" if span.content.isdigit() else "name"


def links(spans: list[Span]) -> list[tuple[int, int]]:
    """Pairs of mentions with equal or similar content: each with the first one like it that a pattern has found.

    So a mention depends on what was found, however many others repeat it.  Where no pattern has found any, each is
    paired with the next one like it.  Numbers are similar if their last digits agree, so a country code may be missing.
    """
    alike: dict[str, list[int]] = {}
    for place, span in enumerate(spans):
        alike.setdefault(span.content, []).append(place)
        if span.content.isdigit() and len(span.content) > SIMILAR_DIGITS:
            alike.setdefault("…" + span.content[-SIMILAR_DIGITS:], []).append(place)
    pairs = set()
    for places in alike.values():
        known = next((place for place in places if spans[place].kind != NONE), None)
        if known is None:
            pairs.update(zip(places, places[1:]))
        else:
            pairs.update((min(known, place), max(known, place)) for place in places if place != known)
    return sorted(pairs)


class Potentials(NamedTuple):
    """Log potentials: of a label given a shape, of neighbouring labels, and of linked labels."""

    shapes: dict[str, np.ndarray]
    chain: np.ndarray
    skip: np.ndarray


def count_mentions(texts: pa.Array) -> dict:
    """For each text, what its mentions add to the corpus counts."""
    rows = []
    for text in _clued(texts):
        counts: Counter[str] = Counter()
        if text:
            found = pattern_spans(text)
            spans = sorted(found + open_mentions(text, found), key=lambda span: span.start)
            counts.update(f"shape|{shape(span)}|{span.kind}" for span in spans)
            counts.update(f"chain|{one.kind}|{two.kind}" for one, two in zip(spans, spans[1:]))
            counts.update(f"skip|{spans[one].kind}|{spans[two].kind}" for one, two in links(spans)
                          if NONE not in (spans[one].kind, spans[two].kind))
        rows.append([{"what": what, "times": times} for what, times in counts.items()])
    return {"counts": rows}


def _clued(texts: pa.Array) -> list[str]:
    """The texts; those without any digit or at sign, which have no mentions, as empty."""
    data, offsets = text_bytes(texts)
    clued = row_sums(_HAS_CLUE[data], offsets) > 0
    return [text.as_py() if some else "" for text, some in zip(texts, clued)]


def learn_potentials(docs: DataFrame, text: str = "text") -> Potentials:
    """Potentials from the labels that the patterns give over all documents, each count raised by one.

    Linked labels are counted where patterns found both mentions.  There are few shapes and labels, so the
    counts have at most some hundred rows.
    """
    counted = add_text_columns(docs.select(F.col(text).alias("text")), "text", count_mentions,
                               "counts array<struct<what:string,times:bigint>>")
    rows = (counted.where(F.size("counts") > 0).select(F.explode("counts").alias("c"))
            .groupBy("c.what").agg(F.sum("c.times").alias("times")).collect())
    size = NONE + 1
    shapes: dict[str, np.ndarray] = {}
    chain, skip = np.ones((size, size)), np.eye(size) * PRIOR_AGREEMENTS + 1 / size
    for row in rows:
        table, one, two = row.what.split("|")
        if table == "shape":
            shapes.setdefault(one, np.ones(size))[int(two)] += row.times
        else:
            (chain if table == "chain" else skip)[int(one), int(two)] += row.times
    skip = skip + skip.T
    agree, differ = np.trace(skip), skip.sum() - np.trace(skip)
    return Potentials(
        {name: np.log(counts / counts.max()).clip(-MOST_SHAPE_WEIGHT, 0) for name, counts in shapes.items()},
        np.log(chain * chain.sum() / np.outer(chain.sum(1), chain.sum(0))).clip(-MOST_CHAIN_WEIGHT, MOST_CHAIN_WEIGHT),
        np.where(np.eye(size, dtype=bool), np.log(agree / size), np.log(differ / (size * size - size))))


def label_mentions(spans: list[Span], pairs: list[tuple[int, int]], potentials: Potentials) -> np.ndarray:
    """The likeliest label of each mention after loopy message passing along the chain and the links."""
    size = NONE + 1
    own = np.zeros((len(spans), size))
    for place, span in enumerate(spans):
        if span.kind != NONE:
            own[place] = -1e3
            own[place, span.kind] = 0
        else:
            own[place] = potentials.shapes.get(shape(span), np.full(size, -np.log(size)))
    chained = [(place, place + 1) for place in range(len(spans) - 1)]
    ends = np.array(chained + pairs)
    tables = np.array([potentials.chain] * len(chained) + [potentials.skip] * len(pairs))
    # Every link carries a message each way.
    source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
    tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(ends))
    messages = np.zeros((len(source), size))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, target, messages)
        sent = (belief[source] - messages[back])[:, :, None] + tables
        new = np.logaddexp.reduce(sent, axis=1)
        new -= new.max(axis=1, keepdims=True)
        if np.abs(new - messages).max() < 1e-3:
            break
        messages = (messages + new) / 2
    belief = own.copy()
    np.add.at(belief, target, messages)
    return belief.argmax(axis=1)


def consistent_spans(text: str, potentials: Potentials) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and the mentions that the random field adds to them.

    Only mentions connected by links to a pattern span can take its label.
    """
    found = pattern_spans(text)
    mentions = open_mentions(text, found) if found else []
    if not mentions:
        return found, []
    spans = sorted(found + mentions, key=lambda span: span.start)
    pairs = links(spans)
    linked = {place for pair in pairs for place in pair}
    if not any(spans[place].kind == NONE for place in linked):
        return found, []
    reached = {place for place in linked if spans[place].kind != NONE}
    for order in (pairs, pairs[::-1]):
        for one, two in order:
            if one in reached or two in reached:
                reached |= {one, two}
    labels = label_mentions(spans, pairs, potentials)
    return found, [span._replace(kind=int(labels[place])) for place, span in enumerate(spans)
                   if span.kind == NONE and place in reached and labels[place] != NONE]


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_personal_data(docs: DataFrame, text: str = "text", potentials: Potentials | None = None) -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``added_spans``: kind, first character and end (exclusive).

    Spans are ordered by start, then kind.  Null and empty texts have none; repeated rows agree; an empty table
    gives an empty result.  An input column with the name of a result column is replaced.
    """
    potentials = potentials or learn_potentials(docs, text)

    def search(texts: pa.Array) -> dict:
        found, added = [], []
        for text in _clued(texts):
            for rows, spans in zip((found, added), consistent_spans(text, potentials) if text else ([], [])):
                rows.append([{"kind": KINDS[span.kind], "start": span.start, "end": span.end} for span in spans])
        return {"pattern_spans": found, "added_spans": added}

    return add_text_columns(docs, text, search, f"pattern_spans {_SPANS}, added_spans {_SPANS}")


def mask_personal_data(docs: DataFrame, text: str = "text", potentials: Potentials | None = None) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as ``[email]``.

    Overlapping spans become one mask, of the kind that starts first.  Null, empty and clean texts are unchanged.
    """
    potentials = potentials or learn_potentials(docs, text)

    def mask(texts: pa.Array) -> dict:
        masked = []
        for whole, clued in zip(texts.to_pylist(), _clued(texts)):
            found, added = consistent_spans(clued, potentials) if clued else ([], [])
            parts, at = [], 0
            for span in sorted(found + added, key=lambda span: (span.start, span.kind)):
                if span.start >= at:
                    parts += [whole[at:span.start], f"[{KINDS[span.kind]}]"]
                at = max(at, span.end)
            masked.append("".join([*parts, whole[at:]]) if parts else whole)
        return {"_masked": masked}

    return (add_text_columns(docs, text, mask, "_masked string").withColumn(text, F.col("_masked")).drop("_masked")
            .select(*[F.col(f"`{name}`") for name in docs.columns]))
