"""Byte-pair encoding of texts, and decoding.

A text is split into pieces, and each piece starts as its bytes.  A fold over the piece, built of Spark's higher-order
functions, joins again and again the two neighbours whose union has the lowest rank in the vocabulary, until no union is
in it.  The ranks stand in the plan as one literal, a hash table of pairs.

Few pieces make up most of a corpus.  The most frequent ones, a fixed number at most, are counted over all texts, folded
once and sent to all tasks as a few packed arrays.  Tasks look them up as they split texts.  All others are folded where
they stand, with the same result.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.llm.columns import add_text_columns, least_count
from caseledger.session import run_folder

#: How texts are split: English endings, words, numbers and other runs with the space before them, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Most pieces that are folded in advance, and how many of them by one task.
FREQUENT = 1 << 20
FOLDED_TOGETHER = 1 << 14
#: Bytes of the longest piece that is folded in advance.
LONGEST = 64
_RANKS = 1 << 16
#: The table of pairs has this many slots, and a pair stands in one of two: a slot for each pair of factors.
_SLOTS = 262_139
_FACTORS = ((40_507, 60_493), (1_000_003, 7_919))
#: A token of a fold is a number: the rank of its union with the next token, above its first byte's place in the piece,
#: above its own rank.  So the least number is the first of the lowest unions.
_UNION_BITS, _PLACE_BITS = 46, 16
_NO_UNION = _RANKS << _UNION_BITS
_END = 256


def read_vocabulary(path: str) -> dict[bytes, int]:
    """The tokens of a file whose lines hold a token in base64 and its rank, which is also its id.

    Every single byte must be a token.  Ranks must lie below 65,536.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    if not all(bytes([byte]) in ranks for byte in range(256)) or max(ranks.values()) >= _RANKS:
        raise ValueError(f"not a byte-level vocabulary of less than 65,536 ranks: {path}")
    return ranks


def _constant(values: list, kind: str) -> Column:
    """A lookup table as one constant, which the optimizer evaluates once for a plan."""
    return F.from_json(F.lit(json.dumps({"values": values}, separators=(",", ":"))), f"values {kind}")["values"]


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def two_choice_table(entries: Iterable, size: int, slots: Callable) -> list:
    """A table of ``size`` slots that holds every entry in one of the two that ``slots`` gives for it.

    Less than half of the slots can be filled.
    """
    table = [None] * size
    for entry in entries:
        slot = slots(entry)[0]
        for _ in range(size):
            entry, table[slot] = table[slot], entry
            if entry is None:
                break
            slot = sum(slots(entry)) - slot  # what stood here moves to its other slot
        else:
            raise ValueError("the table is too small")
    return table


def _pair_table(ranks: dict[bytes, int]) -> list[int]:
    """For each pair of tokens whose union is a token: ``pair * 65536 + rank of the union``."""
    def slots(entry: int) -> tuple[int, ...]:
        one, two = divmod(entry // _RANKS, _RANKS)
        return tuple((one * first ^ two * second) % _SLOTS for first, second in _FACTORS)

    pairs = ((ranks.get(token[:cut]), ranks.get(token[cut:]), rank)
             for token, rank in ranks.items() for cut in range(1, len(token)))
    return two_choice_table([(one * _RANKS + two) * _RANKS + rank for one, two, rank in pairs
                             if one is not None and two is not None], _SLOTS, slots)


def _first_tokens(ranks: dict[bytes, int]) -> list[int]:
    """The token that each byte starts as, by the byte and the next one, or ``_END``."""
    single = [bytes([byte]) for byte in range(256)]
    return [((ranks.get(one + two, _RANKS) if two else _RANKS) << _UNION_BITS) + ranks[one]
            for one in single for two in [*single, b""]]


def _joined_rank(table: Column, one: Column, two: Column) -> Column:
    """The rank of two neighbours' union, or null."""
    pair = (one * _RANKS + two) * _RANKS

    def entry(first: int, second: int) -> Column:
        return F.get(table, ((one * first).bitwiseXOR(two * second) % _SLOTS).cast("int"))

    def rank(found: Column) -> Column:
        return F.when(found.between(pair, pair + _RANKS - 1), found - pair)

    # A pair only stands in its second slot if another one took the first.
    return _given(entry(*_FACTORS[0]), lambda found: F.when(
        found.isNotNull(), F.coalesce(rank(found), _given(entry(*_FACTORS[1]), rank))))


def _fold(pairs: Column, firsts: Column, piece: Column) -> Column:
    """The token ids (array<int>) of one piece of text."""
    def own_rank(token: Column) -> Column:
        return token.bitwiseAND(F.lit(_RANKS - 1))

    def union(one: Column, two: Column) -> Column:
        return F.shiftleft(F.coalesce(_joined_rank(pairs, one, two), F.lit(_RANKS)), _UNION_BITS)

    def join(tokens: Column, _: Column) -> Column:
        return _given(F.array_min(tokens), lambda least: F.when(least >= _NO_UNION, tokens).otherwise(
            _given(F.array_position(tokens, least).cast("int"), lambda at: joined(tokens, least, at))))

    def joined(tokens: Column, least: Column, at: Column) -> Column:
        rank = F.shiftright(least, _UNION_BITS)
        place = least.bitwiseAND(F.lit((1 << _UNION_BITS) - _RANKS))
        new = _given(own_rank(F.get(tokens, at + 1)), lambda following: union(rank, following)) + place + rank
        before = _given(F.get(tokens, at - 2), lambda token: union(own_rank(token), rank)
                        + token.bitwiseAND(F.lit((1 << _UNION_BITS) - 1)))
        rest = F.slice(tokens, at + 2, F.size(tokens))
        return F.when(at == 1, F.concat(F.array(new), rest)).otherwise(
            F.concat(F.slice(tokens, F.lit(1), at - 2), F.array(before, new), rest))

    letters = F.decode(F.encode(piece, "UTF-8"), "ISO-8859-1")  # one character for each byte
    start = _given(F.transform(F.split(letters, ""), F.ascii), lambda codes: F.transform(codes, lambda code, place: (
        F.get(firsts, code * (_END + 1) + F.coalesce(F.get(codes, place + 1), F.lit(_END)))
        + F.shiftleft(place.cast("bigint"), _PLACE_BITS))))
    return F.aggregate(F.sequence(F.lit(2), F.octet_length(piece)), start, join,
                       lambda tokens: F.transform(tokens, lambda token: own_rank(token).cast("int")))


def _fold_all(ranks: dict[bytes, int], pieces: Column) -> Column:
    """The token ids of each of an array of pieces."""
    tables = F.struct(_constant(_pair_table(ranks), "array<bigint>").alias("pairs"),
                      _constant(_first_tokens(ranks), "array<bigint>").alias("firsts"))
    return _given(tables, lambda tables: F.transform(
        pieces, lambda piece: _fold(tables["pairs"], tables["firsts"], piece)))


def _offsets(lists: pa.ListArray) -> np.ndarray:
    """Where each list begins among the values of all, and where the last one ends; null counts as empty."""
    return np.cumsum([0, *pc.fill_null(lists.value_lengths(), 0).to_pylist()])


@dataclass
class KnownPieces:
    """Pieces with their tokens, which stand one after another: those of a piece from its offset to the next one."""

    pieces: pa.Array
    offsets: np.ndarray
    tokens: np.ndarray

    @cached_property
    def places(self) -> dict[str, int]:
        """The number of each piece; every Python worker makes this once for itself."""
        return dict(zip(self.pieces.to_pylist(), range(len(self.pieces))))

    def tokens_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of some pieces, one after another, and where those of each end; place -1 has none."""
        starts = self.offsets[places]
        sizes = np.where(places < 0, 0, self.offsets[places + 1] - starts)
        ends = np.cumsum(sizes)
        return self.tokens[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())], ends


def _frequent_pieces(docs: DataFrame, text: str, ranks: dict[bytes, int], most: int) -> KnownPieces:
    """The most frequent pieces of all texts, at most ``most``; none that occurs once."""
    # ``(?U)`` makes ``\s`` mean white space of every script.
    pieces = docs.select(F.explode(F.regexp_extract_all(f"`{text}`", F.lit(f"(?U){SPLIT}"), F.lit(0))).alias("piece"))
    folder = run_folder(docs.sparkSession, "pieces")
    (pieces.where(F.octet_length("piece") <= LONGEST).groupBy("piece").agg(F.count("*").alias("n")).where("n > 1")
     .write.parquet(folder))
    counted = docs.sparkSession.read.parquet(folder)
    top = counted.where(F.col("n") >= least_count(counted, most)).select("piece")
    found = (top.repartition(most // FOLDED_TOGETHER + 1, "piece")
             .select("piece", _fold_all(ranks, F.array("piece"))[0].alias("ids")).toArrow())
    ids = found["ids"].combine_chunks()
    return KnownPieces(found["piece"].combine_chunks(), _offsets(ids), ids.flatten().to_numpy().astype(np.uint16))


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", tokens: str = "tokens",
                 frequent: int = FREQUENT, keep_text: bool = True) -> DataFrame:
    """``docs`` with the column ``tokens`` (array<int>): the token ids of each text.

    Null and empty texts have none.  Rows are handled one by one, so repeated rows and null keys stay, and an empty table
    gives an empty result.  A column that has the name of the new one is replaced.  Without ``keep_text`` the text is left
    out.  A single run of letters or signs takes time that grows with the square of its length.
    """
    known = docs.sparkSession.sparkContext.broadcast(_frequent_pieces(docs, text, ranks, frequent))
    runs, others = _free_name(docs, "runs"), _free_name(docs, "others")

    def split(texts: pa.Array) -> dict:
        """Each text as pieces that aren't known, and before, between and after them the tokens of known ones."""
        find, place = regex.compile(SPLIT).findall, known.value.places.get
        places, unknown = [np.zeros(0, np.int64)], []
        for whole in texts.to_pylist():
            found = find(whole or "")
            places.append(np.fromiter(map(place, found, repeat(-1)), np.int64, len(found)))
            unknown.append([found[at] for at in np.flatnonzero(places[-1] < 0).tolist()])
        pieces = np.cumsum([len(part) for part in places])
        places = np.concatenate(places)
        tokens, ends = known.value.tokens_of(places)
        # A run of tokens ends at each unknown piece and at the end of each text.
        run_ends = np.sort(np.concatenate([ends[places < 0], np.concatenate([[0], ends])[pieces]]))
        every_run = pa.ListArray.from_arrays(pa.array(run_ends, pa.int32()), pa.array(tokens, pa.int32()))
        text_ends = np.cumsum([0, *[len(part) + 1 for part in unknown]])
        return {runs: pa.ListArray.from_arrays(pa.array(text_ends, pa.int32()), every_run), others: unknown}

    parts = add_text_columns(docs, text, split, f"`{runs}` array<array<int>>, `{others}` array<string>", keep_text)
    joined = F.zip_with(runs, _fold_all(ranks, F.col(others)), lambda run, ids: F.concat(
        run, F.coalesce(ids, F.array().cast("array<int>"))))
    return parts.withColumn(tokens, F.flatten(joined)).drop(runs, others)


def decode_tokens(ranks: dict[bytes, int], tokens: Column) -> Column:
    """The bytes that token ids stand for, joined."""
    texts = [b""] * _RANKS
    for token, rank in ranks.items():
        texts[rank] = token
    known = pa.array(texts, pa.binary())

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        parts = pa.ListArray.from_arrays(pa.array(_offsets(ids), pa.int32()), known.take(ids.flatten()))
        return pc.if_else(ids.is_valid(), pc.binary_join(parts, b""), pa.scalar(None, pa.binary()))

    return decode(tokens)
