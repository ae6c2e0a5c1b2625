"""Finding and removing passages of benchmark items in training documents.

The normalised items form a generalised suffix automaton.  Training words are streamed through it,
which gives the longest run shared with any item at every word.  Only stretches whose neighbouring
words also neighbour in an item are streamed: elsewhere no shared run reaches the shortest window.

The benchmark is a stated query set that every task holds in memory.  Its size is checked: beyond
``BLOCK_WORDS`` it is dealt into blocks, and the documents are read against one block after another.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.llm.automaton import SuffixAutomaton
from caseledger.llm.columns import add_text_columns
from caseledger.llm.words import ALPHANUMERIC, Words, split_words, text_bytes

WINDOW = 10
BLOCK_WORDS = 1_000_000
#: A document is dropped if more than this share of its words lies in shared passages.
MOST_COVERED = 0.5

_ready: dict[str, tuple[SuffixAutomaton, np.ndarray]] = {}


def _pairs(keys: np.ndarray) -> np.ndarray:
    return keys[:-1] * np.uint64(3) + keys[1:]


def _automaton(block, window: int) -> tuple[SuffixAutomaton, np.ndarray]:
    """The automaton of a broadcast block and its neighbouring pairs of words, built once per process."""
    name, items = block.value
    if name not in _ready:
        _ready.clear()
        pairs = [np.zeros(0, np.uint64), *(_pairs(keys) for _, keys in items)]
        _ready[name] = SuffixAutomaton(items, window), np.unique(np.concatenate(pairs))
    return _ready[name]


def _blocks(items: DataFrame, key: str, text: str) -> list:
    """Broadcast blocks of (item name, word keys), each of bounded size."""
    named = items.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"), F.col(text).alias("text"))
    size = named.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first().n // (4 * BLOCK_WORDS) + 1
    context = items.sparkSession.sparkContext
    blocks = []
    for block in range(size):
        part = named.where(F.pmod(F.xxhash64("text"), F.lit(size)) == block).toArrow()
        texts = pa.array(part["text"].to_pylist(), pa.string())
        data, offsets = text_bytes(texts)
        words = split_words(data, offsets, ALPHANUMERIC)
        cuts = np.searchsorted(words.row, np.arange(len(texts) + 1))
        named_keys = [(name, words.key[cuts[row]:cuts[row + 1]]) for row, name in enumerate(part["name"].to_pylist())]
        blocks.append(context.broadcast((uuid.uuid4().hex, named_keys)))
    return blocks


def _hits(words: Words, automaton: SuffixAutomaton, pairs: np.ndarray) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words lie inside an occurring window, and the items found in each row."""
    hit = np.zeros(len(words.key), bool)
    found: dict[int, set[str]] = {}
    if not len(words.key):
        return hit, found
    near = np.zeros(len(words.key), bool)  # whether a word and the next one neighbour in an item
    if len(pairs):
        own = _pairs(words.key)
        near[:-1] = ((pairs[np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)] == own)
                     & (words.row[:-1] == words.row[1:]))
    first = np.flatnonzero(np.concatenate([[True], ~near[:-1]]))
    last = np.flatnonzero(~near) + 1
    long = last - first >= automaton.shortest
    for begin, end in zip(first[long].tolist(), last[long].tolist()):
        names: set[str] = set()
        for start, stop in automaton.match(words.key[begin:end].tolist(), names):
            hit[begin + start:begin + stop] = True
        if names:
            found.setdefault(int(words.row[begin]), set()).update(names)
    return hit, found


def _hit_places(words: Words, hit: np.ndarray, rows: int) -> list:
    """For each row, the positions of its hit words."""
    places = [[]] * rows
    for row in np.unique(words.row[hit]).tolist():
        low, high = np.searchsorted(words.row, [row, row + 1])
        places[row] = np.flatnonzero(hit[low:high])
    return places


def find_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                        item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (positions of words in shared windows) and ``items`` (found names).

    A window is ``window`` consecutive words of an item, or a whole item with fewer words.  Null and empty texts
    have no words; null and empty items have no windows; repeated items count once.  An empty table of documents
    or items gives no hits.  An input column with the name of a result column is replaced.
    """
    blocks = _blocks(items, item_key, item_text)
    for place, block in enumerate(blocks):
        def search(texts: pa.Array, block=block, place=place) -> dict:
            words = split_words(*text_bytes(texts), ALPHANUMERIC)
            hit, found = _hits(words, *_automaton(block, window))
            return {"n_words": np.bincount(words.row, minlength=len(texts)),
                    f"_hit{place}": _hit_places(words, hit, len(texts)),
                    f"_items{place}": [sorted(found.get(row, ())) for row in range(len(texts))]}

        docs = add_text_columns(docs, text, search,
                                f"n_words bigint, _hit{place} array<int>, _items{place} array<string>")
    for name, part in (("hit_words", "_hit"), ("items", "_items")):
        parts = [f"{part}{place}" for place in range(len(blocks))]
        whole = F.array_distinct(F.concat(*parts)) if len(parts) > 1 else F.col(parts[0])
        docs = docs.withColumn(name, whole).drop(*parts)
    return docs


def remove_benchmark_text(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                          item_text: str = "text", window: int = WINDOW,
                          most_covered: float = MOST_COVERED) -> DataFrame:
    """``docs`` without shared passages; a document mostly made of them is dropped.

    A passage is cut from its first to its last word, once all blocks of the benchmark were searched for.  Documents
    without a shared window are unchanged, null and empty texts among them.
    """
    columns = docs.columns
    *earlier, last = _blocks(items, item_key, item_text)
    hits = tuple(f"_hit{place}" for place in range(len(earlier)))
    for name, block in zip(hits, earlier):
        def search(texts: pa.Array, name=name, block=block) -> dict:
            words = split_words(*text_bytes(texts), ALPHANUMERIC)
            return {name: _hit_places(words, _hits(words, *_automaton(block, window))[0], len(texts))}

        docs = add_text_columns(docs, text, search, f"{name} array<int>")

    def clean(texts: pa.Array, *found: pa.Array) -> dict:
        data, offsets = text_bytes(texts)
        words = split_words(data, offsets, ALPHANUMERIC)
        hit = _hits(words, *_automaton(last, window))[0]
        firsts = np.searchsorted(words.row, np.arange(len(texts)))
        for places in found:
            hit[np.repeat(firsts, places.value_lengths()) + places.flatten().to_numpy()] = True
        cleaned, covered = texts.to_pylist(), np.zeros(len(texts))
        for row in np.unique(words.row[hit]).tolist():
            low, high = np.searchsorted(words.row, [row, row + 1])
            marks = np.flatnonzero(np.diff(np.concatenate([[0], hit[low:high], [0]])))
            kept, at = [], offsets[row]
            for begin, end in zip(marks[::2] + low, marks[1::2] + low - 1):
                kept.append(data[at:words.start[begin]])
                at = words.end[end]
            cleaned[row] = np.concatenate([*kept, data[at:offsets[row + 1]]]).tobytes().decode()
            covered[row] = hit[low:high].mean()
        return {"_cleaned": cleaned, "_covered": covered}

    return (add_text_columns(docs, text, clean, "_cleaned string, _covered double", beside=hits)
            .where(F.col("_covered") <= most_covered).withColumn(text, F.col("_cleaned"))
            .select(*[F.col(f"`{name}`") for name in columns]))
