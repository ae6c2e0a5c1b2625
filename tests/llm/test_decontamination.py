"""Benchmark passages found and removed, against a search of every window."""

from __future__ import annotations

import random
import re

from caseledger.llm import decontamination
from caseledger.llm.decontamination import find_benchmark_text, remove_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def search_windows(text, items, window):
    """Positions of hit words and names of found items, by comparing every window."""
    words, hit, found = words_of(text), set(), set()
    for name, item in items:
        parts = words_of(item)
        size = min(window, len(parts))
        for start in range(len(parts) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == parts[start:start + size]:
                    hit.update(range(at, at + size))
                    found.add("" if name is None else str(name))
    return len(words), sorted(hit), sorted(found)


def made_up_rows(seed):
    draw = random.Random(seed)
    letters = ["a", "B", "b", "ß", "c1", "Ä"]
    text = lambda most: draw.choice([" ", ", ", "\n"]).join(draw.choices(letters, k=draw.randint(0, most)))
    items = [(k, text(9)) for k in range(12)] + [(3, "a b c1 a"), (None, "ß ß b"), (40, None), (41, ""), (42, "!?")]
    docs = [(k, text(60)) for k in range(60)] + [(1, "a b"), (None, None), (61, ""), (62, "a " * 20000)]
    return docs, items


def test_hits_equal_a_search_of_every_window(spark):
    for seed, window in ((1, 4), (2, 3), (3, 6)):
        docs, items = made_up_rows(seed)
        found = find_benchmark_text(spark.createDataFrame(docs[:-1], "doc_id long, text string"),
                                    spark.createDataFrame(items, "item_id long, text string"), window=window)
        actual = sorted((str(r.doc_id), r.n_words, r.hit_words, r["items"]) for r in found.collect())
        assert actual == sorted((str(key), *search_windows(text, items, window)) for key, text in docs[:-1])


def test_empty_tables_clashing_columns_and_long_texts(spark):
    docs, items = made_up_rows(4)
    items = spark.createDataFrame(items, "item_id long, text string")
    odd = spark.createDataFrame([("x", text, 5) for _, text in docs], "n_words string, text string, items int")
    rows = find_benchmark_text(odd, items, window=4).collect()
    assert len(rows) == len(docs) and max(r.n_words for r in rows) == 20000
    assert find_benchmark_text(odd.limit(0), items).count() == 0
    assert all(not r.hit_words for r in find_benchmark_text(odd, items.limit(0)).collect())


def test_removal_cuts_passages_and_drops_covered_documents(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before it, {item.title()}! and all these other words stay here as they were before."),
            (2, item), (3, "clean text"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = remove_benchmark_text(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {
        1: "Before it, ! and all these other words stay here as they were before.", 3: "clean text", 4: None, 5: ""}


def test_removal_does_not_depend_on_the_size_of_the_benchmark(spark, monkeypatch):
    words = [f"w{k}" for k in range(40)]
    items = [(k, " ".join(words[k:k + 12])) for k in range(0, 24, 4)]
    rows = [(1, " ".join(words[:30] + [f"x{k}" for k in range(60)])), (2, " ".join(words[:34] + ["y"] * 20)),
            (3, "clean text"), (4, None), (5, "")]
    docs, items = (spark.createDataFrame(part, "item_id long, text string") for part in (rows, items))
    whole = sorted(remove_benchmark_text(docs, items).collect(), key=str)
    assert sorted(r.item_id for r in whole) == [1, 3, 4, 5]
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20)
    assert sorted(remove_benchmark_text(docs, items).collect(), key=str) == whole
