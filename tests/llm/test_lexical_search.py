"""Ranked search against a plain score of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from caseledger.llm import lexical_search
from caseledger.llm.lexical_search import rank_documents
from caseledger.llm.queries import ranked_documents
from tests.conftest import data_folder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(letter.lower() if "A" <= letter <= "Z" else letter for letter in text or ""))


def plain_ranks(docs, items, most=10):
    counts = [(key, Counter(words_of(text))) for key, text in docs]
    having = Counter(word for _, words in counts for word in words)
    documents, total = sum(bool(words) for _, words in counts), sum(words.total() for _, words in counts)
    found = []
    for item, text in items:
        scored = []
        for key, words in counts:
            length = 25 + 75 * words.total() * documents // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * having[word] + 1)))
                        * (1000000000 * words[word] // (1000 * words[word] + 8 * length)) for word in words_of(text))
            if score > 0:
                scored.append((-score, key is None, key or 0, key))
        found += [(item, rank, key, -score) for rank, (score, _, _, key) in enumerate(sorted(scored, key=lambda one: one[:3])[:most], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("seed", range(3))
def test_made_up_documents(spark, monkeypatch, seed):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 200)
    draw = random.Random(seed)
    names = [f"w{number}" for number in range(40)] + ["É", "Zug", "zug", "a-b"]
    texts = [" ".join(draw.choices(names, k=draw.choice([0, 1, 5, 30, 400]))) for _ in range(300)]
    # Copies, ties, texts without words, repeated rows and null keys.
    docs = list(enumerate(texts + texts[:40] + [None, "", "--", "w1 " * 5000])) + [(7, texts[7]), (None, texts[9]), (None, texts[9])]
    items = [(number, " ".join(draw.choices(names, k=draw.choice([1, 3, 12])))) for number in range(20)]
    items += [(90, None), (91, "unknown"), (92, "w1 w1 w2")]
    found = rank_documents(spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, score string"),
                           spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranks(docs, items)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(none, one).collect() == []
    assert rank_documents(one.withColumnRenamed("item_id", "doc_id"), one.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_benchmark_items(spark, name):
    folder = data_folder(name)
    docs = [tuple(row) for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(row) for row in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, ranked_documents(spark, folder).collect()), key=str) == plain_ranks(docs, items)
