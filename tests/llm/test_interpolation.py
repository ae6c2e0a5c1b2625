"""Scores of the interpolated model: exact counts, a proper distribution, and gain on unseen text."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseledger.llm import interpolation
from caseledger.llm.interpolation import score_documents
from caseledger.llm.packing import pack, pack_sorted, unpack, unpack_sorted

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


def made_up_rows(seed, rows=300):
    """Texts in which each word is mostly followed by one of two others."""
    draw = random.Random(seed)
    texts = []
    for _ in range(rows):
        word, words = draw.randrange(60), []
        for _ in range(draw.randint(0, 80)):
            words.append(f"W{word}" if draw.random() < 0.9 else f"rare{draw.randrange(5000)}")
            word = (word * 2 + draw.randrange(2)) % 60 if draw.random() < 0.9 else draw.randrange(60)
        texts.append(" ".join(words))
    return list(enumerate(texts)) + [(7, texts[7]), (7, texts[7]), (1000, None), (1001, ""), (None, "w1 w2"),
                                     (1002, "w1 " * 50000)]


@pytest.mark.parametrize("most, gain", [(1 << 20, 0.2), (40, 0.1)])
def test_counts_and_held_out_gain(spark, monkeypatch, most, gain):
    # With few frequent words and pairs, most counts come from the joins, and fewer pairs are told apart.
    monkeypatch.setattr(interpolation, "MOST_WORDS", min(most, interpolation.MOST_WORDS))
    monkeypatch.setattr(interpolation, "MOST_PAIRS", most)
    monkeypatch.setattr(interpolation, "PART_WORDS", 5000)
    rows = made_up_rows(1)
    learned = [text for key, text in rows if key is None or key % 4 != 1]
    counts = Counter(token for text in learned for token in tokens_of(text))
    total, kinds = sum(counts.values()), len(counts)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_documents(docs, F.col("doc_id") % 4 != 1).collect()
    expected = sorted((str(key), len(tokens_of(text)), sum(counts[token] > 0 for token in tokens_of(text)),
                       sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (kinds + 1)))
                           for token in tokens_of(text)))
                      for key, text in rows)
    actual = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.base_score) for r in found)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.allclose([row[3] for row in actual], [row[3] for row in expected])
    assert {r.train_tokens for r in found} == {total}
    unseen = [r for r in found if not r.training]
    assert sum(r.score for r in unseen) > (1 - gain) * sum(r.base_score for r in unseen)
    assert len({r.score for r in found if r.doc_id == 7}) == 1


def test_scores_do_not_depend_on_how_many_words_every_task_knows(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_rows(3), "doc_id long, text string")
    monkeypatch.setattr(interpolation, "PART_WORDS", 5000)
    found = []
    for most in (1 << 19, 40, 0):
        monkeypatch.setattr(interpolation, "MOST_WORDS", most)
        rows = score_documents(docs, F.col("doc_id") % 4 != 1).collect()
        found.append(sorted((str(r.doc_id), r.n_tokens, r.n_known, r.base_score, r.score) for r in rows))
    for other in found[1:]:
        assert [row[:3] for row in other] == [row[:3] for row in found[0]]
        assert np.allclose([row[3:] for row in other], [row[3:] for row in found[0]])


def test_probabilities_of_the_next_word_sum_to_one(spark):
    words = ["a", "b", "c", "d"]
    draw = random.Random(2)
    rows = [(k, " ".join(draw.choices(words, [8, 4, 2, 1], k=12))) for k in range(50)]
    tests = [(1000 + k, " ".join(["b", *last])) for k, last in enumerate([[], *[[word] for word in words]])]
    docs = spark.createDataFrame(rows + tests, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_documents(docs, F.col("doc_id") < 1000).collect()}
    # "b" then the end, and "b x" then the end for every x: all are at most the chance of "b" coming first.
    assert all(score < 0 for score in scores.values())
    assert sum(10 ** scores[1000 + k] for k in range(5)) < 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0
    row = score_documents(docs, F.lit(False)).first()
    assert (row.train_tokens, row.n_known, row.n_tokens) == (0, 0, 3)


def test_packing_round_trip():
    draw = np.random.default_rng(1)
    for most in (1, 300, 1 << 40, (1 << 64) - 1):
        values = draw.integers(0, most, 1000, np.uint64)
        assert (unpack(pack(values)) == values).all()
        assert (unpack_sorted(pack_sorted(np.sort(values))) == np.sort(values)).all()
    assert len(unpack(pack(np.zeros(0, np.uint64)))) == 0


def test_merging_pairs_holds_one_column_at_a_time():
    draw = np.random.default_rng(4)
    rows = []
    for _ in range(10):
        keys = np.unique(np.concatenate([draw.integers(0, 1 << 20, 20000, dtype=np.uint64),
                                         draw.integers(1 << 62, (1 << 62) + (1 << 16), 30000, dtype=np.uint64)]))
        hashed = keys[keys >= 1 << 62]
        rows.append({"keys": keys, "n": keys % np.uint64(7) + np.uint64(1), "partial": keys % np.uint64(2),
                     "before": hashed % np.uint64(97), "after": hashed % np.uint64(89)})
    packed = [{name: (pack_sorted if name == "keys" else pack)(values) for name, values in row.items()} for row in rows]
    tracemalloc.start()
    found = [pack(column) for column in interpolation.merged(
        lambda name: [(unpack_sorted if name == "keys" else unpack)(row[name]) for row in packed])]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 60 * sum(len(row["keys"]) for row in rows)
    keys, times = np.unique(np.concatenate([row["keys"] for row in rows]), return_counts=True)
    hashed = keys[keys >= 1 << 62]
    expected = [keys, times * (keys % np.uint64(7) + np.uint64(1)).astype(np.int64),
                times * (keys % np.uint64(2)).astype(np.int64), hashed % np.uint64(97), hashed % np.uint64(89)]
    assert all((unpack(one) == two).all() for one, two in zip(found, expected, strict=True))


def test_merging_a_part_takes_bounded_memory():
    draw = np.random.default_rng(5)
    # As many different pairs as a part can have, from several tasks.
    columns = {name: [draw.integers(0, 1 << 40, interpolation.PART_WORDS // 8, dtype=np.uint64) for _ in range(8)]
               for name in ("keys", "n", "partial")}
    nothing = [np.zeros(0, np.uint64)]
    tracemalloc.start()
    for _ in interpolation.merged(lambda name: columns.get(name, nothing)):
        pass
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 64 << 20
