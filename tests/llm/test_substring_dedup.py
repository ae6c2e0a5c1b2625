"""Repeated strings removed, against a search of every string; suffix order against plain sorting."""

from __future__ import annotations

import random

import numpy as np

from caseledger.llm import substring_dedup
from caseledger.llm.substring_dedup import remove_repeats
from caseledger.llm.suffixes import shares_prefix, sort_suffixes


def expected_rows(rows, length):
    first = {}
    texts = [(key, (text or "").encode()) for key, text in rows]
    for key, text in texts:
        for at in range(len(text) - length + 1 if key is not None else 0):
            string = text[at:at + length]
            first[string] = min(key, first.get(string, key))
    found = []
    for key, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - length + 1 if key is not None else 0):
            if first[text[at:at + length]] < key:
                gone[at:at + length] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        found.append((str(key), len(text), int(gone.sum()), spans,
                      bytes(byte for byte, out in zip(text, gone) if not out)))
    return sorted(found)


def made_up_rows(seed):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeßñ", k=draw.randint(1, 8)))
    passages = [" ".join(word() for _ in range(draw.randint(5, 60))) for _ in range(8)]
    texts = []
    for _ in range(60):
        parts = [draw.choice(passages) if draw.random() < 0.4 else " ".join(word() for _ in range(draw.randint(0, 40)))
                 for _ in range(draw.randint(0, 6))]
        texts.append("".join(parts))
    rows = [(draw.randint(-10, 200), text) for text in texts] + [(500 + k, texts[k]) for k in range(6)]
    return rows + [(7, texts[1]), (7, texts[1]), (None, texts[2]), (None, None), (8, None), (9, ""),
                   (600, "ab" * 3000), (601, "ab" * 3001 + texts[3]), (602, "x" * 49), (603, "x" * 50), (604, "x" * 51)]


def test_removed_bytes_equal_a_search_of_every_string(spark, monkeypatch):
    for seed, batch in ((1, 1 << 24), (2, 4000), (3, 500)):
        monkeypatch.setattr(substring_dedup, "BATCH_BYTES", batch)
        monkeypatch.setattr(substring_dedup, "PART_BYTES", max(batch // 4, 1000))
        rows = made_up_rows(seed)
        found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert (sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found)
                == expected_rows(rows, 50))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_order_equals_plain_sorting():
    draw = np.random.default_rng(1)
    for trial in range(150):
        text = draw.integers(65, 66 + draw.integers(0, 4), draw.integers(1, 120)).astype(np.uint8)
        text = np.append(np.tile(text, 1 + 2 * (trial % 3 == 0)), np.uint8(255))
        for depth in (8, 50):
            order = sort_suffixes(text, depth)
            prefixes = [text.tobytes()[at:at + depth] for at in order]
            assert sorted(order.tolist()) == list(range(len(text))) and prefixes == sorted(prefixes)
            assert shares_prefix(text, order, depth).tolist() == [
                at > 0 and len(prefix) == depth and prefix == prefixes[at - 1] for at, prefix in enumerate(prefixes)]
