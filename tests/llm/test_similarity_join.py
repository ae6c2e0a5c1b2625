"""Links between alike documents, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from caseledger.llm.counting import (COUNTED, FILTER_BYTES, SENT_BYTES, KeyFilter, _filter_places, filter_bits,
                                     repeated_keys)
from caseledger.llm.packing import pack, pack_sorted
from caseledger.llm.similarity_join import SHORTENED, drop_near_copies, first_meetings, prefix, similar_documents, sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    sets = [shingle_set(text) for _, text in rows]
    group = list(range(len(rows)))

    def root(row):
        while group[row] != row:
            row = group[row]
        return row

    for one in range(len(rows)):
        for two in range(one):
            shared = len(sets[one] & sets[two])
            if shared and 100 * shared >= 80 * len(sets[one] | sets[two]):
                group[root(one)] = root(two)
    lowest = {}
    for row, (key, _) in enumerate(rows):
        if key is not None:
            lowest[root(row)] = min(key, lowest.get(root(row), key))
    return sorted((str(key), len(sets[row]), str(lowest.get(root(row)) if sets[row] else key))
                  for row, (key, _) in enumerate(rows))


def made_up_rows(seed):
    draw = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = " ".join(draw.choices(vocabulary, k=40))
    texts = []
    for _ in range(25):
        base = draw.choices(vocabulary, k=draw.randint(3, 120))
        for _ in range(draw.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts.append(" ".join(copy) + draw.choice(["", "", " " + passage]))
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    return rows + [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one TWO"), (905, "one"),
                   (None, texts[0]), (3, texts[3]), (3, "one two three"), (906, "word " * 30000)]


def test_components_equal_a_comparison_of_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == components(rows)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [row for row in made_up_rows(3) if row != (3, "one two three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {}
    for row in similar_documents(docs).collect():
        if row.n_shingles and row.component_id is not None:
            groups.setdefault(row.component_id, set()).add(row.doc_id)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    found = [(row.doc_id, row.text) for row in kept.collect()]
    assert len(found) == len(set(found)) and set(found) <= set(rows)
    with_words = [key for key, text in found if shingle_set(text)]
    assert len(with_words) == len({lowest for _, _, lowest in components(rows)} - {"900", "901", "902"})
    assert {900, 901, 902} <= {key for key, _ in found} and set(groups) <= set(with_words)


def test_sets_without_enough_repeated_tokens_send_none():
    draw = np.random.default_rng(5)
    tokens = np.unique(draw.integers(0, 1 << 63, 400, dtype=np.uint64))
    bits = np.zeros((1, FILTER_BYTES + 1), np.uint8)
    place = _filter_places(tokens[:300] >> SHORTENED, 1)[1]
    np.bitwise_or.at(bits[0], place >> 3, (128 >> (place & 7)).astype(np.uint8))
    assert len(prefix(tokens, KeyFilter(bits), 0, 80)) == 0
    whole = prefix(tokens[:320], KeyFilter(bits), 0, 80)
    assert len(whole) == 320 - 256 + 1 - 20 and np.isin(whole, tokens[:300]).all()


def test_sketches_differ_in_no_more_bits_than_sets_in_tokens():
    draw = np.random.default_rng(6)
    for changed in (0, 1, 40, 900):
        one = np.unique(draw.integers(0, 1 << 63, 1000, dtype=np.uint64))
        two = np.concatenate([one[changed:], draw.integers(0, 1 << 63, changed, dtype=np.uint64)])
        differ = sum(int(bits).bit_count() for bits in (sketch(one) ^ sketch(two)).view(np.uint64))
        assert min(changed, 300) <= differ <= 2 * changed


def test_a_pair_comes_up_once_however_many_tokens_it_shares(spark):
    names = range(1, 7)
    postings = spark.createDataFrame([(name, order, [100 * order + token for token in range(40)]) for name in names for order in (1, 2)],
                                     "name long, order int, tokens array<long>")
    sets = spark.createDataFrame([(name, 200, 200, [0] * 16, [0]) for name in names],
                                 "name long, size long, common long, sketch array<long>, tokens array<long>")
    components = spark.createDataFrame([(2, 1), (1, 1)], "node long, component long")
    found = first_meetings(postings, components, sets, 80).collect()
    assert sorted(map(tuple, found)) == [(one, two, order) for one in names for two in names if one < two and two > 2
                                         for order in (1, 2)]


def test_key_filter_is_sent_in_short_stretches(spark):
    keys = np.sort(np.random.default_rng(6).integers(0, 1 << 40, 5000, dtype=np.uint64))
    counted = spark.createDataFrame([(0, pack_sorted(keys), pack(np.full(len(keys), 2)))], COUNTED)
    assert filter_bits(counted, 1).selectExpr("max(octet_length(bits))").first()[0] <= SENT_BYTES
    found = repeated_keys(counted, 1)
    assert found.has(keys).all()
    assert not found.has(keys + np.uint64(1 << 41)).any()
