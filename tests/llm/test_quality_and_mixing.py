"""Quality measures and verdicts, budgets met exactly, and the corpus pipeline on odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from caseledger.llm.host_quality import judge_documents, keep_good_documents
from caseledger.llm.mixing import fit_budget, mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[at:at + 3]) for at in range(len(words) - 2))
    repeated = {at + k for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def made_up_rows(seed):
    draw = random.Random(seed)
    pieces = ["ab", "Öl", "x", "#", "\n", "|", "same line\n", "cd ef gh ", "\t"]
    rows = [(k, f"host{k % 3}", " ".join(draw.choices(pieces, k=draw.randint(0, 150)))) for k in range(80)]
    return rows + [(80, None, "a b c " * 30000), (81, None, None), (82, "host1", ""), (82, "host1", ""),
                   (None, "host9", "clean words " + " ".join(f"w{k}" for k in range(80)))]


def test_measures_equal_a_plain_count(spark):
    rows = made_up_rows(1)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("kept", F.lit("clash"))
    found = judge_documents(docs).collect()
    assert (sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
                   for r in found) == sorted((str(key), *measures(text)) for key, _, text in rows))
    for row in found:
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.base_failed and row.kept)
    assert [r.kept for r in found if r.doc_id is None] == [True]
    assert keep_good_documents(docs).columns == docs.columns
    assert judge_documents(docs.limit(0)).count() == 0


def test_hosts_with_many_failures_are_held_to_half_the_limits(spark):
    # Made-up documents: one word in fifteen of the first text is a symbol, within the limit but over half of it.
    near = " ".join(f"w{k}" if k % 15 else "#" for k in range(90))
    clean = " ".join(f"w{k}" for k in range(90))
    rows = ([("bad", "short")] * 60 + [("bad", near), ("bad", clean)] + [("good", near)] + [("good", clean)] * 60)
    found = judge_documents(spark.createDataFrame(rows, "source string, text string")).where("NOT base_failed")
    verdicts = {(r.source, r.text == near): r.kept for r in found.collect()}
    assert verdicts == {("bad", True): False, ("bad", False): True, ("good", True): True, ("good", False): True}


def test_capitals_are_a_share_of_the_letters_of_every_script(spark):
    # Made-up documents, each with one acronym in Latin letters.
    words = {"ru": "слово", "el": "λέξη", "ar": "كلمة", "de": "wört", "got": "𐌰𐌱", "RU": "СЛОВО"}
    rows = [(name, " ".join(["NATO", *[f"{word}{k}" for k in range(80)]])) for name, word in words.items()]
    found = judge_documents(spark.createDataFrame(rows, "source string, text string")).collect()
    texts = dict(rows)
    assert ({r.source: (r.n_capitals, r.n_letters) for r in found}
            == {name: (sum(map(str.isupper, text)), sum(map(str.isalpha, text))) for name, text in texts.items()})
    assert {r.source for r in found if r.kept} == set(words) - {"RU"}


def test_budgets_are_met_exactly_where_lengths_allow():
    draw = np.random.default_rng(4)
    for _ in range(200):
        lengths = np.unique(draw.integers(1, 60, draw.integers(1, 12)))
        counts = draw.integers(1, 6, len(lengths))
        budget = int(draw.integers(0, (lengths * counts).sum() + 1))
        taken = fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert 0 <= budget - (taken * lengths).sum() < 60


def test_sources_meet_their_targets(spark):
    draw = random.Random(5)
    rows = [(k, draw.choice(["a", "b", "c", "d", None]), "w " * draw.choice([3, 50, 50, 50, 700])) for k in range(900)]
    rows += [(900, "a", None), (901, "e", ""), (None, "b", "w w"), (5, "a", "w " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mix_sources(docs).toPandas()
    again = mix_sources(docs.repartition(7)).toPandas()
    one, two = (part[["doc_id", "size", "copies"]].fillna(-1).sort_values(["doc_id", "size"]) for part in (mixed, again))
    assert one.values.tolist() == two.values.tolist()
    assert len(mixed) == len(rows) and mixed["copies"].max() <= 2 and not mixed.loc[mixed["size"] == 0, "copies"].any()
    for _, part in mixed.groupby("source", dropna=False):
        assert abs((part["size"] * part["copies"]).sum() - part["target"].iloc[0]) < 700
        assert part["target"].iloc[0] <= 2 * part["source_size"].iloc[0]
    targets = mixed.drop_duplicates("source")["target"].sum()
    assert abs(targets - 1.5 * mixed["size"].sum()) < 1e-6 * targets
    assert mix_sources(docs.limit(0)).count() == 0


def test_every_stage_takes_odd_rows(spark, tmp_path):
    rows = made_up_rows(6) + [(500 + k, "host5", " ".join(f"v{k % 4}x{n}" for n in range(80))) for k in range(12)]
    docs = (spark.createDataFrame(rows, "doc_id long, source string, text string")
            .withColumns({"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    item = " ".join(f"v1x{n}" for n in range(5, 20))
    items = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    read = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, read.limit(0), str(tmp_path)).count() == 0, name
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, read, str(tmp_path)).columns == read.columns, name
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= {500, 501, 502, 503, None} and mixed
    assert all("v1x5 v1x6" not in r.text and r.n_chars == len(r.text) for r in mixed)
