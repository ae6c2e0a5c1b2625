"""Licence notices, URL verdicts and graph components, against plain Python."""

from __future__ import annotations

import random
import textwrap

from caseledger.llm import components
from caseledger.llm.components import connected_components
from caseledger.llm.licences import TEMPLATES, find_licences
from caseledger.llm.url_filter import declared_targets, judge_urls
from pyspark.sql import functions as F

RULES = [("block", "bad.example/"), ("allow", "good.bad.example/ok"), ("block", "example.org/x/")]


def test_components_equal_a_search(spark):
    draw = random.Random(3)
    edges = [(draw.randint(1, 90), draw.randint(1, 90)) for _ in range(60)]
    edges += [(k, k + 1) for k in range(200, 280)] + [(300, k) for k in range(301, 400)] + [(5, 5), (None, 3)]
    parent = {}

    def root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for one, two in edges[:-2]:
        one, two = sorted((root(one), root(two)))
        parent[two] = one
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    loops = {one for one, two in edges if one == two} - {r.node for r in found}
    assert {r.node: r.component for r in found} == {node: root(node) for node in parent if node not in loops}
    assert len(found) == len({r.node for r in found})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_that_are_stars_take_one_round(spark, monkeypatch):
    steps, step = [], components._to_smallest
    monkeypatch.setattr(components, "_to_smallest", lambda links: steps.append(1) or step(links))
    found = connected_components(spark.createDataFrame([(1, 2), (1, 3), (5, 4)], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)] and len(steps) == 2


def test_verdicts_follow_rules_then_aliases(spark):
    # Made-up pages.
    page = '<link rel="canonical" href="https://bad.example/a">'
    rows = [
        (1, "http://BAD.example/a", None, "block", "bad.example/"),
        (2, "https://copy.example/a#top", page, "block", None),
        (3, "http://www.copy.example/a.html?utm_source=x", None, "block", None),
        (4, "https://good.bad.example/ok/1", None, "allow", "good.bad.example/ok"),
        (5, "https://other.example/1", '<meta http-equiv="refresh" content="0; url=https://good.bad.example/ok/1">',
         "allow", None),
        (6, "https://notbad.example/a", None, "allow", None),
        (7, "https://m.example.org/x/1", None, "block", "example.org/x/"),
        (8, "https://m.example.org?/x/1", None, "allow", None),
        (9, None, page, "allow", None), (9, None, None, "allow", None), (10, "", None, "allow", None),
        (11, "no address", None, "allow", None), (12, "https://copy.example/a" + "b" * 100000, None, "allow", None),
        # Aliases of an allowed and of a blocked page at once.
        (13, "https://both.example/1", '<link rel="canonical" href="https://good.bad.example/ok/1">', "allow", None),
        (14, "https://both.example/1", page, "allow", None),
    ]
    pages = spark.createDataFrame([row[:3] for row in rows], "page_id long, url string, html string")
    judged = judge_urls(pages.where("page_id < 13").withColumn("rule", F.lit(1)), RULES,
                        targets=declared_targets(F.col("html"), F.col("url"))).collect()
    assert (sorted((r.page_id, r.verdict, r.rule or "") for r in judged)
            == sorted((row[0], row[3], row[4] or "") for row in rows[:-2]))
    joined = judge_urls(pages, RULES, targets=declared_targets(F.col("html"), F.col("url")))
    assert {r.verdict for r in joined.where("page_id > 12").collect()} == {"allow"}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_rules_reach_pages_by_targets_outside_the_table(spark):
    # Made-up pages.
    names = '<link rel="canonical" href="{}">'.format
    rows = [
        (1, "https://one.example/1", names("https://bad.example/unseen"), "block"),
        (2, "http://www.one.example/1/", None, "block"),
        (3, "https://two.example/1", '<meta http-equiv="refresh" content="0; url=https://bad.example/x">', "block"),
        (4, "https://three.example/1", names("https://bad.example/unseen2"), "allow"),
        (5, "https://three.example/1", names("https://good.bad.example/ok/2"), "allow"),
        (6, "https://four.example/1", names("https://fine.example/1"), "allow"),
    ]
    pages = spark.createDataFrame([row[:3] for row in rows], "page_id long, url string, html string")
    judged = judge_urls(pages, RULES, targets=declared_targets(F.col("html"), F.col("url"))).collect()
    assert sorted((r.page_id, r.verdict) for r in judged) == [(row[0], row[3]) for row in rows]


def test_every_form_of_a_declared_address_blocks_its_page(spark):
    # Made-up tags that all lead to a blocked address.
    far = "https://bad.example/x?a=1&b=2"
    tags = [f'<link data-x="{"y" * 5000}" rel="canonical" href="{far}">', "<link rel=canonical href=//bad.example/x>",
            '<link rel="alternate canonical" href="https://bad.example/x?a=1&amp;b=2">', f"<LINK HREF='{far}' REL='Canonical'/>",
            '<link rel="canonical" href="https://fine.example/"><meta http-equiv=refresh content="0;url=https://bad.example/x">',
            """<meta content='3; URL="https://bad.example/x"' http-equiv='refresh'>""",
            '<meta http-equiv="refresh" content="0; url=\'https://bad.example/x\'">']
    pages = [(number, f"https://page{number}.example/", tag) for number, tag in enumerate(tags)]
    # Relative addresses lead to a page of the same host, which is canonical for a blocked one.
    pages += [(20, "https://own.example/deep/a?q", '<link rel="canonical" href="./b">'),
              (21, "https://own.example/deep/b", f'<link rel="canonical" href="{far}">'),
              (22, "https://own.example/other", '<link rel="canonical" href="/deep/b">')]
    clean = [(30, "https://clean.example/", '<link rel="stylesheet" href="https://bad.example/x"><meta name="refresh" content="url=https://bad.example/x">'),
             (31, "https://clean2.example/", '<link rel="canonical" href="mailto:a@bad.example">')]
    frame = spark.createDataFrame(pages + clean, "page_id long, url string, html string")
    judged = {row.page_id: row.verdict for row in judge_urls(
        frame, RULES, targets=declared_targets(F.col("html"), F.col("url"))).collect()}
    assert judged == {page[0]: "block" for page in pages} | {page[0]: "allow" for page in clean}


def test_notices_are_found_by_likeness(spark):
    rows = [
        (1, "Some text.\nLicensed under the Apache License, Version 2.0.\nMore text here."),
        (2, "this WORK is licensed under the gnu general public license version 3"),
        (3, "Licensed under\nCC BY-NC 4.0."),
        (4, "He was licensed under the rules of the apache people in 2.0 ways"), (5, None), (6, ""), (6, ""),
        (None, "word " * 100000 + "\nReleased under the MIT License."),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("licences", F.lit("clash"))
    found = {r.doc_id: [(n.licence, n.line) for n in r.licences] for r in find_licences(docs).collect()}
    assert found == {1: [("Apache-2.0", 2)], 2: [("GPL-3.0", 1)], 3: [("CC-BY-NC-4.0", 2), ("CC-BY-NC-4.0", 0)],
                     4: [], 5: [], 6: [], None: [("MIT", 2)]}
    assert find_licences(docs.limit(0)).count() == 0


def test_notices_within_longer_texts_are_found(spark):
    filler = " ".join(f"word{k}" for k in range(300))
    long = [(name, notice) for name, notice in TEMPLATES if len(notice) > 120]
    rows = [(k, f"{filler}\n{textwrap.fill(notice, 50, initial_indent=' * ', subsequent_indent=' * ')}\n{filler}")
            for k, (_, notice) in enumerate(long)]
    rows += [(100 + k, f"{filler} {notice} {filler}") for k, (_, notice) in enumerate(TEMPLATES)]
    isc = dict(long)["ISC"]
    rows += [(90, f"{filler} {isc} {filler}\n{filler} {TEMPLATES[3][1]} {isc}"), (91, filler)]
    found = {r.doc_id: [(n.licence, n.line) for n in r.licences]
             for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == ({k: [(name, 2)] for k, (name, _) in enumerate(long)}
                     | {100 + k: [(name, 1)] for k, (name, _) in enumerate(TEMPLATES)}
                     | {90: [("ISC", 1), ("MIT", 2), ("ISC", 2)], 91: []})


def test_versions_and_kinds_of_a_licence_are_told_apart(spark):
    gnu = ("This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} Public\n"
           "License as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) "
           "any later version.")
    conditions = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
                  "that the following conditions are met:\n1. Redistributions of source code must retain the above notice.\n"
                  "2. Redistributions in binary form must reproduce the above notice.\n")
    third = ("3. Neither the name of the University nor the names of its contributors\nmay be used to endorse or promote "
             "products derived from this software\nwithout specific prior written permission.\n")
    cases = [
        ("This work is licensed under the GNU Lesser General Public License, version 2.1.", {"LGPL-2.1"}),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.", set()),
        ("This work is licensed under the GNU General Public License, version 1.", set()),
        ("Licensed under CC BY 3.0.", set()), ("Licensed under CC BY 4.0.", {"CC-BY-4.0"}),
        ("Licensed under the BSD 2-Clause License.", set()),
        ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", {"CC-BY-ND-4.0"}),
        (conditions, {"BSD"}), (conditions + third, {"BSD", "BSD-3-Clause"}),
        (gnu.format("program", "General", "3"), {"GPL-3.0"}), (gnu.format("program", "General", "2"), {"GPL-2.0"}),
        (gnu.format("program", "General", "1"), set()), (gnu.format("library", "Library General", "2"), {"LGPL-2.0"}),
        (gnu.format("library", "Lesser General", "2.1"), {"LGPL-2.1"}),
        (gnu.format("library", "Lesser General", "3"), {"LGPL-3.0"}),
        (gnu.format("program", "Affero General", "3"), {"AGPL-3.0"}),
    ]
    filler = " ".join(f"word{k}" for k in range(200))
    rows = [(k, text) for k, (text, _) in enumerate(cases)]
    rows += [(100 + k, f"{filler}\n{text}\n{filler}") for k, (text, _) in enumerate(cases)]
    found = {row.doc_id: {notice.licence for notice in row.licences}
             for row in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {start + k: licences for start in (0, 100) for k, (_, licences) in enumerate(cases)}
