"""Licence notices in documents, found by their likeness to templates.

Every line, and the text as a whole, is compared with the templates by the Dice coefficient of their
word bigrams: twice the bigrams they share, over the sum of both numbers.  It can only be high if
the numbers are close, so most lines meet no template at all, and the others only those of a like size.

Notices are also wrapped over several lines of a longer text, or stand within a longer line.  So runs of
words are compared, too, across line ends.  The likeliest run begins and ends with bigrams of its
template, and most of the template's bigrams lie in it; only such runs are tried.

Versions and kinds of a licence differ in a word or two, so likeness alone can't tell them apart.  A text must also
have the numbers of its template, and name the same kind of GNU licence.  A version without a template isn't reported.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIKENESS = 0.8

#: Common notices by licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    # All BSD licences begin alike; the third clause tells one of them.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International "
                     "License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

#: The notice that files under a GNU licence begin with.
GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
              "Public License as published by the Free Software Foundation, either version {} of the License, or (at "
              "your option) any later version.")
TEMPLATES += [(licence, GNU_HEADER.format(kind, version)) for licence, kind, version in [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]]


_NOTICES = "array<struct<likeness:double,licence:string,line:int>>"
_RUNS = "array<struct<likeness:double,licence:string,start:int,end:int,line:int,last:int>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _bigrams(words: Column) -> Column:
    pairs = F.size(words) - 1
    return F.zip_with(F.slice(words, F.lit(1), pairs), F.slice(words, F.lit(2), pairs),
                      lambda one, two: F.concat_ws(" ", one, two))


def _telling(words: list[str]) -> list[str]:
    """What a text must have of a notice: its numbers, but for a final 0 as in 2.0, and the kind of GNU licence."""
    before = ["", *words]
    numbers = {word for last, word in zip(before, words) if word.isdigit() and not (word == "0" and last.isdigit())}
    return sorted(numbers | {f"gnu {word}" for last, word in zip(before, words) if last == "gnu"})


def _likeness(notice: Column, pairs: Column, least: float) -> Column:
    """The Dice coefficient of a notice and different bigrams, or 0 if these lack what tells the notice from others."""
    alike = 2 * F.size(F.array_intersect(notice["pairs"], pairs)) / (F.size(notice["pairs"]) + F.size(pairs))

    def told(pairs: Column) -> Column:
        return _with(F.concat(F.lit(" "), F.concat_ws(" ", pairs), F.lit(" ")), lambda text: F.forall(
            notice["telling"], lambda part: F.contains(text, F.concat(F.lit(" "), part, F.lit(" ")))))

    return _with(alike, lambda alike: F.when((alike >= least) & told(pairs), alike).otherwise(0.0))


def _anchors(known: list[tuple[str, list[str], int, list[str]]], low: float) -> str:
    """A pattern that fits every text, in small letters, with a share ``low`` of some template's bigrams.

    Such a text has at least one of any choice of bigrams that is larger than the rest; the longest are rarest.
    """
    chosen = {pair for _, pairs, *_ in known
              for pair in sorted(pairs, key=len, reverse=True)[:len(pairs) - ceil(len(pairs) * low) + 1]}
    return f"(?<![a-z0-9])(?:{'|'.join(sorted(chosen)).replace(' ', '[^a-z0-9]+')})(?![a-z0-9])"


def _likely_runs(text: Column, known: list[tuple[str, list[str], int, list[str]]], likeness: float) -> Column:
    """Runs of words that are like a template: likeness, licence, first and last line; of runs that overlap, the best."""
    low, high = likeness / (2 - likeness), (2 - likeness) / likeness
    table = F.array(*[F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, pairs)).alias("pairs"),
                               F.lit(ceil(len(pairs) * low)).alias("fewest"), F.lit(floor(size * high)).alias("most"),
                               F.array(*map(F.lit, telling)).cast("array<string>").alias("telling"))
                      for name, pairs, size, telling in known])
    words = F.flatten(F.transform(F.split(text, "\n"), lambda line, at: F.transform(
        F.filter(F.split(F.lower(line), "[^a-z0-9]+"), lambda word: word != ""),
        lambda word: F.struct(word.alias("word"), (at + 1).alias("line")))))

    def neighbours(words: Column) -> Column:
        return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                          F.slice(words, F.lit(2), F.size(words)), lambda one, two: F.struct(
                              F.concat_ws(" ", one["word"], two["word"]).alias("pair"), one["line"].alias("line"),
                              two["line"].alias("last")))

    def runs(pairs: Column, notice: Column, hits: Column) -> Column:
        def rate(one: Column, two: Column) -> Column:
            run = F.array_distinct(F.slice(pairs, one["at"] + 1, two["at"] - one["at"] + 1)["pair"])
            return _with(run, lambda run: F.struct(
                _likeness(notice, run, likeness).alias("likeness"), notice["licence"].alias("licence"), (-one["at"]).alias("start"),
                two["at"].alias("end"), one["line"].alias("line"), two["last"].alias("last")))

        return F.transform(hits, lambda one, place: F.array_max(F.transform(
            F.filter(F.slice(hits, place + notice["fewest"], notice["most"]),
                     lambda two: two["at"] - one["at"] < notice["most"]), lambda two: rate(one, two))))

    def search(pairs: Column) -> Column:
        every = sorted({pair for _, pairs, *_ in known for pair in pairs})
        placed = F.transform(pairs, lambda pair, at: F.struct(
            at.alias("at"), pair["pair"].alias("pair"), pair["line"].alias("line"), pair["last"].alias("last")))
        return _with(F.filter(placed, lambda hit: hit["pair"].isin(every)), lambda hits: F.flatten(F.transform(
            table, lambda notice: _with(F.filter(hits, lambda hit: F.array_contains(notice["pairs"], hit["pair"])),
                                        lambda own: runs(pairs, notice, own)))))

    likely = F.filter(_with(_with(words, neighbours), search), lambda run: run["likeness"] >= likeness)
    return F.aggregate(F.sort_array(likely, asc=False), F.array().cast(_RUNS), lambda kept, run: F.when(
        F.exists(kept, lambda other: (-other["start"] <= run["end"]) & (-run["start"] <= other["end"])), kept)
        .otherwise(F.concat(kept, F.array(run))))


def find_licences(docs: DataFrame, text: str = "text", templates: list[tuple[str, str]] = TEMPLATES,
                  likeness: float = LIKENESS) -> DataFrame:
    """``docs`` with ``licences``: the licence, the likeness and the line (0: the whole text) of each notice found.

    Lines come first, then the whole text, then runs of words by the line they begin in.  A run isn't listed if one
    of its lines, or the whole text, already is for the same licence.

    A line that is like several templates counts for the likeliest, on a tie for the licence that comes last by
    name.  Texts are compared by their words of letters and digits, in small letters.  Null and empty texts have no
    notices; repeated rows agree; an empty table gives an empty result.  An input column ``licences`` is replaced.
    """
    known = []
    for name, notice in templates:
        words = re.findall(r"[a-z0-9]+", notice.lower())
        known.append((name, sorted({f"{one} {two}" for one, two in zip(words, words[1:])}), len(words) - 1,
                      _telling(words)))
    low, high = likeness / (2 - likeness), (2 - likeness) / likeness
    sizes = [len(pairs) for _, pairs, *_ in known]
    fewest, most = ceil(min(sizes) * low) + 1, floor(max(sizes) * high) + 1
    table = F.array(*[F.struct(F.lit(name).alias("licence"), F.array(*map(F.lit, pairs)).alias("pairs"),
                               F.array(*map(F.lit, telling)).cast("array<string>").alias("telling"))
                      for name, pairs, _, telling in known])

    def rate(pairs: Column, line: Column) -> Column:
        near = F.filter(table, lambda notice: F.size(pairs).between(F.size(notice["pairs"]) * low,
                                                                    F.size(notice["pairs"]) * high))
        return F.array_max(F.transform(near, lambda notice: F.struct(
            _likeness(notice, pairs, likeness).alias("likeness"), notice["licence"].alias("licence"), line["line"].alias("line"))))

    def best(line: Column) -> Column:
        words = F.filter(F.split(F.lower(line["text"]), "[^a-z0-9]+"), lambda word: word != "")
        return _with(words, lambda words: _with(_bigrams(words), lambda pairs: rate(pairs, line)))

    lines = F.transform(F.split(F.col(text), "\n"),
                        lambda line, at: F.struct((at + 1).alias("line"), line.alias("text")))
    whole = F.when(F.col(text).contains("\n"), F.array(F.struct(F.lit(0).alias("line"), F.col(text).alias("text"))))
    sized = F.filter(F.concat(lines, F.coalesce(whole, F.array().cast("array<struct<line:int,text:string>>"))),
                     lambda line: F.regexp_count(line["text"], F.lit("[A-Za-z0-9]+")).between(fewest, most))
    found = F.filter(F.transform(sized, best), lambda notice: notice["likeness"] >= likeness)
    runs = _likely_runs(F.col(text), known, likeness)

    def with_runs(found: Column) -> Column:
        new = F.filter(F.coalesce(runs, F.array().cast(_RUNS)), lambda run: ~F.exists(found, lambda notice: (
            (notice["licence"] == run["licence"])
            & ((notice["line"] == 0) | notice["line"].between(run["line"], run["last"])))))
        ordered = F.array_sort(F.transform(new, lambda run: F.struct(
            (-run["start"]).alias("at"), run["likeness"].alias("likeness"), run["licence"].alias("licence"),
            run["line"].alias("line"))))
        return F.concat(found, F.transform(ordered, lambda run: F.struct(
            run["likeness"].alias("likeness"), run["licence"].alias("licence"), run["line"].alias("line"))))

    # Texts without any of these bigrams have no notice, neither in lines nor in runs.
    return docs.withColumn("licences", F.when(
        F.lower(F.col(text)).rlike(_anchors(known, low)),
        _with(F.coalesce(found, F.array().cast(_NOTICES)), with_runs)).otherwise(F.array().cast(_NOTICES)))
