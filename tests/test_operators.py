"""Sources, routing, quality checks, dense keys and star reassembly on rows made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from caseledger.operators import quality
from caseledger.operators.star import surrogate_key
from caseledger.sources.api import explode_envelope, fetch_json, fetch_one
from caseledger.sources.archives import scan_csv_by_header, union_by_name
from caseledger.sources.listing import route_by_path


def test_route_by_path_first_marker_wins(spark):
    paths = ["s3://b/enigma-jhu/json/a/b.json", "s3://b/enigma-jhu/json/x.txt",
             "s3://b/enigma-jhu/json/.vscode/VSWorkspaceState-1.json",
             "s3://b/enigma-jhu/json/rearc-covid-19-testing-data-join/p.json", "s3://b/other/p.json",
             "s3://b/rearc-covid-19-world-cases-deaths-testing/json/p.JSON"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.path: r.feed for r in route_by_path(df).collect()}
    assert [got[p] for p in paths] == ["province", None, None, "province", None, None]


def test_explode_envelope_skips_unusable_documents(spark):
    # Made-up API bodies: one usable document, one without Countries, a rate-limited fetch.
    doc = {"Global": {"NewConfirmed": 1}, "Countries": [
        {"Country": "Café", "NewConfirmed": 12.0, "TotalConfirmed": 100, "Date": "2020-04-05T00:00:00Z"},
        {"Country": "B", "TotalConfirmed": None}]}
    escaped = json.dumps(doc)
    df = spark.createDataFrame([(1, 200, escaped), (2, 200, json.dumps({"Message": "x"})), (3, 429, None),
                                (4, 500, "<html>")], "doc_id bigint, status int, body string")
    got = [(r.doc_id, r.position, r.Country, r.NewConfirmed, r.TotalConfirmed) for r in
           explode_envelope(df).collect()]
    assert sorted(got) == [(1, 0, "Café", 12, 100), (1, 1, "B", None, None)]


def test_csv_members_bind_by_header_name(spark):
    lines = [("z", "USAFacts/cases.csv", 1, "county_fips,state_name,date,confirmed"),
             ("z", "USAFacts/cases.csv", 2, '1,"S, T",2020-04-05,10'),
             ("z", "USAFacts/deaths.csv", 1, "state_name,date,deaths,county_fips"),
             ("z", "USAFacts/deaths.csv", 2, "S,2020-04-05,3,1"),
             ("z", "USAFacts/deaths.csv", 3, ""),
             ("z", "USAFacts/README.txt", 1, "not,a,csv")]
    df = spark.createDataFrame(lines, "archive string, member string, line_no int, line string")
    got = sorted((r.member, r.state_name, r.confirmed, r.deaths, r.county_fips)
                 for r in union_by_name(df).collect())
    assert got == [("USAFacts/cases.csv", "S, T", "10", None, "1"),
                   ("USAFacts/deaths.csv", "S", None, "3", "1")]
    assert scan_csv_by_header(df).count() == 8


def test_duplicate_checks_count_every_copy(spark):
    df = spark.createDataFrame([("x", 1), ("x", 1), ("x", 1), ("y", None), ("y", None), ("z", 2)],
                               "a string, b int")
    groups = sorted((r.a, r["count"]) for r in quality.duplicate_groups(df, ["a", "b"]).collect())
    assert groups == [("x", 3), ("y", 2)]
    report = {r.check_name: (r.observed, r.passed)
              for r in quality.count_and_duplicates("t", df, ["a", "b"]).collect()}
    assert report == {"not_empty": (6, True), "duplicates": (5, False)}
    distinct = spark.createDataFrame([("x", 1), ("y", 2)], "a string, b int")
    report = {r.check_name: (r.observed, r.passed)
              for r in quality.count_and_duplicates("t", distinct, ["a", "b"]).collect()}
    assert report["duplicates"] == (0, True)
    empty = spark.createDataFrame([], "a string")
    assert quality.not_empty("t", empty).first().passed is False


def test_orphans_ignore_null_keys(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    row = quality.orphans(child, "k", parent, "k", "c.k", "p.k").first()
    assert (row.orphan_keys, row.orphan_rows) == (1, 2)


def test_surrogate_key_is_dense_and_repeatable(spark):
    base = spark.range(0, 500).select((F.col("id") % 37).alias("a"), (F.col("id") % 5).alias("b"))
    skewed = base.unionByName(spark.range(0, 300).select(F.lit(1).cast("bigint").alias("a"),
                                                         F.lit(1).cast("bigint").alias("b")))
    first = surrogate_key(skewed, bucket_rows=4, chunk_rows=7)
    ids = sorted(r.serial_id for r in first.collect())
    assert ids == list(range(800))
    again = surrogate_key(skewed.repartition(13), bucket_rows=4, chunk_rows=7)
    key = lambda r: (r.a, r.b, r.serial_id)
    assert sorted(map(key, first.collect())) == sorted(map(key, again.collect()))


def test_fetch_retries_rate_limits_then_fails_other_errors():
    replies = {"ok-after-429": [(429, None), (200, "{}")], "always-429": [(429, None)] * 5,
               "server-error": [(500, "<html>")]}
    calls = {k: 0 for k in replies}

    def transport(url, timeout):
        calls[url] += 1
        return replies[url][min(calls[url], len(replies[url])) - 1]

    waits = []
    ok = fetch_one("ok-after-429", transport, 3, 5.0, 1.0, sleep=waits.append)
    assert (ok["status"], ok["attempts"], ok["body"]) == (200, 2, "{}")
    limited = fetch_one("always-429", transport, 3, 5.0, 1.0, sleep=waits.append)
    assert (limited["status"], limited["attempts"]) == (429, 3) and limited["error"]
    failed = fetch_one("server-error", transport, 3, 5.0, 1.0, sleep=waits.append)
    assert (failed["status"], failed["attempts"]) == (500, 1)
    assert waits == [5.0, 5.0, 5.0]


def test_failed_fetch_fails_the_job_unless_told_otherwise(spark):
    urls = spark.createDataFrame([("good",), ("gone",)], "url string")

    def transport(url, timeout):
        return (200, "{}") if url == "good" else (404, None)

    kept = fetch_json(urls, transport=transport, strict=False).collect()
    assert {(row.url, row.status) for row in kept} == {("good", 200), ("gone", 404)}
    with pytest.raises(Exception, match="gone"):
        fetch_json(urls, transport=transport).collect()
    with pytest.raises(Exception, match="failed"):
        fetch_json(urls, transport=transport).count()
