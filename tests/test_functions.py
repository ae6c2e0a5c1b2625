"""Scalar builders: number parsing, time parsing, CSV splitting, trimming."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from caseledger.functions import csv_fields, parse_number, parse_timestamp, trim_unicode


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_number_accepts_plain_numbers_only(spark):
    values = ["+12", "12.0", "12.7", "1e3", "-4", "+1,234", "N/A", "NaN", "12d", "", " 12", None,
              "99999999999999999999999"]
    assert _one_column(spark, values, parse_number) == [12, 12, 12, 1000, -4] + [None] * 8


def test_parse_timestamp_layouts(spark):
    values = ["20200405", "2020-04-05T06:37:00+02:00", "3/22/20 23:45", "junk", "2020-04-05",
              "2021-11-06T08:17:53-05:00", "2020-06-17T11:35:25.123Z", "2021-01-05 00:07:23",
              "2020-13-01", "4/5/2020", None]
    got = _one_column(spark, values, parse_timestamp)
    assert got == [dt.datetime(2020, 4, 5), dt.datetime(2020, 4, 5, 4, 37), dt.datetime(2020, 3, 22, 23, 45),
                   None, dt.datetime(2020, 4, 5), dt.datetime(2021, 11, 6, 13, 17, 53),
                   dt.datetime(2020, 6, 17, 11, 35, 25, 123000), dt.datetime(2021, 1, 5, 0, 7, 23),
                   None, dt.datetime(2020, 4, 5), None]


def test_parse_timestamp_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one_column(spark, ["2020-04-05T06:37:00+02:00"],
                          lambda c: F.date_format(parse_timestamp(c), "yyyy-MM-dd HH:mm"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2020-04-05 04:37"]


def test_layout_subsets(spark):
    values = ["20200405", "2020-04-05", "2020-04-05T01:00:00", "4/5/20", "4/5/20 10:00"]
    compact_iso = _one_column(spark, values, lambda c: parse_timestamp(c, ("compact", "iso_date")))
    assert compact_iso == [dt.datetime(2020, 4, 5), dt.datetime(2020, 4, 5), None, None, None]
    us_dates = _one_column(spark, values, lambda c: parse_timestamp(c, ("iso_date", "us_date")))
    assert us_dates == [None, dt.datetime(2020, 4, 5), None, dt.datetime(2020, 4, 5), None]


def test_csv_fields_quotes_and_empties(spark):
    lines = ['a,"b,c","d""e",', ',x', 'Looshania,4185597,"+54,803",59266', '""', 'a,,b']
    got = _one_column(spark, lines, csv_fields)
    assert got == [["a", "b,c", 'd"e', None], [None, "x"], ["Looshania", "4185597", "+54,803", "59266"],
                   [None], ["a", None, "b"]]


def test_trim_unicode_white_space(spark):
    got = _one_column(spark, ["  Oster ", "  a b  ", "x"], trim_unicode)
    assert got == ["Oster", "a b", "x"]


def test_numbers_are_cut_not_rounded_and_line_ends_are_junk(spark):
    values = ["12.9999999999", "0.9999999999", "-7.99999999999999", "12\n", "1.5e3", "9.99e0"]
    assert _one_column(spark, values, parse_number) == [12, 0, -7, None, 1500, 9]
    assert _one_column(spark, ["3/22/20\n", "20200405\n", "2020-04-05\n"], parse_timestamp) == [None] * 3


def test_quoted_fields_of_any_length_are_split(spark):
    long, doubled = "x" * 100_000, '""' * 50_000
    rows = _one_column(spark, [f'"{long}",b', f'a,"{doubled}"', '"a\nb",,"c"""'], csv_fields)
    assert rows == [[long, "b"], ["a", '"' * 50_000], ["a\nb", None, 'c"']]
