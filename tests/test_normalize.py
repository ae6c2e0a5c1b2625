"""Golden rows of the six feed normalisers and the conform step (rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from caseledger.operators.conform import tag_us, tag_world
from caseledger.operators.normalize import (
    normalize_api_summary, normalize_country_series, normalize_province_report,
    normalize_state_testing, normalize_us_counts, normalize_world_snapshot,
)

T = dt.datetime(2020, 4, 5)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_api_summary_keeps_missing_counts_null(spark):
    schema = ("Country string, NewConfirmed bigint, TotalConfirmed bigint, NewDeaths bigint, "
              "TotalDeaths bigint, NewRecovered bigint, TotalRecovered bigint, Date string")
    df = spark.createDataFrame([("A", 10, 100, 1, 5, 2, 20, "2020-04-05T00:00:00Z"),
                                ("A", None, 100, None, None, None, None, "2020-04-05T00:00:00Z")], schema)
    assert rows(normalize_api_summary(df)) == [
        ("A", None, 90, 10, 100, 0, 0, 1, 5, 2, 20, T),
        ("A", None, None, None, 100, 0, 0, None, None, None, None, T)]


def test_province_report_truncates_and_zero_fills(spark):
    schema = ("country_region string, province_state string, confirmed double, deaths double, "
              "recovered double, active double, last_update string")
    df = spark.createDataFrame([("A", "P", 100.0, 5.0, None, 7.9, "2020-04-05"),
                                (" a ", "", float("nan"), None, None, None, "junk")], schema)
    assert rows(normalize_province_report(df)) == [
        ("A", "P", 100, 0, 100, 7, 0, 0, 5, 0, 0, T),
        (" a ", "", 0, 0, 0, 0, 0, 0, 0, 0, 0, None)]


def test_state_testing_junk_is_zero(spark):
    schema = ("date string, state string, positive string, positiveIncrease string, death string, "
              "deathIncrease string, hospitalized string, hospitalizedIncrease string")
    df = spark.createDataFrame([("20200405", "S", "100", "junk", "5", "-1", None, "1,234")], schema)
    assert rows(normalize_state_testing(df)) == [(T, "S", 100, 0, 5, -1, 0, 0)]


def test_country_series_subtracts_before_filling(spark):
    schema = "location string, date string, total_cases double, new_cases double, total_deaths double, new_deaths double"
    df = spark.createDataFrame([("A", "2020-04-05", 100.0, None, None, None),
                                ("A", "2020-04-05", 100.0, -4.0, 5.0, 1.0)], schema)
    assert rows(normalize_country_series(df)) == [
        ("A", None, 0, 0, 100, 0, 0, 0, 0, 0, 0, T),
        ("A", None, 104, -4, 100, 0, 0, 1, 5, 0, 0, T)]


def test_us_counts_members_stay_separate_rows(spark):
    schema = "date string, state_name string, confirmed string, deaths string"
    df = spark.createDataFrame([("2020-04-05", "S", "100", None), ("4/5/20", "S", None, "5")], schema)
    assert rows(normalize_us_counts(df)) == [(T, "S", 100, 0, 0, 0, 0, 0), (T, "S", 0, 0, 5, 0, 0, 0)]


def test_world_snapshot_fills_before_subtracting(spark):
    cols = ["country", "total_cases", "new_cases", "total_deaths", "new_deaths", "total_recovered",
            "active_cases", "serious_critical_cases"]
    schema = ", ".join(f"{c} string" for c in cols)
    df = spark.createDataFrame([("A", "100", None, None, None, None, None, None),
                                ("A", "5000", "+1,234", None, "+3", None, None, None),
                                ("A", None, "12", None, None, None, None, None)], schema)
    got = rows(normalize_world_snapshot(df, "2020-04-05 00:00:00"))
    assert got == [("A", None, 100, 0, 100, 0, 0, 0, 0, 0, 0, T),
                   ("A", None, 5000, 0, 5000, 0, 0, 3, 0, 0, 0, T),
                   ("A", None, 0, 12, 0, 0, 0, 0, 0, 0, 0, T)]


def test_conform_names_the_first_failing_check(spark):
    schema = ("country string, state string, conf_cases bigint, new_conf_cases bigint, total_conf bigint, "
              "act_cases bigint, critical_cases bigint, new_deaths bigint, total_deaths bigint, "
              "new_recov bigint, total_recov bigint, date timestamp_ntz")
    c45, c46 = "é" * 45, "é" * 46
    df = spark.createDataFrame([
        (c45, None, 2147483647, 0, 0, 0, 0, 0, 0, 0, 0, T),
        (c46, "x" * 46, 2147483648, 0, 0, 0, 0, 0, 0, 0, 0, T),
        ("A", "x" * 46, 0, 0, 0, 0, 0, 0, 0, 0, 0, T),
        ("A", None, -2147483649, 0, 0, 0, 0, 0, 0, 0, 0, T)], schema)
    assert [r.reason for r in tag_world(df).collect()] == [
        None, "country_too_long", "state_too_long", "count_out_of_range"]
    us = spark.createDataFrame([(T, "s" * 64, 0, 0, 0, 0, 0, 0), (T, "s" * 65, 0, 0, 0, 0, 0, 0)],
                               "date timestamp_ntz, state string, conf_cases bigint, conf_cases_incr bigint, "
                               "death bigint, death_incr bigint, hospitalized bigint, hospital_incr bigint")
    assert [r.reason for r in tag_us(us).collect()] == [None, "state_too_long"]


def test_normalisers_need_no_shuffle_and_no_python(spark, tmp_path):
    schema = ("country_region string, province_state string, confirmed double, deaths double, "
              "recovered double, active double, last_update string")
    path = str(tmp_path / "p")
    spark.createDataFrame([("A", "P", 1.0, 1.0, 1.0, 1.0, "2020-04-05")], schema).write.parquet(path)
    plan = normalize_province_report(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
    assert F is not None
