"""Panels and revision histories over small tables, with results written by hand."""

from __future__ import annotations

import datetime as dt

from caseledger.operators.panels import country_day_panel, us_state_day_panel
from caseledger.operators.revisions import report_revisions

NAN = float("nan")
REPORT = ("path string, country_region string, province_state string, admin2 string, last_update string, confirmed double, "
          "deaths double, recovered double, active double")
DAY = dt.date(2020, 4, 5)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_country_day_panel_merges_names_and_feeds(spark):
    # Made-up reports of one country under several spellings, an aggregate, and rows without a name or day.
    api = spark.createDataFrame([("Åland ", "2020-04-05T10:00:00Z", 7, None, 1), ("World", "2020-04-05", 9, 9, 9),
                                 (None, "2020-04-05", 1, 1, 1)],
                                "Country string, Date string, TotalConfirmed long, TotalDeaths long, TotalRecovered long")
    reports = spark.createDataFrame(
        [("a", "ÅLAND", None, None, "4/5/20 23:04", 8.9, NAN, None, None), ("a", "åland", "P", None, "4/5/20", 99.0, 9.0, 9.0, 9.0),
         ("a", "Aland", None, None, "2020-04-05", 1.0, 1.0, 1.0, 1.0), ("a", "B", None, None, "soon", 1.0, 1.0, 1.0, 1.0)], REPORT)
    series = spark.createDataFrame([("åland", "2020-04-05", "ALA", 3.0, 2.7), ("WORLD", None, "OWID_WRL", None, None),
                                    ("åland", "2020-04-05", "ALA", 3.0, 2.7), ("åland", "2020-04-06", None, None, None)],
                                   "location string, date string, iso_code string, total_cases double, total_deaths double")
    assert rows(country_day_panel(api, reports, series)) == [
        ("aland", DAY, 1, 1, 1, 1), ("åland", DAY, 8, 2, 1, 3), ("åland", dt.date(2020, 4, 6), None, None, None, 1)]


def test_state_panel_counts_each_county_once(spark):
    # Made-up lines: repeated archives, a county without a code, junk numbers, and a state on one side only.
    testing = spark.createDataFrame(
        [("01", "20200405", "10", "N/A", None, "+1"), ("01", "2020-04-05", "12.7", None, None, "0"), (None, "20200405", "1", "1", "1", "1"),
         ("02", "never", "1", "1", "1", "1")],
        "fips string, date string, positive string, totalTestResults string, hospitalized string, death string")
    counties = spark.createDataFrame(
        [("01", "2020-04-05", "1001", "5", None), ("01", "4/5/20", "1001", "4", "1"), ("01", "2020-04-05", None, "2", "x"),
         ("03", "2020-04-05", "3001", None, None)],
        "state_fips string, date string, county_fips string, confirmed string, deaths string")
    assert rows(us_state_day_panel(testing, counties)) == [
        ("01", DAY, 12, None, None, 1, 2, 7, 1), ("03", DAY, None, None, None, None, 1, None, None)]


def test_only_changed_statements_open_versions(spark):
    place = "s3://open-case-lake/enigma-jhu/json/"
    written = {name: dt.datetime(2020, 4, day) for name, day in (("a", 6), ("b", 7), ("c", 8), ("d", 8), ("e", 9))}
    listing = spark.createDataFrame([(f"{place}{name}.json", time) for name, time in written.items()]
                                    + [(f"{place}x.txt", dt.datetime(2020, 4, 7))], "path string, modified_at timestamp")
    # Made-up statements: b repeats a, c and d were written at once, and x is no object of the feed.
    told = [("a", 5.0, NAN), ("a", 4.0, 1.0), ("b", 5.0, 1.0), ("d", 7.0, None), ("c", 6.0, 1.0), ("e", 7.0, None)]
    reports = spark.createDataFrame(
        [(f"{place}{name}.json", "A", None, None, "2020-04-05 10:00", confirmed, deaths, None, None) for name, confirmed, deaths in told]
        + [(f"{place}x.txt", "A", None, None, "2020-04-05", 99.0, None, None, None),
           (f"{place}a.json", None, None, None, "2020-04-05", None, None, None, None)], REPORT)
    shown = [(row.country_region, row.version, row.confirmed, row.deaths, row.valid_from.day, row.valid_to and row.valid_to.day)
             for row in report_revisions(reports, listing).orderBy("country_region", "version").collect()]
    assert shown == [(None, 1, None, None, 6, None), ("A", 1, 5.0, 1.0, 6, 8), ("A", 2, 6.0, 1.0, 8, 8), ("A", 3, 7.0, None, 8, None)]
    assert report_revisions(reports.limit(0), listing).count() == 0
