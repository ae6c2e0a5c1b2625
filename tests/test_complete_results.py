"""Results that must account for every input row: reloads, quarantine, streams, null names, models."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from caseledger import jobs
from caseledger.models.clusters import cluster_curves
from caseledger.models.forecast import forecast_features, predict, train
from caseledger.operators.series import cases_per_million, gap_fill, weekly_by_continent
from caseledger.plans.review import numbered
from tests.conftest import data_folder

SERIES = ("location string, iso_code string, continent string, date string, total_cases double, new_cases double, "
          "population long")


def test_incomplete_reload_is_refused(spark):
    full, partial = jobs.atomic_reload_staging(spark, data_folder("sf0.001")).collect()
    assert full.published and full.rows_visible == full.rows_written
    assert not partial.published and partial.rows_visible == full.rows_written
    assert all(feed in partial.problems for feed in ("api", "series", "snapshot"))


def test_quarantine_and_loads_account_for_every_candidate(spark):
    path = data_folder("sf0.001")
    rows = jobs.quarantine_summary(spark, path).collect()
    assert len(rows) == 16
    rejected = {row.feed: 0 for row in rows}
    for row in rows:
        rejected[row.feed] += row.quarantined
    offered = {row.feed: row.candidates for row in rows}
    loaded = jobs.custom_feed(spark, path).count()
    lines = spark.read.parquet(f"{path}/province_reports.parquet").count()
    assert loaded + rejected["province"] == offered["province"] == lines


def test_preview_numbers_every_staging_row(spark):
    shown = jobs.preview_staging(spark, data_folder("sf0.001")).toPandas()
    for _, rows in shown.groupby("table_name"):
        rows = rows.sort_values("position")
        assert rows["position"].tolist() == list(range(1, len(rows) + 1))
        dates = rows["date"].tolist()
        assert [date for date in dates if date == date] == sorted(date for date in dates if date == date)
    rows = spark.createDataFrame([("b", 1), (None, 2), ("B", 3), ("b", 0), ("b", 0)], "x string, y int")
    assert [tuple(r) for r in numbered(rows, ["x", "y"]).orderBy("position").collect()] == [
        (None, 2, 1), ("B", 3, 2), ("b", 0, 3), ("b", 0, 4), ("b", 1, 5)]


def test_null_location_is_a_location(spark):
    rows = [(None, "X", "Asia", "2020-03-02", 10.0, None, 1000), (None, "X", None, "2020-03-05", 40.0, None, None),
            ("A", "A", "Asia", "2020-03-02", 5.0, None, 100), ("A", "A", "Asia", "2020-03-03", 6.0, None, 100)]
    series = spark.createDataFrame(rows, SERIES)
    day = lambda number: dt.date(2020, 3, number)
    assert {tuple(r) for r in gap_fill(series).collect()} == {
        (None, day(2), 10, False), (None, day(3), 10, True), (None, day(4), 10, True), (None, day(5), 40, False),
        ("A", day(2), 5, False), ("A", day(3), 6, False)}
    assert {r.location: r.per_million for r in cases_per_million(series).collect()} == {None: 40000.0, "A": 60000.0}
    assert [tuple(r) for r in weekly_by_continent(series).collect()] == [("Asia", day(2), 31, 2)]


def _curves(spark, peaks):
    """Made-up countries whose cases rise and fall around a peak day."""
    rows = []
    for name, peak in peaks.items():
        total = 0.0
        for day in range(200):
            total += round(1000 * math.exp(-((day - peak) / 15) ** 2))
            rows.append((name, name, None, str(dt.date(2020, 3, 1) + dt.timedelta(day)), total, None, None))
    return spark.createDataFrame(rows, SERIES)


def test_clusters_recover_made_up_shapes(spark):
    peaks = {f"{wave}-{number}": day + number for wave, day in (("early", 30), ("mid", 90), ("late", 150))
             for number in range(5)}
    found = {}
    for row in cluster_curves(_curves(spark, peaks), k=3).collect():
        found.setdefault(row.cluster, set()).add(row.location.split("-")[0])
    assert sorted(map(sorted, found.values())) == [["early"], ["late"], ["mid"]]


def test_forecast_beats_zero_and_the_last_average(spark):
    series = spark.read.parquet(f"{data_folder('sf0.01')}/country_series.parquet")
    features = forecast_features(series).checkpoint()
    last = features.agg({"day": "max"}).first()[0]
    errors = {"model": 0.0, "zero": 0.0, "average": 0.0}
    actual = {(r.location, r.day): r.incidence for r in features.select("location", "day", "incidence").collect()}
    for back in (200, 400, 600):
        origin = last - dt.timedelta(days=back)
        origins = features.where(features.day == origin)
        models = train(features.where(features.day <= origin - dt.timedelta(days=7)))
        average = {r.location: r.avg_7 for r in origins.collect()}
        for row in predict(models, origins).collect():
            truth = actual.get((row.location, row.day))
            if truth is not None:
                for name, guess in (("model", row.predicted_new_cases), ("zero", 0.0),
                                    ("average", average[row.location])):
                    errors[name] += abs(guess - truth)
    assert errors["model"] < errors["zero"] and errors["model"] < errors["average"], errors


@pytest.mark.parametrize("job", ["fit_growth_curve_per_country", "forecast_country_cases"])
def test_every_country_has_a_result(spark, job):
    path = data_folder("sf0.001")
    found = {r.location for r in getattr(jobs, job)(spark, path).select("location").collect()}
    rows = spark.read.parquet(f"{path}/country_series.parquet").where("total_cases IS NOT NULL AND date IS NOT NULL")
    assert found == {r.location for r in rows.where("coalesce(iso_code, '') NOT LIKE 'OWID_%'")
                     .select("location").distinct().collect()}
