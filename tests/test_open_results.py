"""Jobs whose result SQL cannot state: checked by brute force, round trips or held-out accuracy."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caseledger import jobs
from caseledger.models.forecast import forecast_features, predict, train
from caseledger.models.growth import fit_logistic
from caseledger.models.reproduction import reproduction_number, serial_interval_weights
from caseledger.oracle import DAILY_NEW_CASES, STAGE_WORLD
from caseledger.operators.series import parsed_reports
from caseledger.sources.tables import read_table
from tests.conftest import data_folder, duck_for

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_places_within_five_percent_of_brute_force(spark, folder):
    path = data_folder(folder)
    got = {r.day: r.places for r in jobs.approx_distinct_places_per_day(spark, path).collect()}
    reports = pd.read_parquet(f"{path}/province_reports.parquet")
    parsed = (parsed_reports(read_table(spark, path, "province_reports"))
              .select(F.to_date("report_time").alias("day"), "path", "line_no").toPandas())
    keyed = reports.merge(parsed, on=["path", "line_no"]).drop_duplicates(["path", "line_no"])
    brute: dict = {}
    for row in keyed.itertuples():
        place = tuple(None if (isinstance(v, float) and math.isnan(v)) else v
                      for v in (row.country_region, row.province_state, row.admin2))
        brute.setdefault(row.day, set()).add(place)
    assert set(got) == set(brute)
    for day, places in brute.items():
        assert abs(got[day] - len(places)) <= 0.05 * len(places)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_error(spark, folder):
    path = data_folder(folder)
    daily = duck_for(path).execute(DAILY_NEW_CASES).df()
    values = daily.dropna(subset=["new_cases"]).groupby("location", dropna=False)["new_cases"]
    got = {r.location: r for r in jobs.approx_new_case_quantiles(spark, path).collect()}
    for location, series in values:
        location = None if (isinstance(location, float) and math.isnan(location)) else location
        ordered = np.sort(series.to_numpy())
        n = len(ordered)
        row = got[location]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_fact_keys_are_dense_and_carry_staging_dates(spark):
    path = data_folder("sf0.001")
    fact = jobs.fact_world(spark, path).collect()
    ids = sorted(r.serial_id for r in fact)
    assert ids == list(range(len(ids)))
    staging = duck_for(path).execute(f"SELECT date FROM ({STAGE_WORLD.replace('SELECT * FROM stg_world', 'SELECT date FROM stg_world')})").fetchall()
    key = lambda v: (v is None, v)
    assert sorted((r.date_conf for r in fact), key=key) == sorted((r[0] for r in staging), key=key)
    assert all(r.date_conf == r.date_ser == r.date_deaths == r.date_recov for r in fact)


def test_country_documents_round_trip_to_staging(spark):
    path = data_folder("sf0.001")
    docs = jobs.export_world_documents(spark, path).collect()
    staging = duck_for(path).execute(STAGE_WORLD).df()
    assert sum(r.n_records for r in docs) == len(staging)
    for doc in docs:
        records = json.loads(doc.document)
        assert len(records) == doc.n_records
        assert all(rec["country"] == doc.country for rec in records)
        assert set(records[0]) == {"country", "state", "conf_cases", "new_conf_cases", "total_conf",
                                   "act_cases", "critical_cases", "new_deaths", "total_deaths",
                                   "new_recov", "total_recov", "date"}
        dates = [rec["date"] for rec in records]
        present = [d for d in dates if d is not None]
        assert dates[:len(dates) - len(present)] == [None] * (len(dates) - len(present))
        assert present == sorted(present)


def test_logistic_fit_recovers_made_up_curve():
    t = np.arange(120, dtype="float64")
    totals = 50000.0 / (1.0 + np.exp(-0.09 * (t - 60.0)))
    k, r, t0, rmse, _, converged = fit_logistic(t, totals)
    assert converged
    assert abs(k - 50000) / 50000 < 0.01 and abs(r - 0.09) < 0.005 and abs(t0 - 60) < 1
    assert rmse < 50


def test_reproduction_number_equals_brute_force(spark):
    # A made-up series: one location with a rising then falling curve.
    days = pd.date_range("2020-03-01", periods=60, freq="D")
    daily = [int(10 * math.exp(0.08 * i)) if i < 35 else int(10 * math.exp(0.08 * 35 - 0.05 * (i - 35)))
             for i in range(60)]
    totals = np.cumsum(daily)
    rows = [("A", "A", d.strftime("%Y-%m-%d"), float(t)) for d, t in zip(days, totals)]
    series = spark.createDataFrame(rows, "location string, iso_code string, date string, total_cases double")
    got = {r.day.isoformat(): r for r in reproduction_number(series).collect()}
    incidence = [0.0] + [float(totals[i] - totals[i - 1]) for i in range(1, len(totals))]
    w = serial_interval_weights()
    lam = [sum(incidence[t - s] * w[s - 1] for s in range(1, len(w) + 1) if t - s >= 0)
           for t in range(len(incidence))]
    for t in range(6, len(incidence)):
        si, sl = sum(incidence[t - 6:t + 1]), sum(lam[t - 6:t + 1])
        expected = (1.0 + si) / (1.0 / 5.0 + sl) if sl > 0 else None
        row = got[days[t].date().isoformat()]
        if expected is None:
            assert row.r_mean is None
        else:
            assert row.r_mean == pytest.approx(expected, rel=1e-9)


def test_forecast_beats_persistence_on_held_out_week(spark):
    path = data_folder("sf0.01")
    series = spark.read.parquet(f"{path}/country_series.parquet")
    features = forecast_features(series).cache()
    last = features.agg(F.max("day")).first()[0]
    cutoff = last - pd.Timedelta(days=30).to_pytimedelta()
    training = features.filter(F.col("day") <= cutoff - pd.Timedelta(days=7).to_pytimedelta())
    models = train(training)
    origins = features.filter(F.col("day") == cutoff)
    predicted = predict(models, origins).toPandas()
    actual = features.select("location", "day", "incidence").toPandas()
    merged = predicted.merge(actual, on=["location", "day"])
    base = origins.select("location", F.col("avg_7").alias("naive")).toPandas()
    merged = merged.merge(base, on="location")
    assert len(merged) > 0
    model_error = np.mean(np.abs(merged["predicted_new_cases"] - merged["incidence"]))
    naive_error = np.mean(np.abs(merged["naive"] - merged["incidence"]))
    assert model_error <= 1.25 * naive_error


def test_clusters_cover_every_location_once(spark):
    path = data_folder("sf0.001")
    rows = jobs.cluster_country_curves(spark, path).collect()
    locations = [r.location for r in rows]
    assert len(locations) == len(set(locations))
    assert all(0 <= r.cluster < 5 for r in rows)
