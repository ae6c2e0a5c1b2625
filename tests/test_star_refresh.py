"""Refreshes of the world star: keys go on, stored rows stay, and a rerun or a stopped load adds nothing twice."""

from __future__ import annotations

import datetime as dt

import pytest

from caseledger import jobs
from caseledger.oracle import INCREMENTAL_REFRESH_WORLD
from caseledger.plans import star_refresh
from caseledger.plans.warehouse import Warehouse
from caseledger.session import run_folder
from tests.conftest import data_folder, duck_for, normalised_rows

SERIES = "s3://open-case-lake/rearc-covid-19-world-cases-deaths-testing/json/"


def _tables(spark):
    # Made-up series lines of two objects, one with a repeated line and one with a name that is too long.
    line = ("2020-04-05", 1.0, 0.0)
    lines = [("a", "A", 1.0), ("a", "A", 1.0), ("b", "B", 2.0), ("b", "x" * 50, 3.0)]
    series = spark.createDataFrame([(f"{SERIES}{name}.json", place, line[0], total, line[1], line[2]) for name, place, total in lines],
                                   "path string, location string, date string, total_cases double, new_cases double, new_deaths double"
                                   ).selectExpr("*", "0D AS total_deaths")
    reports = spark.read.parquet(f"{data_folder('sf0.001')}/province_reports.parquet").limit(0)
    listing = spark.createDataFrame([(f"{SERIES}a.json", dt.datetime(2020, 5, 1)), (f"{SERIES}b.json", dt.datetime(2021, 5, 1))],
                                    "path string, modified_at timestamp")
    return listing, reports, series


def test_refresh_keeps_stored_rows_and_survives_a_stop(spark, monkeypatch):
    listing, reports, series = _tables(spark)
    wh = Warehouse(spark, run_folder(spark, "test-star-refresh"))
    first = listing.filter("path LIKE '%a.json'")
    assert star_refresh.refresh_star_world(wh, first, reports, series) == 1
    before = star_refresh.loaded_star_world(wh).collect()
    assert sorted((row.serial_id, row.load_year, row.country) for row in before) == [(0, 2020, "A"), (1, 2020, "A")]
    assert star_refresh.refresh_star_world(wh, first, reports, series) == 0

    write = wh.write_batch

    def stop_at_the_ledger(table, *args, **options):
        if table == star_refresh.LEDGER:
            raise RuntimeError("stopped")
        return write(table, *args, **options)

    monkeypatch.setattr(wh, "write_batch", stop_at_the_ledger)
    with pytest.raises(RuntimeError):
        star_refresh.refresh_star_world(wh, listing, reports, series)
    monkeypatch.undo()
    assert sorted(map(tuple, star_refresh.loaded_star_world(wh).collect())) == sorted(map(tuple, before))
    assert star_refresh.refresh_star_world(wh, listing, reports, series) == 1
    after = star_refresh.loaded_star_world(wh).collect()
    assert {tuple(row) for row in before} < {tuple(row) for row in after}
    assert [(row.serial_id, row.load_year, row.country) for row in after if row.serial_id > 1] == [(2, 2021, "B")]
    assert [row.reason for row in wh.read("quarantine_world").collect()] == ["country_too_long"]


def test_yearly_refreshes_give_all_rows_of_staging(spark):
    path = data_folder("sf0.001")
    found = jobs.incremental_refresh_star_world(spark, path).collect()
    assert sorted(row.serial_id for row in found) == list(range(len(found)))
    ordered = [row.load_year for row in sorted(found, key=lambda row: row.serial_id)]
    assert ordered == sorted(ordered)
    staged = duck_for(path).execute(f"SELECT * EXCLUDE new_recov FROM ({INCREMENTAL_REFRESH_WORLD})").fetchall()
    assert normalised_rows([tuple(row)[2:] for row in found]) == normalised_rows(staged)
