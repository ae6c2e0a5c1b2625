"""Hours and days are issued once, when they close; what comes later is counted apart."""

from __future__ import annotations

import datetime as dt
import json
import os

from caseledger.plans.warehouse import Warehouse
from caseledger.session import run_folder
from caseledger.streaming.monitors import API_DOCUMENT_SCHEMA, closed_fetch_hours, daily_report_counts, hourly_fetch_status


def test_an_hour_closes_once_and_late_fetches_are_counted_apart(spark):
    # Made-up fetches: (hour, minute, status, attempt).
    waves = [[(1, 5, 200, 1), (1, 50, 429, 2), (2, 10, 200, 1), (3, 59, 200, 1)],
             [(1, 7, 200, 1), (1, 8, 500, 1), (3, 1, 200, 2), (9, 0, 200, 1)],
             [(3, 2, 200, 1), (1, 9, 200, 1), (9, 1, None, 1)], []]
    root = run_folder(spark, "test-hours")
    wh = Warehouse(spark, f"{root}/warehouse")
    issued = []
    for number, wave in enumerate(waves):
        rows = [(number, None, dt.datetime(2020, 4, 5, hour, minute), status, attempt, None)
                for hour, minute, status, attempt in wave]
        rows.append((number, None, None, 200, 1, None))
        spark.createDataFrame(rows, API_DOCUMENT_SCHEMA).write.parquet(f"{root}/landing/{number}")
        counts = hourly_fetch_status(wh, f"{root}/landing", f"{root}/checkpoint")
        issued.append({(row.hour_start.hour, row.status): row.fetches for row in wh.read("closed_fetch_hours").collect()})
    assert issued[0] == {(1, 200): 1, (1, 429): 1}
    assert issued[1] == issued[3] == issued[0] | {(2, 200): 1, (3, 200): 2}
    assert wh.read("closed_fetch_hours").count() == len(issued[-1])
    assert {(r.hour_start.hour, r.status): (r.fetches, r.late_fetches) for r in closed_fetch_hours(wh).collect()} == {
        (1, 200): (3, 2), (1, 429): (1, 0), (1, 500): (1, 1), (2, 200): (1, 0), (3, 200): (3, 1)}
    assert sum(row.fetches for row in counts.collect()) == sum(map(len, waves))


def test_a_final_day_keeps_what_was_issued(spark):
    root = run_folder(spark, "test-days")
    landing = f"{root.removeprefix('file:')}/landing"
    os.makedirs(landing)
    wh = Warehouse(spark, f"{root}/warehouse")
    found = []
    # Made-up report days of April, and one report without a time.
    for number, days in enumerate([[1, 1, 2, 6], [1, 2, 6, None], [12]]):
        with open(f"{landing}/{number}.json", "w", encoding="utf-8") as handle:
            for line, day in enumerate(days):
                handle.write(json.dumps({"path": f"s3://b/enigma-jhu/json/{number}.json", "line_no": line,
                                         "last_update": day and f"2020-04-{day:02d}T23:00:00"}) + "\n")
        rows = daily_report_counts(wh, landing, f"{root}/checkpoint").collect()
        found.append({row.day.day: (row.reports, row.late_reports, row.final) for row in rows})
    assert found == [{1: (2, 0, True), 2: (1, 0, True), 6: (1, 0, False)},
                     {1: (3, 1, True), 2: (2, 1, True), 6: (2, 0, False)},
                     {1: (3, 1, True), 2: (2, 1, True), 6: (2, 0, True), 12: (1, 0, False)}]
