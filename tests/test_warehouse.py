"""Warehouse lifecycle, validated reloads and exactly-once streaming refresh."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from caseledger.plans.reload import staging_validator
from caseledger.plans.warehouse import Warehouse
from caseledger.session import run_folder
from caseledger.streaming.refresh import incremental_refresh

SCHEMA = ("country string, state string, conf_cases bigint, new_conf_cases bigint, total_conf bigint, "
          "act_cases bigint, critical_cases bigint, new_deaths bigint, total_deaths bigint, new_recov bigint, "
          "total_recov bigint, date timestamp_ntz")


def _rows(spark, n):
    return spark.createDataFrame([("A", None, i, 0, i, 0, 0, 0, 0, 0, 0, dt.datetime(2020, 4, 5))
                                  for i in range(n)], SCHEMA)


def test_append_replace_and_reset(spark):
    wh = Warehouse(spark, run_folder(spark, "test-warehouse"))
    wh.reset_tables(["stg_world"])
    assert wh.append("stg_world", _rows(spark, 3))["rows"] == 3
    wh.append("stg_world", _rows(spark, 2))
    assert wh.read("stg_world").count() == 5
    wh.replace("stg_world", _rows(spark, 4))
    wh.replace("stg_world", _rows(spark, 4))
    assert wh.read("stg_world").count() == 4
    wh.reset_tables(["stg_world"])
    assert wh.read("stg_world").count() == 0


def test_invalid_reload_keeps_old_version_visible(spark):
    wh = Warehouse(spark, run_folder(spark, "test-reload"))
    wh.reset_tables(["stg_world"])
    first = wh.reload("stg_world", _rows(spark, 10), validate=staging_validator(wh, "stg_world"))
    assert first["published"]
    second = wh.reload("stg_world", _rows(spark, 2), validate=staging_validator(wh, "stg_world"))
    assert not second["published"] and second["problems"]
    assert wh.read("stg_world").count() == 10


def _land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write("\n".join(json.dumps(line) for line in lines) + "\n")


def _line(path, n, total):
    # A made-up country-series line as the landing zone stores it.
    return {"path": path, "line_no": n, "location": "A", "date": "2020-04-05", "total_cases": float(total),
            "new_cases": 1.0}


def test_refresh_reads_each_object_once_and_survives_a_replayed_batch(spark):
    root = run_folder(spark, "test-refresh")
    local = root[len("file:"):] if root.startswith("file:") else root
    landing, checkpoint = f"{local}/landing", f"{local}/checkpoint"
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.reset_tables(["stg_world", "quarantine_world"])
    series = "s3://b/rearc-covid-19-world-cases-deaths-testing/json/"
    _land(landing, "a.json", [_line(series + "a.json", i, i) for i in range(1, 4)])
    _land(landing, "b.json", [_line(series + "b.json", 1, 10), _line(series + "b.json", 1, 10)])

    class Stop(RuntimeError):
        pass

    def stop_after_first(batch_id, counts):
        raise Stop("stop")

    with pytest.raises(Exception):
        incremental_refresh(wh, landing, checkpoint, ["series"], "t", max_files_per_trigger=1,
                            after_batch=stop_after_first)
    incremental_refresh(wh, landing, checkpoint, ["series"], "t", max_files_per_trigger=1)
    assert wh.read("stg_world").count() == 5
    incremental_refresh(wh, landing, checkpoint, ["series"], "t")
    assert wh.read("stg_world").count() == 5
    _land(landing, "c.json", [_line(series + "c.json", 1, 7)])
    incremental_refresh(wh, landing, checkpoint, ["series"], "t")
    assert sorted(r.total_conf for r in wh.read("stg_world").collect()) == [1, 2, 3, 7, 10, 10]
