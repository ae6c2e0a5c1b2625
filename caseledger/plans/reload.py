"""Validation rules for whole-table reloads, and the reload report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.plans.warehouse import LOAD_COLUMN, Warehouse

REPORT_SCHEMA = "attempt string, published boolean, problems string, rows_written bigint, rows_visible bigint"


def staging_validator(warehouse: Warehouse, table: str,
                      max_null_dates: float = 0.05) -> Callable[[DataFrame], list[str]]:
    """Checks a new version against the current one before it is published.

    * the version has rows;
    * every load of the current version (one per feed) has at least as many rows in
      the new one: feeds only grow, so a shorter or missing feed was cut off;
    * at most ``max_null_dates`` of its rows lack a date.
    """
    def rows_by_load(rows: DataFrame) -> dict[str, tuple[int, int]]:
        counted = rows.groupBy(LOAD_COLUMN).agg(F.count(F.lit(1)), F.count_if(F.col("date").isNull()))
        return {load: (rows, undated) for load, rows, undated in counted.collect()}

    def validate(candidate: DataFrame) -> list[str]:
        current, new = rows_by_load(warehouse.read(table, with_load_id=True)), rows_by_load(candidate)
        total, undated = (sum(counts[i] for counts in new.values()) for i in (0, 1))
        problems = [] if total else ["empty"]
        for load, (rows, _) in sorted(current.items()):
            if new.get(load, (0, 0))[0] < rows:
                problems.append(f"{load} shrinks from {rows} to {new.get(load, (0, 0))[0]} rows")
        if undated > max_null_dates * total:
            problems.append(f"{undated} rows without a date")
        return problems
    return validate


def reload_report(spark: SparkSession, results: list[tuple[str, dict, int]]) -> DataFrame:
    rows = [(name, r["published"], "; ".join(r["problems"]) or None, r["written"]["rows"], visible)
            for name, r, visible in results]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
