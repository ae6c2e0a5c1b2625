"""The star tables as they are stored: bucketed and sorted by their key, and joined without a shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caseledger import jobs
from caseledger.operators.star import WORLD_STAR
from caseledger.plans.warehouse import Warehouse
from caseledger.session import run_folder
from tests.conftest import data_folder


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _rows(spark, first, last):
    return spark.range(first, last).select(F.col("id").alias("serial_id"), F.lit(1).alias("total_recov"),
                                           F.lit(None).cast("timestamp_ntz").alias("date_recov"))


def test_star_joins_without_a_shuffle(spark, no_broadcast):
    joined = jobs.star_join_world(spark, data_folder("sf0.001"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == len(WORLD_STAR) and "Exchange" not in plan
    assert joined.count() > 0


def test_files_are_sorted_and_hold_one_bucket(spark):
    wh = Warehouse(spark, run_folder(spark, "test-buckets"), buckets=3)
    wh.create_tables(["dim_world_recovered"])
    assert wh.append("dim_world_recovered", _rows(spark, 0, 100).orderBy(F.rand(1)))["rows"] == 100
    stored = (wh.read("dim_world_recovered").withColumn("file", F.input_file_name())
              .withColumn("place", F.monotonically_increasing_id()).toPandas())
    assert stored["file"].nunique() == 3 and len(stored) == 100
    for _, rows in stored.sort_values("place").groupby("file"):
        assert rows["serial_id"].is_monotonic_increasing


def test_a_repeated_load_replaces_its_rows_and_a_reload_all(spark):
    wh = Warehouse(spark, run_folder(spark, "test-bucket-loads"), buckets=2)
    wh.reset_tables(["dim_world_recovered"])

    def keys():
        return sorted(row.serial_id for row in wh.read("dim_world_recovered").collect())

    wh.write_batch("dim_world_recovered", _rows(spark, 0, 3), "one")
    wh.write_batch("dim_world_recovered", _rows(spark, 5, 6), "two")
    wh.write_batch("dim_world_recovered", _rows(spark, 0, 2), "one")
    assert keys() == [0, 1, 5]
    refused = wh.reload("dim_world_recovered", _rows(spark, 7, 9), validate=lambda rows: [f"{rows.count()} rows"])
    assert refused["problems"] == ["2 rows"] and keys() == [0, 1, 5]
    wh.replace("dim_world_recovered", _rows(spark, 7, 9))
    assert keys() == [7, 8]
    wh.reset_tables(["dim_world_recovered"])
    assert keys() == []
