"""Carrying new objects through to the world star, without touching what it holds.

Each refresh is one load.  Its keys go on from the greatest stored one, and its rows are files of their own.  The table
``loaded_objects`` lists the objects of every load and is written last.  A load that stopped before that is done again
under the same name, which replaces its files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.functions.times import utc_date
from caseledger.operators.star import (
    WORLD_FACT_KEYS, WORLD_REASSEMBLY, WORLD_STAR, reassemble, surrogate_key,
)
from caseledger.plans import ingest
from caseledger.plans.star_load import write_star
from caseledger.plans.warehouse import LOAD_COLUMN, Warehouse
from caseledger.schemas import STG_WORLD_COLUMNS
from caseledger.sources.listing import routed_objects

LEDGER = "loaded_objects"
FEEDS = ["province", "series"]
TABLES = [*WORLD_STAR, "fact_world", "quarantine_world", LEDGER]


def refresh_star_world(warehouse: Warehouse, listing: DataFrame, province_reports: DataFrame,
                       country_series: DataFrame) -> int:
    """Load the listed objects that no earlier load took; returns how many there were.

    Rows that the tables can't hold go to quarantine.  With nothing new, nothing is written.
    """
    spark = warehouse.spark
    warehouse.create_tables(TABLES)
    ledger = warehouse.read(LEDGER, with_load_id=True)
    last = ledger.agg(F.max(LOAD_COLUMN)).first()[0]
    load_id = f"refresh-{int(last.rpartition('-')[2]) + 1 if last else 0:06d}"
    work = f"{warehouse.root}/_work/{load_id}-{uuid.uuid4().hex[:12]}"

    # The list is fixed first, so that an object that arrives meanwhile waits for the next load.
    (routed_objects(listing).filter(F.col("feed").isin(FEEDS)).select("path", "modified_at")
     .join(ledger.select("path"), on="path", how="left_anti").write.parquet(f"{work}/objects"))
    objects = spark.read.parquet(f"{work}/objects")
    found = objects.count()
    if not found:
        return 0
    (ingest.province_candidates(province_reports, objects)
     .unionByName(ingest.series_candidates(country_series, objects)).write.parquet(f"{work}/rows"))
    tagged = spark.read.parquet(f"{work}/rows")
    warehouse.write_batch("quarantine_world", ingest.rejected(tagged, STG_WORLD_COLUMNS), load_id)

    stored = warehouse.read("fact_world", with_load_id=True).filter(F.col(LOAD_COLUMN) < load_id)
    start = stored.agg(F.coalesce(F.max("serial_id") + 1, F.lit(0))).first()[0]
    rows = tagged.filter(F.col("reason").isNull()).select(*STG_WORLD_COLUMNS)
    surrogate_key(rows).withColumn("serial_id", F.col("serial_id") + start).write.parquet(f"{work}/numbered")
    write_star(warehouse, spark.read.parquet(f"{work}/numbered"), WORLD_STAR, "fact_world", WORLD_FACT_KEYS, load_id)
    warehouse.write_batch(LEDGER, objects, load_id)
    return found


def loaded_star_world(warehouse: Warehouse) -> DataFrame:
    """The star put together again: ``serial_id``, the year whose objects its load took last, and the staging columns."""
    years = (warehouse.read(LEDGER, with_load_id=True).groupBy(LOAD_COLUMN)
             .agg(F.year(utc_date(F.max("modified_at"))).alias("load_year")))
    fact = warehouse.read("fact_world", with_load_id=True).join(years, on=LOAD_COLUMN)
    kept = [("serial_id", "serial_id"), ("load_year", "load_year")]
    return reassemble(fact, {table: warehouse.read(table) for table in WORLD_STAR}, WORLD_STAR,
                      kept + WORLD_REASSEMBLY, fact_columns=["load_year"])
