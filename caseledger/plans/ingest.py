"""Ingest jobs: raw feeds to staging, with quarantine of rows staging cannot hold.

Each feed becomes one lazy plan (scan, route, normalise, conform) written as one
load of its staging table.  The write observes how many rows were accepted and
rejected, so the quarantine write runs only when a feed actually rejected rows.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caseledger.operators.conform import tag_us, tag_world
from caseledger.operators.normalize import (
    DEFAULT_SNAPSHOT_AS_OF, normalize_api_summary, normalize_country_series,
    normalize_province_report, normalize_state_testing, normalize_us_counts,
    normalize_world_snapshot,
)
from caseledger.plans.together import run_together
from caseledger.plans.warehouse import LOAD_COLUMN, ORIGIN, Warehouse
from caseledger.schemas import STG_US_COLUMNS, STG_WORLD_COLUMNS
from caseledger.sources.api import explode_envelope
from caseledger.sources.archives import union_by_name, world_snapshot_lines
from caseledger.sources.listing import lines_of_routed_objects

INGEST_REPORT = "feed string, target_table string, rows_appended bigint, rows_rejected bigint"

WORLD_FEEDS = ["api", "province", "series", "snapshot"]
US_FEEDS = ["testing", "us_counts"]


# -- candidates: normalised rows tagged with their origin, feed and rejection reason ---

def origin(source: str, unit: str, member: str | None = None) -> Column:
    """Where a row comes from: the kind of source, the unit of it, and the member of an archive."""
    return F.struct(F.lit(source).alias("source"), F.col(unit).cast("string").alias("unit"),
                    (F.col(member) if member else F.lit(None).cast("string")).alias("member")).alias(ORIGIN.name)


OBJECT, DOCUMENT = ("object", "path"), ("document", "doc_id")
MEMBER = ("member", "archive", "member")


def api_candidates(api_documents: DataFrame) -> DataFrame:
    return tag_world(normalize_api_summary(explode_envelope(api_documents), more=[origin(*DOCUMENT)])).withColumn("feed", F.lit("api"))


def province_candidates(province_reports: DataFrame, listing: DataFrame) -> DataFrame:
    lines = lines_of_routed_objects(province_reports, listing, "province")
    return tag_world(normalize_province_report(lines, [origin(*OBJECT)])).withColumn("feed", F.lit("province"))


def series_candidates(country_series: DataFrame, listing: DataFrame) -> DataFrame:
    lines = lines_of_routed_objects(country_series, listing, "series")
    return tag_world(normalize_country_series(lines, [origin(*OBJECT)])).withColumn("feed", F.lit("series"))


def snapshot_candidates(archive_lines: DataFrame, as_of: str = DEFAULT_SNAPSHOT_AS_OF) -> DataFrame:
    rows = world_snapshot_lines(archive_lines)
    return tag_world(normalize_world_snapshot(rows, as_of, [origin(*MEMBER)])).withColumn("feed", F.lit("snapshot"))


def testing_candidates(state_testing: DataFrame, listing: DataFrame) -> DataFrame:
    lines = lines_of_routed_objects(state_testing, listing, "testing")
    return tag_us(normalize_state_testing(lines, [origin(*OBJECT)])).withColumn("feed", F.lit("testing"))


def us_counts_candidates(archive_lines: DataFrame) -> DataFrame:
    rows = normalize_us_counts(union_by_name(archive_lines), [origin(*MEMBER)])
    return tag_us(rows).withColumn("feed", F.lit("us_counts"))


def rejected(tagged: DataFrame, columns: list[str]) -> DataFrame:
    """Quarantine rows: ``feed, reason``, the candidate columns and the origin, if known."""
    return tagged.filter(F.col("reason").isNotNull()).select("feed", "reason", *_with_origin(tagged, columns))


def accepted(tagged: DataFrame, columns: list[str]) -> DataFrame:
    """Staging rows: the candidate columns and the origin, if known."""
    return tagged.filter(F.col("reason").isNull()).select(*_with_origin(tagged, columns))


def _with_origin(tagged: DataFrame, columns: list[str]) -> list[str]:
    return columns + [ORIGIN.name] * (ORIGIN.name in tagged.columns)


# -- loading --------------------------------------------------------------------------

def load_feed(warehouse: Warehouse, tagged: DataFrame, feed: str, target: str, quarantine: str,
              columns: list[str]) -> dict:
    """Append the accepted rows of one feed and quarantine its rejected rows."""
    load_id = f"{feed}-{uuid.uuid4().hex[:12]}"
    observation = Observation(f"conform_{load_id}")
    observed = tagged.observe(observation, F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    written = warehouse.append(target, accepted(observed, columns), load_id=load_id)
    n_rejected = int(observation.get.get("rejected", 0))
    if n_rejected:
        warehouse.append(quarantine, rejected(tagged, columns), load_id=load_id)
    return {"feed": feed, "target_table": target, "rows_appended": written["rows"],
            "rows_rejected": n_rejected, "load_id": load_id}


def _report(spark: SparkSession, results: list[dict]) -> DataFrame:
    rows = [(r["feed"], r["target_table"], r["rows_appended"], r["rows_rejected"]) for r in results]
    return spark.createDataFrame(rows, INGEST_REPORT)


def ingest_api_summary(warehouse: Warehouse, api_documents: DataFrame) -> DataFrame:
    """Load every usable summary document into world staging; returns the appended rows."""
    result = load_feed(warehouse, api_candidates(api_documents), "api", "stg_world",
                       "quarantine_world", STG_WORLD_COLUMNS)
    return (warehouse.read("stg_world", with_load_id=True)
            .filter(F.col(LOAD_COLUMN) == result["load_id"]).select(*STG_WORLD_COLUMNS))


def ingest_object_store_feeds(warehouse: Warehouse, listing: DataFrame, province_reports: DataFrame,
                              state_testing: DataFrame, country_series: DataFrame) -> DataFrame:
    """Route bucket objects to the province, testing and series feeds and load them."""
    results = run_together([
        partial(load_feed, warehouse, province_candidates(province_reports, listing), "province", "stg_world",
                "quarantine_world", STG_WORLD_COLUMNS),
        partial(load_feed, warehouse, testing_candidates(state_testing, listing), "testing", "stg_us",
                "quarantine_us", STG_US_COLUMNS),
        partial(load_feed, warehouse, series_candidates(country_series, listing), "series", "stg_world",
                "quarantine_world", STG_WORLD_COLUMNS),
    ])
    return _report(warehouse.spark, results)


def ingest_archive_feeds(warehouse: Warehouse, archive_lines: DataFrame,
                         as_of: str = DEFAULT_SNAPSHOT_AS_OF) -> DataFrame:
    """Parse archived CSV members by header and load US counts and the world snapshot."""
    results = run_together([
        partial(load_feed, warehouse, us_counts_candidates(archive_lines), "us_counts", "stg_us",
                "quarantine_us", STG_US_COLUMNS),
        partial(load_feed, warehouse, snapshot_candidates(archive_lines, as_of), "world_snapshot", "stg_world",
                "quarantine_world", STG_WORLD_COLUMNS),
    ])
    return _report(warehouse.spark, results)


# -- whole-staging views without writing: used by checks that state the load's result ----

def world_candidates(api_documents: DataFrame, listing: DataFrame, province_reports: DataFrame,
                     country_series: DataFrame, archive_lines: DataFrame,
                     as_of: str = DEFAULT_SNAPSHOT_AS_OF) -> DataFrame:
    """All tagged world candidates of the four feeds (``feed``, ``reason``, columns)."""
    parts = [api_candidates(api_documents), province_candidates(province_reports, listing),
             series_candidates(country_series, listing), snapshot_candidates(archive_lines, as_of)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def us_candidates(listing: DataFrame, state_testing: DataFrame, archive_lines: DataFrame) -> DataFrame:
    """All tagged US candidates of the two feeds."""
    return testing_candidates(state_testing, listing).unionByName(us_counts_candidates(archive_lines))
