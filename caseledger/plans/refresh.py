"""The entry job: reset, ingest all six feeds, load both stars, audit."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from caseledger.operators import quality
from caseledger.plans import ingest
from caseledger.plans.ingest import ingest_api_summary, ingest_archive_feeds, ingest_object_store_feeds
from caseledger.plans.star_load import load_star_us, load_star_world
from caseledger.plans.together import run_together
from caseledger.plans.warehouse import Warehouse
from caseledger.schemas import (
    STG_US_COLUMNS, STG_WORLD_COLUMNS, US_DIMENSIONS, WAREHOUSE_TABLES, WORLD_DIMENSIONS,
)
from caseledger.sources.tables import FeedTables


def load_all_feeds(warehouse: Warehouse, feeds: FeedTables,
                   tables: tuple[str, ...] = ("stg_world", "stg_us")) -> None:
    """Load every feed of the given staging tables (both by default), as the ingest jobs do."""
    if tables == ("stg_world", "stg_us"):
        run_together([
            partial(ingest_api_summary, warehouse, feeds.api_documents),
            partial(ingest_object_store_feeds, warehouse, feeds.object_listing, feeds.province_reports,
                    feeds.state_testing, feeds.country_series),
            partial(ingest_archive_feeds, warehouse, feeds.archive_lines)])
        return
    listing = feeds.object_listing
    world = [("api", lambda: ingest.api_candidates(feeds.api_documents)),
             ("province", lambda: ingest.province_candidates(feeds.province_reports, listing)),
             ("series", lambda: ingest.series_candidates(feeds.country_series, listing)),
             ("world_snapshot", lambda: ingest.snapshot_candidates(feeds.archive_lines))]
    us = [("testing", lambda: ingest.testing_candidates(feeds.state_testing, listing)),
          ("us_counts", lambda: ingest.us_counts_candidates(feeds.archive_lines))]
    loads = []
    if "stg_world" in tables:
        loads += [partial(ingest.load_feed, warehouse, tagged(), feed, "stg_world", "quarantine_world",
                          STG_WORLD_COLUMNS) for feed, tagged in world]
    if "stg_us" in tables:
        loads += [partial(ingest.load_feed, warehouse, tagged(), feed, "stg_us", "quarantine_us", STG_US_COLUMNS)
                  for feed, tagged in us]
    run_together(loads)


def build_warehouse(warehouse: Warehouse, feeds: FeedTables) -> None:
    """Reset every table, ingest every feed and load both stars."""
    warehouse.reset_tables(WAREHOUSE_TABLES + ["quarantine_world", "quarantine_us"])
    load_all_feeds(warehouse, feeds)
    run_together([partial(load_star_world, warehouse), partial(load_star_us, warehouse)])


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Non-empty and duplicate checks of the loaded tables, as report rows."""
    staging = {t: warehouse.read(t) for t in ["stg_world", "stg_us"]}
    dims = {t: warehouse.read(t).drop("serial_id") for t in WORLD_DIMENSIONS + US_DIMENSIONS}
    return quality.audit(staging, dims)


def refresh_warehouse(warehouse: Warehouse, feeds: FeedTables) -> DataFrame:
    """Reset, ingest, load and audit; the audit report is written and returned."""
    build_warehouse(warehouse, feeds)
    warehouse.create_tables(["audit_report"])
    report = audit_warehouse(warehouse)
    warehouse.replace("audit_report", report)
    return warehouse.read("audit_report")


def check_foreign_keys(warehouse: Warehouse, feeds: FeedTables) -> DataFrame:
    """Orphan fact date keys, and feed lines whose object the listing lacks."""
    parts = [quality.orphans(warehouse.read(child), ccol, warehouse.read(parent), pcol,
                             f"{child}.{ccol}", f"{parent}.{pcol}")
             for child, ccol, parent, pcol in quality.FOREIGN_KEYS]
    listing = feeds.object_listing
    for feed in ["province_reports", "state_testing", "country_series"]:
        parts.append(quality.orphans(getattr(feeds, feed), "path", listing, "path",
                                     f"{feed}.path", "object_listing.path"))
    return quality.union_all(parts)


def check_primary_keys(warehouse: Warehouse) -> DataFrame:
    return quality.check_primary_keys({t: warehouse.read(t) for t in WORLD_DIMENSIONS + US_DIMENSIONS})


__all__ = ["audit_warehouse", "build_warehouse", "check_foreign_keys", "check_primary_keys",
           "load_all_feeds", "refresh_warehouse"]
