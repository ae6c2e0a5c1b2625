"""Looking over a load: its staging rows in order, and what it rejected."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseledger.plans import ingest
from caseledger.sources.tables import FeedTables

PREVIEW_COLUMNS = ["date", "country", "state", "conf_cases", "new_conf_cases", "total_conf", "act_cases",
                   "critical_cases", "new_deaths", "total_deaths", "new_recov", "total_recov", "conf_cases_incr",
                   "death", "death_incr", "hospitalized", "hospital_incr"]

# Ingest job, its feed, and whether the feed's rows have a country.
FEED_LOADS = [("ingest_api_summary", "api", True), ("ingest_object_store_feeds", "province", True),
              ("ingest_object_store_feeds", "series", True), ("ingest_object_store_feeds", "testing", False),
              ("ingest_archive_feeds", "snapshot", True), ("ingest_archive_feeds", "us_counts", False)]


def numbered(rows: DataFrame, order: list[str], position: str = "position") -> DataFrame:
    """``rows`` with their place in ascending order of ``order``, from 1 without gaps; NULL comes first.

    Ranges of the order are sorted in parallel.  Only the number of rows of each range is
    summed up in one place.
    """
    placed = (rows.repartitionByRange(*[F.col(name).asc_nulls_first() for name in order])
              .sortWithinPartitions(*[F.col(name).asc_nulls_first() for name in order])
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint()
              .withColumns({"_range": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND(2 ** 33 - 1)}))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    return (placed.join(starts, "_range").withColumn(position, F.col("_start") + F.col("_place") + 1)
            .drop("_range", "_place", "_start"))


def preview_staging(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of the staging tables, each table numbered by date, country, state and its other columns."""
    parts = []
    for name, rows in tables.items():
        own = [column for column in PREVIEW_COLUMNS if column in rows.columns]
        parts.append(numbered(rows, own).withColumn("table_name", F.lit(name)))
    whole = reduce(lambda one, two: one.unionByName(two, allowMissingColumns=True), parts)
    return whole.select("table_name", "position", *PREVIEW_COLUMNS)


def quarantine_summary(feeds: FeedTables) -> DataFrame:
    """Rows that each ingest job would reject, by feed and reason, zeros included."""
    spark, listing = feeds.spark, feeds.object_listing
    offered = [ingest.api_candidates(feeds.api_documents), ingest.province_candidates(feeds.province_reports, listing),
               ingest.series_candidates(feeds.country_series, listing),
               ingest.testing_candidates(feeds.state_testing, listing),
               ingest.snapshot_candidates(feeds.archive_lines), ingest.us_counts_candidates(feeds.archive_lines)]
    counted = (reduce(DataFrame.union, [rows.select("feed", "reason") for rows in offered])
               .groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("n")))
    totals = counted.groupBy(F.col("feed").alias("_feed")).agg(
        F.sum("n").alias("candidates"), F.map_from_entries(F.collect_list(F.when(
            F.col("reason").isNotNull(), F.struct("reason", "n")))).alias("rejected"))
    expected = spark.createDataFrame(
        [(load, feed, reason) for load, feed, has_country in FEED_LOADS
         for reason in ["country_too_long"] * has_country + ["state_too_long", "count_out_of_range"]],
        "load string, feed string, reason string")
    none = F.lit(0).cast("bigint")
    return (expected.join(totals, F.col("feed") == F.col("_feed"), "left")
            .select("load", "feed", "reason", F.coalesce("candidates", none).alias("candidates"),
                    F.coalesce(F.try_element_at("rejected", F.col("reason")), none).alias("quarantined")))
