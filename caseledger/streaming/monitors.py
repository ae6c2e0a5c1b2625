"""Streaming monitors and keyed upserts over the API fetch log and province reports.

Every job runs with ``availableNow``: it processes what has landed, checkpoints,
and stops.  Latest states are merged into keyed warehouse tables inside
``foreachBatch`` as a max over a total order, and counts are written as a load for
each batch, so replaying a batch after a failure changes nothing.

Hours and days also close.  A second stream with a watermark holds the counts of those
that are open and issues each once, when the watermark has passed its end.  What comes
later can't change the issued count.  It shows as late in the counts of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseledger.functions.times import ALL_FORMATS, parse_timestamp, utc_date, utc_hour
from caseledger.operators.series import PLACE
from caseledger.plans.warehouse import Warehouse
from caseledger.sources.api import explode_envelope
from caseledger.streaming.refresh import landed_lines
from caseledger.sources.listing import feed_of_path

API_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("status", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("body", T.StringType())])


def fetch_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of fetch-log rows landed as Parquet files."""
    reader = (spark.readStream.schema(API_DOCUMENT_SCHEMA)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _run(query_df: DataFrame, name: str, checkpoint: str, mode: str, handler) -> None:
    query = (query_df.writeStream.queryName(name).outputMode(mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def _merge_greatest(warehouse: Warehouse, table: str, updates: DataFrame, keys: list[str],
                    order: list[str]) -> None:
    """Merge rows into a keyed table, keeping per key the row greatest by ``order``.

    Grouping treats NULL keys as equal, and the struct comparison puts NULL lowest.
    The merged table is written as a new version and then published.
    """
    values = [c for c in warehouse.schema(table).fieldNames() if c not in keys]
    rest = [c for c in values if c not in order]
    merged = (warehouse.read(table).unionByName(updates.select(*keys, *values))
              .groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_b"))
              .select(*keys, *[F.col(f"_b.{c}").alias(c) for c in values]))
    warehouse.replace(table, merged)


# -- counts of closed windows --------------------------------------------------------------

def _beside_closed(counts: DataFrame, closed: DataFrame, window: str, count: str) -> DataFrame:
    """``counts`` with ``final``, whether the window is closed, and ``late_<count>``, what came after that."""
    keys = [name for name in closed.columns if name == window or name == "status"]
    newest = closed.agg(F.max(window).alias("_newest"))
    issued = closed.select(*keys, F.lit(0).cast("long").alias(count), F.col(count).alias("_issued"))
    summed = (counts.select(*keys, count, F.lit(0).cast("long").alias("_issued")).unionByName(issued)
              .groupBy(*keys).agg(F.sum(count).alias(count), F.sum("_issued").alias("_issued")))
    final = F.coalesce(F.col(window) <= F.col("_newest"), F.lit(False))
    # The newest closed window is a single row.
    return summed.join(F.broadcast(newest)).select(
        *keys, count, F.when(final, F.col(count) - F.col("_issued")).otherwise(0).alias(f"late_{count}"),
        final.alias("final"))


# -- hourly fetch outcomes ------------------------------------------------------------------

def _fetch_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("fetches"), F.count_if(F.col("attempt") > 1).alias("retries")]


def hourly_fetch_status(warehouse: Warehouse, landing: str, checkpoint: str, lateness: str = "1 hour") -> DataFrame:
    """Fetch outcomes per UTC hour and status, maintained as fetches stream in.

    Every batch writes its own counts as one load, which a replay of the batch replaces.
    An hour is the sum of its loads, so a fetch counts however late it lands.  An hour
    closes once a fetch ``lateness`` after its end was seen; see ``closed_fetch_hours``.
    """
    warehouse.create_tables(["hourly_fetch_status", "closed_fetch_hours"])
    hours = (fetch_stream(warehouse.spark, landing).withWatermark("fetched_at", lateness)
             .groupBy(F.window("fetched_at", "1 hour").alias("hour"), "status").agg(*_fetch_counts())
             .select(F.col("hour.start").alias("hour_start"), "status", "fetches", "retries"))

    def issue(batch: DataFrame, batch_id: int) -> None:
        warehouse.write_batch("closed_fetch_hours", batch, f"batch-{batch_id:08d}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.filter(F.col("fetched_at").isNotNull())
                  .groupBy(utc_hour(F.col("fetched_at")).alias("hour_start"), "status").agg(*_fetch_counts()))
        warehouse.write_batch("hourly_fetch_status", counts, f"batch-{batch_id:08d}")

    # Closing goes first, so that the counts of all fetches never lack one that was issued.
    _run(hours, "closed_fetch_hours", f"{checkpoint}/closed", "append", issue)
    _run(fetch_stream(warehouse.spark, landing), "hourly_fetch_status", f"{checkpoint}/all", "append", handle)
    return (warehouse.read("hourly_fetch_status").groupBy("hour_start", "status")
            .agg(F.sum("fetches").alias("fetches"), F.sum("retries").alias("retries")))


def closed_fetch_hours(warehouse: Warehouse) -> DataFrame:
    """``hour_start, status, fetches, late_fetches`` of the closed hours; ``fetches`` includes the late ones."""
    hours = _beside_closed(warehouse.read("hourly_fetch_status"), warehouse.read("closed_fetch_hours"),
                           "hour_start", "fetches")
    return hours.filter("final").drop("final")


# -- latest totals per country ----------------------------------------------------------------

def latest_by_country(warehouse: Warehouse, landing: str, checkpoint: str) -> DataFrame:
    """Each country's most recent totals from the stream of API fetches.

    The streaming aggregation keeps one state row per country; an element older
    than the country's current one does not change it.
    """
    warehouse.create_tables(["country_latest"])
    elements = explode_envelope(fetch_stream(warehouse.spark, landing))
    latest = (elements.select(F.col("Country").alias("country"),
                              parse_timestamp(F.col("Date"), ("iso_time",)).alias("as_of"),
                              F.col("TotalConfirmed").alias("total_confirmed"),
                              F.col("TotalDeaths").alias("total_deaths"))
              .filter(F.col("as_of").isNotNull())
              .groupBy("country").agg(F.max(F.struct("as_of", "total_confirmed", "total_deaths")).alias("b"))
              .select("country", "b.*"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _merge_greatest(warehouse, "country_latest", batch, ["country"],
                        ["as_of", "total_confirmed", "total_deaths"])

    _run(latest, "latest_by_country", checkpoint, "update", handle)
    return warehouse.read("country_latest")


# -- keyed upsert of the latest report per place -----------------------------------------------

def upsert_place_state(warehouse: Warehouse, landing: str, checkpoint: str) -> DataFrame:
    """Merge streamed province reports into one current row per place.

    Each batch is reduced to its best report per place, then merged: a place is
    inserted when new and replaced only by a newer report (ties by the greater
    counts), whatever the batch boundaries or arrival order.
    """
    warehouse.create_tables(["place_state"])
    lines = landed_lines(warehouse.spark, landing)
    province = lines.filter(feed_of_path(F.col("path")) == "province")

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = (batch.withColumn("last_report", parse_timestamp(F.col("last_update"), ALL_FORMATS))
                .filter(F.col("last_report").isNotNull())
                .groupBy(*PLACE).agg(F.max(F.struct("last_report", "confirmed", "deaths", "recovered",
                                                    "active")).alias("b"))
                .select(*PLACE, "b.*"))
        _merge_greatest(warehouse, "place_state", best, PLACE,
                        ["last_report", "confirmed", "deaths", "recovered", "active"])

    _run(province, "upsert_place_state", checkpoint, "append", handle)
    return warehouse.read("place_state")


# -- report counts per day, finalised by a watermark --------------------------------------------

def daily_report_counts(warehouse: Warehouse, landing: str, checkpoint: str,
                        lateness: str = "3 days") -> DataFrame:
    """``day, reports, late_reports, final``: province reports per report day.

    A day is final once a report of a day ``lateness`` after its end was seen.  Reports
    that come later still are counted in ``late_reports`` and in ``reports``, so the
    counts always sum to all reports, and ``reports - late_reports`` of a final day stays.
    """
    warehouse.create_tables(["daily_report_counts", "closed_report_days"])
    lines = landed_lines(warehouse.spark, landing).filter(feed_of_path(F.col("path")) == "province")
    reports = (lines.select(F.to_date(parse_timestamp(F.col("last_update"), ALL_FORMATS)).alias("day"))
               .filter(F.col("day").isNotNull()))
    days = (reports.select(F.timestamp_seconds(F.unix_date("day") * F.lit(86400).cast("long")).alias("start"))
            .withWatermark("start", lateness).groupBy(F.window("start", "1 day").alias("day"))
            .agg(F.count(F.lit(1)).alias("reports"))
            .select(utc_date(F.col("day.start")).alias("day"), "reports"))

    def issue(batch: DataFrame, batch_id: int) -> None:
        warehouse.write_batch("closed_report_days", batch, f"batch-{batch_id:08d}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("day").agg(F.count(F.lit(1)).alias("reports"))
        warehouse.write_batch("daily_report_counts", counts, f"batch-{batch_id:08d}")

    _run(days, "closed_report_days", f"{checkpoint}/closed", "append", issue)
    _run(reports, "daily_report_counts", f"{checkpoint}/all", "append", handle)
    return _beside_closed(warehouse.read("daily_report_counts"), warehouse.read("closed_report_days"), "day", "reports")
