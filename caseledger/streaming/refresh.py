"""Incremental refresh of staging as new feed objects land.

The landing folder receives JSON-lines files of feed lines; each record carries its
object ``path`` and ``line_no`` with the feed's fields.  A file stream with a
checkpoint reads every landed file exactly once across runs; ``availableNow``
processes everything present, then stops, so the job runs like a batch job on a
schedule and a rerun with nothing new appends nothing.

Exactly-once output: each micro-batch is written as its own load of the staging
table, named by the stream and batch id, in overwrite mode.  A batch replayed after
a failure (its offsets were logged but not committed) rewrites the same load and
never doubles rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseledger.operators.conform import tag_us, tag_world
from caseledger.operators.normalize import (
    normalize_country_series, normalize_province_report, normalize_state_testing,
)
from caseledger.plans.warehouse import Warehouse
from caseledger.schemas import (
    LINE_KEY, PROVINCE_FIELDS, SERIES_FIELDS, STG_US_COLUMNS, STG_WORLD_COLUMNS, TESTING_FIELDS,
)
from caseledger.sources.listing import feed_of_path


def landed_line_schema() -> T.StructType:
    """Union of the three feeds' fields with the object path and line number."""
    fields: dict[str, T.DataType] = {name: dtype for name, dtype in LINE_KEY}
    for schema in (PROVINCE_FIELDS, TESTING_FIELDS, SERIES_FIELDS):
        for f in schema.fields:
            fields.setdefault(f.name, f.dataType)
    return T.StructType([T.StructField(n, t, True) for n, t in fields.items()])


# Feed -> (normaliser, tagger, staging table, quarantine table, staging columns).
FEED_TARGETS = {
    "province": (normalize_province_report, tag_world, "stg_world", "quarantine_world", STG_WORLD_COLUMNS),
    "series": (normalize_country_series, tag_world, "stg_world", "quarantine_world", STG_WORLD_COLUMNS),
    "testing": (normalize_state_testing, tag_us, "stg_us", "quarantine_us", STG_US_COLUMNS),
}


def landed_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed feed lines, files taken oldest first."""
    reader = (spark.readStream.schema(landed_line_schema())
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.json")
              .option("mode", "FAILFAST"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(landing)


def apply_batch(warehouse: Warehouse, lines: DataFrame, feeds: list[str], load_id: str) -> dict[str, int]:
    """Route, normalise, conform and write one batch of landed lines, idempotently."""
    routed = lines.withColumn("_feed", feed_of_path(F.col("path")))
    counts: dict[str, int] = {}
    for feed in feeds:
        normaliser, tagger, target, quarantine, columns = FEED_TARGETS[feed]
        tagged = tagger(normaliser(routed.filter(F.col("_feed") == feed)))
        accepted = tagged.filter(F.col("reason").isNull()).select(*columns)
        rejected = tagged.filter(F.col("reason").isNotNull()).select(
            F.lit(feed).alias("feed"), "reason", *columns)
        counts[feed] = warehouse.write_batch(target, accepted, f"{load_id}-{feed}")["rows"]
        warehouse.write_batch(quarantine, rejected, f"{load_id}-{feed}")
    return counts


def incremental_refresh(warehouse: Warehouse, landing: str, checkpoint: str, feeds: list[str],
                        stream_name: str, max_files_per_trigger: int | None = None,
                        after_batch: Callable[[int, dict[str, int]], None] | None = None) -> list[dict]:
    """Bring staging up to date with every file landed since the last run.

    Returns one entry per micro-batch processed in this run.  ``after_batch`` is
    called once a batch's rows are written and before Spark commits the batch, for
    monitoring.
    """
    spark = warehouse.spark
    processed: list[dict] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            counts = apply_batch(warehouse, batch, feeds, f"{stream_name}-{batch_id:08d}")
        finally:
            batch.unpersist()
        processed.append({"batch_id": batch_id, **counts})
        if after_batch:
            after_batch(batch_id, counts)

    query = (landed_lines(spark, landing, max_files_per_trigger).writeStream
             .queryName(f"refresh_{stream_name}")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(write)
             .trigger(availableNow=True)
             .start())
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return processed
