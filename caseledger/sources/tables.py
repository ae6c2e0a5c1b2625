"""Reading the raw feed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseledger.session import share_library

RAW_FEEDS = ["api_documents", "object_listing", "province_reports", "state_testing",
             "country_series", "archive_lines"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet``; columns are pruned by the plan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class FeedTables:
    """The six raw feed tables under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        share_library(spark)
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_FEEDS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def all(self) -> dict[str, DataFrame]:
        return {name: read_table(self.spark, self.folder, name) for name in RAW_FEEDS}
