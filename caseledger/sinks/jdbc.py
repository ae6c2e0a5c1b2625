"""Copying staging into an external SQL database in batched inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = 1000


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_rows: int = BATCH_ROWS, partitions: int | None = None, mode: str = "append") -> None:
    """Insert the rows into ``table`` at ``url`` in batches of ``batch_rows``.

    Each task opens one connection and inserts its partition; ``partitions`` bounds
    the number of concurrent connections the database sees.
    """
    out = df.coalesce(partitions) if partitions else df
    (out.write.format("jdbc").mode(mode)
     .option("url", url).option("dbtable", table).option("batchsize", str(batch_rows))
     .options(**(properties or {})).save())


def read_back_counts(spark: SparkSession, url: str, tables: list[str],
                     properties: dict[str, str] | None = None) -> DataFrame:
    """``table_name, row_count`` as the database reports them."""
    frames = []
    for table in tables:
        counted = (spark.read.format("jdbc").option("url", url)
                   .option("query", f"SELECT COUNT(*) AS row_count FROM {table}")
                   .options(**(properties or {})).load())
        frames.append(counted.select(F.lit(table).alias("table_name"),
                                     F.col("row_count").cast("bigint").alias("row_count")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def load_warehouse_jdbc(stg_world: DataFrame, stg_us: DataFrame, url: str,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Copy both staging tables and report the row counts read back from the database."""
    write_jdbc(stg_world, url, "stg_world", properties)
    write_jdbc(stg_us, url, "stg_us", properties)
    return read_back_counts(stg_world.sparkSession, url, ["stg_world", "stg_us"], properties)
