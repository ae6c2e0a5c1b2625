"""Publishing staging as JSON: one record per line, or one document per country.

A country's document is written in parts: rows are range-partitioned by (country,
date, ...) and written under a folder per country, so a country holding a third of
all rows spans several tasks and part files.  Reading a folder's part files in name
order yields the document, a JSON array whose elements follow the sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseledger.schemas import STG_WORLD_COLUMNS

# Country folders: the name after a fixed prefix, so that an empty name and NULL
# (which Spark would both write to its default partition) stay apart.
COUNTRY_PREFIX = "c-"
NULL_COUNTRY_FOLDER = "null"


def epoch_millis(ts: Column) -> Column:
    """A timestamp without zone as integer milliseconds since 1970-01-01 00:00:00."""
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    return (days * 86_400_000 + F.hour(ts) * 3_600_000 + F.minute(ts) * 60_000
            + F.second(ts) * 1000 + F.date_format(ts, "SSS").cast("int"))


def iso_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with the fraction of a second when there is one."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.when(ts.isNull(), F.lit(None)).when(fraction == "", whole).otherwise(
        F.concat(whole, F.lit("."), fraction))


def staging_records(stg_world: DataFrame, date_as: str = "millis") -> DataFrame:
    """Staging rows with ``date`` converted for JSON: integer millis or ISO text."""
    date = epoch_millis(F.col("date")) if date_as == "millis" else iso_text(F.col("date"))
    return stg_world.select(*[c for c in STG_WORLD_COLUMNS if c != "date"], date.alias("date"))


def export_jsonl(stg_world: DataFrame, path: str) -> None:
    """One JSON object per staging row per line; every key present, nulls as null."""
    (staging_records(stg_world, "millis").write.mode("errorifexists")
     .option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path))


def write_country_documents(stg_world: DataFrame, path: str) -> None:
    """Write each country's rows as one JSON array, ordered by date then the other columns."""
    order = [F.col("date").asc_nulls_first()] + [F.col(c).asc_nulls_first()
                                                 for c in STG_WORLD_COLUMNS if c != "date"]
    folder = F.coalesce(F.concat(F.lit(COUNTRY_PREFIX), F.col("country")), F.lit(NULL_COUNTRY_FOLDER))
    record = F.to_json(F.struct(*[F.col(c) for c in STG_WORLD_COLUMNS if c != "date"],
                                iso_text(F.col("date")).alias("date")),
                       {"ignoreNullFields": "false"})
    per_country = Window.partitionBy("country").orderBy(*order)
    first = Window.partitionBy("country")
    numbered = (stg_world.withColumn("_folder", folder)
                .withColumn("_i", F.row_number().over(per_country))
                .withColumn("_n", F.count(F.lit(1)).over(first)))
    line = F.concat(F.when(F.col("_i") == 1, F.lit("[")).otherwise(F.lit("")), record,
                    F.when(F.col("_i") == F.col("_n"), F.lit("]")).otherwise(F.lit(",")))
    lines = numbered.select(F.col("_folder").alias("country"), "_i", line.alias("value"))
    ordered = (lines.repartitionByRange("country", "_i").sortWithinPartitions("country", "_i")
               .select("country", "value"))
    ordered.write.mode("errorifexists").partitionBy("country").text(path)


def read_country_documents(spark: SparkSession, path: str) -> DataFrame:
    """``country, n_records, document`` from the folders written above.

    The document of a country is the concatenation of its part files in name
    order; the result row holds it whole, as the caller asked for one document.
    """
    schema = "value string, country string"
    parts = (spark.read.schema(schema).text(path, wholetext=True)
             .withColumn("_file", F.input_file_name()))
    docs = parts.groupBy("country").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_file", "value"))),
                                 lambda s: s["value"]), "").alias("document"))
    records = spark.read.schema(schema).text(path).groupBy("country").agg(
        F.count(F.lit(1)).alias("n_records"))
    name = F.when(F.col("country") == NULL_COUNTRY_FOLDER, F.lit(None).cast("string")).otherwise(
        F.substring(F.col("country"), len(COUNTRY_PREFIX) + 1, 1 << 20))
    return docs.join(records, on="country").select(name.alias("country"), "n_records", "document")
