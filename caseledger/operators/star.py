"""Star schemas: dense surrogate keys, dimension and fact projections, reassembly.

Dimensions keep their declared columns and add ``serial_id``, so the
star is reassembled by joining on the key; joining on a date would multiply rows,
because many places share one date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Dimension projections: target table -> [(staging column, dimension column)].
WORLD_STAR = {
    "dim_world_confirmed": [("country", "country"), ("conf_cases", "conf_cases"),
                            ("new_conf_cases", "new_conf_cases"), ("total_conf", "total_conf"),
                            ("date", "date_conf")],
    "dim_world_active": [("state", "state"), ("country", "country"), ("act_cases", "act_cases"),
                         ("critical_cases", "critical_cases"), ("date", "date_ser")],
    "dim_world_deaths": [("total_deaths", "total_deaths"), ("new_deaths", "new_deaths"),
                         ("date", "date_deaths")],
    "dim_world_recovered": [("total_recov", "total_recov"), ("date", "date_recov")],
}
WORLD_FACT_KEYS = ["date_conf", "date_ser", "date_deaths", "date_recov"]

US_STAR = {
    "dim_us_confirmed": [("date", "date_conf"), ("state", "state"), ("conf_cases", "conf_cases"),
                         ("conf_cases_incr", "conf_cases_incr")],
    "dim_us_deaths": [("date", "date_death"), ("death", "death"), ("death_incr", "death_incr")],
    "dim_us_hospital": [("date", "date_hosp"), ("hospitalized", "hospitalized"),
                        ("hospital_incr", "hospital_incr")],
}
US_FACT_KEYS = ["date_conf", "date_death", "date_hosp"]

# Distinct rows that are numbered together, and copies of one row that a task expands.
BUCKET_ROWS = 1 << 18
CHUNK_ROWS = 1 << 20


def surrogate_key(df: DataFrame, key: str = "serial_id", bucket_rows: int = BUCKET_ROWS,
                  chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Number the rows of ``df`` densely from 0 to n-1, repeatably over the same input.

    1. Identical rows are combined with their number of copies and written once, so the
       input is read a single time.
    2. Distinct rows are hashed into buckets, more of them the more rows there are; each
       bucket's rows are ordered by all columns and get running offsets.
    3. The bucket totals, one row per bucket, get global offsets.
    4. Each row's copies are dealt over tasks in chunks and expanded.
    """
    columns = df.columns
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).checkpoint()
    buckets = counted.count() // bucket_rows + 1
    counted = counted.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    in_bucket = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in columns]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    totals = counted.groupBy("_bucket").agg(F.sum("_copies").alias("_total"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    started = (counted.withColumn("_local", F.coalesce(F.sum("_copies").over(in_bucket), F.lit(0)))
               .join(offsets, on="_bucket").withColumn("_start", F.col("_offset") + F.col("_local")))
    chunks = started.select(*columns, F.explode(F.sequence(
        F.col("_start"), F.col("_start") + F.col("_copies") - 1, F.lit(chunk_rows).cast("bigint"))).alias("_from"),
        (F.col("_start") + F.col("_copies") - 1).alias("_last")).repartition("_from")
    return chunks.select(*columns, F.explode(F.sequence(
        "_from", F.least(F.col("_from") + chunk_rows - 1, "_last"))).alias(key))


def project_dimension(numbered: DataFrame, mapping: list[tuple[str, str]], key: str = "serial_id") -> DataFrame:
    return numbered.select(*[F.col(src).alias(dst) for src, dst in mapping], key)


def project_fact(numbered: DataFrame, date_keys: list[str], key: str = "serial_id",
                 date_column: str = "date") -> DataFrame:
    return numbered.select(key, *[F.col(date_column).alias(k) for k in date_keys])


def reassemble(fact: DataFrame, dimensions: dict[str, DataFrame], star: dict[str, list[tuple[str, str]]],
               output: list[tuple[str, str]], key: str = "serial_id",
               fact_columns: list[str] | None = None) -> DataFrame:
    """Join a fact to its keyed dimensions on the surrogate key.

    ``output`` lists (column, output name) in result order; a column named in several dimensions is taken from
    the first one.  It may name the key and the ``fact_columns`` too.
    """
    joined = fact.select(key, *(fact_columns or []))
    taken: set[str] = set()
    for table, mapping in star.items():
        wanted = [dst for _, dst in mapping if dst in {c for c, _ in output} and dst not in taken]
        taken.update(wanted)
        joined = joined.join(dimensions[table].select(key, *wanted), on=key, how="inner")
    return joined.select(*[F.col(src).alias(dst) for src, dst in output])


WORLD_REASSEMBLY = [("country", "country"), ("state", "state"), ("conf_cases", "conf_cases"),
                    ("new_conf_cases", "new_conf_cases"), ("total_conf", "total_conf"),
                    ("act_cases", "act_cases"), ("critical_cases", "critical_cases"),
                    ("new_deaths", "new_deaths"), ("total_deaths", "total_deaths"),
                    ("total_recov", "total_recov"), ("date_conf", "date")]
US_REASSEMBLY = [("date_conf", "date"), ("state", "state"), ("conf_cases", "conf_cases"),
                 ("conf_cases_incr", "conf_cases_incr"), ("death", "death"),
                 ("death_incr", "death_incr"), ("hospitalized", "hospitalized"),
                 ("hospital_incr", "hospital_incr")]
