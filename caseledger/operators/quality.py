"""Quality checks and profiling, each reported as rows instead of raised.

Every check is an aggregation with map-side partial aggregation, so a hot key
costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = "table_name string, check_name string, observed bigint, passed boolean"

# Grouping columns of the duplicate check of each dimension.
DUPLICATE_KEYS = {
    "dim_world_confirmed": ["country", "conf_cases", "new_conf_cases", "total_conf", "date_conf"],
    "dim_world_active": ["state", "country", "act_cases", "critical_cases", "date_ser"],
    "dim_world_deaths": ["total_deaths", "new_deaths", "date_deaths"],
    "dim_world_recovered": ["total_recov", "date_recov"],
    "dim_us_confirmed": ["date_conf", "state", "conf_cases", "conf_cases_incr"],
    "dim_us_deaths": ["date_death", "death", "death_incr"],
    "dim_us_hospital": ["date_hosp", "hospitalized", "hospital_incr"],
}

# Declared primary key of each dimension.
PRIMARY_KEYS = {
    "dim_world_confirmed": "date_conf", "dim_world_active": "date_ser",
    "dim_world_deaths": "date_deaths", "dim_world_recovered": "date_recov",
    "dim_us_confirmed": "date_conf", "dim_us_deaths": "date_death", "dim_us_hospital": "date_hosp",
}

# Fact date keys and the dimension column each one refers to.
FOREIGN_KEYS = [
    ("fact_world", "date_conf", "dim_world_confirmed", "date_conf"),
    ("fact_world", "date_ser", "dim_world_active", "date_ser"),
    ("fact_world", "date_deaths", "dim_world_deaths", "date_deaths"),
    ("fact_world", "date_recov", "dim_world_recovered", "date_recov"),
    ("fact_us", "date_conf", "dim_us_confirmed", "date_conf"),
    ("fact_us", "date_death", "dim_us_deaths", "date_death"),
    ("fact_us", "date_hosp", "dim_us_hospital", "date_hosp"),
]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each table."""
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count")
                      for name, df in tables.items()])


def not_empty(table: str, df: DataFrame) -> DataFrame:
    """Check row: observed = row count, passed when at least one row."""
    return df.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit(table).alias("table_name"), F.lit("not_empty").alias("check_name"),
        "observed", (F.col("observed") >= 1).alias("passed"))


def duplicate_groups(df: DataFrame, columns: list[str], count_name: str = "count") -> DataFrame:
    """Groups of more than one row over ``columns``; NULL groups with NULL, NaN with NaN."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def count_and_duplicates(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Both audit rows of one table from one aggregation.

    Grouping by the duplicate columns gives the row count (sum of group sizes) and
    the duplicate total (sum of sizes of groups above one) in the same pass.
    """
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    totals = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                        .cast("bigint").alias("dups"))
    return totals.select(F.lit(table).alias("table_name"), F.explode(F.array(
        F.struct(F.lit("not_empty").alias("check_name"), F.col("rows").alias("observed"),
                 (F.col("rows") >= 1).alias("passed")),
        F.struct(F.lit("duplicates").alias("check_name"), F.col("dups").alias("observed"),
                 (F.col("dups") <= 1).alias("passed")))).alias("r")).select("table_name", "r.*")


def audit(staging: dict[str, DataFrame], dimensions: dict[str, DataFrame]) -> DataFrame:
    """Non-empty checks on staging and dimensions, and duplicate checks on dimensions."""
    rows = [not_empty(name, df) for name, df in staging.items()]
    rows += [count_and_duplicates(name, df, DUPLICATE_KEYS[name]) for name, df in dimensions.items()]
    return union_all(rows)


def check_primary_keys(dimensions: dict[str, DataFrame]) -> DataFrame:
    """Key values that are NULL or held by more than one row, per dimension."""
    return union_all([
        df.groupBy(F.col(PRIMARY_KEYS[name]).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("key_value").isNull() | (F.col("rows") > 1))
        .select(F.lit(name).alias("table_name"), "key_value", "rows")
        for name, df in dimensions.items()])


def orphans(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str,
            child_name: str, parent_name: str) -> DataFrame:
    """Distinct non-null child keys without a parent value, and the rows carrying them.

    Child keys are pre-aggregated (key, rows) before the anti join, so the join
    moves one row per distinct key instead of one per child row.
    """
    keys = (child.filter(F.col(child_column).isNotNull())
            .groupBy(F.col(child_column).alias("_k")).agg(F.count(F.lit(1)).alias("_rows")))
    parents = parent.select(F.col(parent_column).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    missing = keys.join(parents, on="_k", how="left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orphan_keys"),
                       F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows")) \
        .select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
                "orphan_keys", "orphan_rows")


def profile_nulls(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, rows, missing``: NULL, or NaN in a double column."""
    out = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for field in df.schema.fields:
            missing = F.col(field.name).isNull()
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                missing = missing | F.isnan(F.col(field.name))
            aggs.append(F.count_if(missing).alias(f"m_{field.name}"))
        stats = df.agg(*aggs)
        pairs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"m_{f.name}").alias("missing"))
                 for f in df.schema.fields]
        out.append(stats.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                F.explode(F.array(*pairs)).alias("p"))
                   .select("table_name", "p.column_name", "rows", "p.missing"))
    return union_all(out)


def profile_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, position, column_name, data_type, non_null, rows`` per column."""
    out = []
    for name, df in tables.items():
        stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count(F.col(f.name)).alias(f"n_{i}") for i, f in enumerate(df.schema.fields)])
        entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                            F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.col(f"n_{i}").alias("non_null"))
                   for i, f in enumerate(df.schema.fields)]
        out.append(stats.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                F.explode(F.array(*entries)).alias("e"))
                   .select("table_name", "e.position", "e.column_name", "e.data_type",
                           "e.non_null", "rows"))
    return union_all(out)
