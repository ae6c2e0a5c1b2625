"""Declared schemas: the staging, dimension, fact and report tables of the warehouse.

Staging and star tables use the warehouse's established column names.
Widths (``VARCHAR(n)``) and 32-bit counts are enforced by the conform step before
any write, so stored tables only hold rows the declared types can represent.
"""

from __future__ import annotations

from pyspark.sql import types as T

INT32_MIN, INT32_MAX = -2147483648, 2147483647

STG_WORLD_COUNTS = ["conf_cases", "new_conf_cases", "total_conf", "act_cases", "critical_cases",
                    "new_deaths", "total_deaths", "new_recov", "total_recov"]
STG_WORLD_COLUMNS = ["country", "state", *STG_WORLD_COUNTS, "date"]
STG_US_COUNTS = ["conf_cases", "conf_cases_incr", "death", "death_incr", "hospitalized",
                 "hospital_incr"]
STG_US_COLUMNS = ["date", "state", *STG_US_COUNTS]

# Character limits of the staging text columns.
WORLD_WIDTHS = {"country": 45, "state": 45}
US_WIDTHS = {"state": 64}


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


def candidate_schema(columns: list[str], counts: list[str]) -> T.StructType:
    """Normaliser output: text columns as string, counts as bigint, date as timestamp_ntz."""
    spec = []
    for c in columns:
        if c in counts:
            spec.append((c, T.LongType()))
        elif c == "date":
            spec.append((c, T.TimestampNTZType()))
        else:
            spec.append((c, T.StringType()))
    return _fields(spec)


WORLD_CANDIDATE = candidate_schema(STG_WORLD_COLUMNS, STG_WORLD_COUNTS)
US_CANDIDATE = candidate_schema(STG_US_COLUMNS, STG_US_COUNTS)

# Stored tables: name -> (columns with types).  Dimensions and facts also carry
# serial_id so that the star can be reassembled without joining on a shared date.
INT = T.IntegerType()
TS = T.TimestampNTZType()
STR = T.StringType()
LONG = T.LongType()

TABLES: dict[str, T.StructType] = {
    "stg_world": _fields([("country", STR), ("state", STR)] + [(c, INT) for c in STG_WORLD_COUNTS]
                         + [("date", TS)]),
    "stg_us": _fields([("date", TS), ("state", STR)] + [(c, INT) for c in STG_US_COUNTS]),
    "dim_world_confirmed": _fields([("country", STR), ("conf_cases", INT), ("new_conf_cases", INT),
                                    ("total_conf", INT), ("date_conf", TS), ("serial_id", LONG)]),
    "dim_world_active": _fields([("state", STR), ("country", STR), ("act_cases", INT),
                                 ("critical_cases", INT), ("date_ser", TS), ("serial_id", LONG)]),
    "dim_world_deaths": _fields([("total_deaths", INT), ("new_deaths", INT), ("date_deaths", TS),
                                 ("serial_id", LONG)]),
    "dim_world_recovered": _fields([("total_recov", INT), ("date_recov", TS), ("serial_id", LONG)]),
    "fact_world": _fields([("serial_id", LONG), ("date_conf", TS), ("date_ser", TS),
                           ("date_deaths", TS), ("date_recov", TS)]),
    "dim_us_confirmed": _fields([("date_conf", TS), ("state", STR), ("conf_cases", INT),
                                 ("conf_cases_incr", INT), ("serial_id", LONG)]),
    "dim_us_deaths": _fields([("date_death", TS), ("death", INT), ("death_incr", INT),
                              ("serial_id", LONG)]),
    "dim_us_hospital": _fields([("date_hosp", TS), ("hospitalized", INT), ("hospital_incr", INT),
                                ("serial_id", LONG)]),
    "fact_us": _fields([("serial_id", LONG), ("date_conf", TS), ("date_death", TS),
                        ("date_hosp", TS)]),
    "quarantine_world": _fields([("feed", STR), ("reason", STR)]
                                + [(f.name, f.dataType) for f in WORLD_CANDIDATE.fields]),
    "quarantine_us": _fields([("feed", STR), ("reason", STR)]
                             + [(f.name, f.dataType) for f in US_CANDIDATE.fields]),
    "audit_report": _fields([("table_name", STR), ("check_name", STR), ("observed", LONG),
                             ("passed", T.BooleanType())]),
    "load_manifest": _fields([("source", STR), ("unit", STR), ("member", STR), ("feed", STR), ("rows_read", LONG),
                              ("rows_appended", LONG), ("rows_rejected", LONG)]),
    # The objects that each load of the world star took, with their write time.
    "loaded_objects": _fields([("path", STR), ("modified_at", T.TimestampType())]),
    # Keyed tables maintained by the streaming jobs.
    "place_state": _fields([("country_region", STR), ("province_state", STR), ("admin2", STR),
                            ("last_report", TS), ("confirmed", T.DoubleType()),
                            ("deaths", T.DoubleType()), ("recovered", T.DoubleType()),
                            ("active", T.DoubleType())]),
    "country_latest": _fields([("country", STR), ("as_of", TS), ("total_confirmed", LONG),
                               ("total_deaths", LONG)]),
    "hourly_fetch_status": _fields([("hour_start", T.TimestampType()), ("status", INT),
                                    ("fetches", LONG), ("retries", LONG)]),
    "daily_report_counts": _fields([("day", T.DateType()), ("reports", LONG)]),
    # Counts as they were when an hour or a day closed.
    "closed_fetch_hours": _fields([("hour_start", T.TimestampType()), ("status", INT),
                                   ("fetches", LONG), ("retries", LONG)]),
    "closed_report_days": _fields([("day", T.DateType()), ("reports", LONG)]),
}

# The eleven tables of the warehouse proper, in creation order.
WAREHOUSE_TABLES = ["stg_world", "stg_us", "dim_world_confirmed", "dim_world_active",
                    "dim_world_deaths", "dim_world_recovered", "fact_world", "dim_us_confirmed",
                    "dim_us_deaths", "dim_us_hospital", "fact_us"]
WORLD_DIMENSIONS = ["dim_world_confirmed", "dim_world_active", "dim_world_deaths",
                    "dim_world_recovered"]
US_DIMENSIONS = ["dim_us_confirmed", "dim_us_deaths", "dim_us_hospital"]

# Tables that are joined on one key, which their files are bucketed and sorted by.
BUCKET_KEY = "serial_id"
BUCKETED_TABLES = [*WORLD_DIMENSIONS, "fact_world", *US_DIMENSIONS, "fact_us"]

# Declared text widths written into the DDL of the stored tables.
DDL_WIDTHS = {("stg_world", "country"): 45, ("stg_world", "state"): 45, ("stg_us", "state"): 64,
              ("dim_world_confirmed", "country"): 45, ("dim_world_active", "state"): 45,
              ("dim_world_active", "country"): 45, ("dim_us_confirmed", "state"): 64}


def ddl(table: str) -> str:
    """Column list for ``CREATE TABLE``, with the declared widths."""
    parts = []
    for f in TABLES[table].fields:
        width = DDL_WIDTHS.get((table, f.name))
        type_sql = f"VARCHAR({width})" if width else f.dataType.simpleString()
        parts.append(f"`{f.name}` {type_sql}")
    return ", ".join(parts)


# Raw feed schemas, as the JSON-lines objects carry them.
PROVINCE_FIELDS = _fields([
    ("country_region", STR), ("province_state", STR), ("admin2", STR), ("last_update", STR),
    ("confirmed", T.DoubleType()), ("deaths", T.DoubleType()), ("recovered", T.DoubleType()),
    ("active", T.DoubleType()), ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
    ("combined_key", STR)])
TESTING_FIELDS = _fields([(n, STR) for n in [
    "date", "state", "positive", "negative", "positiveIncrease", "death", "deathIncrease",
    "hospitalized", "hospitalizedIncrease", "totalTestResults", "fips", "dataQualityGrade"]])
SERIES_FIELDS = _fields([
    ("iso_code", STR), ("continent", STR), ("location", STR), ("date", STR),
    ("total_cases", T.DoubleType()), ("new_cases", T.DoubleType()),
    ("total_deaths", T.DoubleType()), ("new_deaths", T.DoubleType()), ("population", LONG)])

# Feed lines as stored line by line: the object path and line number, then the fields.
LINE_KEY = [("path", STR), ("line_no", INT)]
PROVINCE_LINES = _fields(LINE_KEY + [(f.name, f.dataType) for f in PROVINCE_FIELDS.fields])
TESTING_LINES = _fields(LINE_KEY + [(f.name, f.dataType) for f in TESTING_FIELDS.fields])
SERIES_LINES = _fields(LINE_KEY + [(f.name, f.dataType) for f in SERIES_FIELDS.fields])
