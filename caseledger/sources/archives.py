"""CSV members of ZIP archives, held as text lines, parsed by each member's own header.

``archive_lines`` has one row per line of a member: ``archive, member, line_no, line``,
line 1 being the header.  Fields are bound to header names, never to positions,
because members of the same feed order their columns differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.functions.text import csv_fields, field_by_name

CSV_SUFFIX = ".csv"
MEMBER_KEY = ["archive", "member"]

# Member markers: archived US county counts and the undated world snapshot.
US_COUNTS_MARKER = "USAFacts"
WORLD_SNAPSHOT_MARKER = "worldometer"

# Union of the header names of the US county members.
US_COUNTY_COLUMNS = ["county_fips", "county_name", "state_name", "state_fips", "date", "confirmed",
                     "deaths", "lat", "long"]
# Header names of the world snapshot member that the staging load reads.
WORLD_SNAPSHOT_COLUMNS = ["country", "total_cases", "new_cases", "total_deaths", "new_deaths",
                          "total_recovered", "active_cases", "serious_critical_cases"]


def member_feed(member: Column) -> Column:
    """The feed of a member: ``us_counts``, ``world_snapshot`` or NULL (skipped)."""
    return (F.when(~member.endswith(CSV_SUFFIX), F.lit(None).cast("string"))
            .when(member.contains(US_COUNTS_MARKER), F.lit("us_counts"))
            .when(member.contains(WORLD_SNAPSHOT_MARKER), F.lit("world_snapshot")))


def _headers(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("line_no") == 1)
            .select(*MEMBER_KEY, csv_fields(F.col("line")).alias("header")))


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines of CSV members with their member's header and their split fields.

    Headers are one row per member, so the join's small side is measured by AQE and
    broadcast when it fits; a member holding most of the lines then needs no shuffle
    of its lines, and skew-join splitting covers the shuffled case.
    """
    csv = lines.filter(F.col("member").endswith(CSV_SUFFIX))
    data = csv.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    return (data.join(_headers(csv), on=MEMBER_KEY, how="inner")
            .select(*MEMBER_KEY, "line_no", "header", csv_fields(F.col("line")).alias("fields")))


def scan_csv_by_header(lines: DataFrame) -> DataFrame:
    """One row per data line and header column: ``archive, member, line_no, column_name, value``."""
    split = split_lines(lines)
    zipped = split.select(*MEMBER_KEY, "line_no",
                          F.posexplode("header").alias("pos", "column_name"), "fields")
    return zipped.select(*MEMBER_KEY, "line_no", "column_name",
                         F.get(F.col("fields"), F.col("pos")).alias("value"))


def select_by_header(lines: DataFrame, columns: list[str], member_filter: Column) -> DataFrame:
    """Data lines of the chosen members as columns named by the header union.

    A column the member's header lacks is NULL, as is an empty field.
    """
    split = split_lines(lines.filter(member_filter))
    return split.select(*MEMBER_KEY, "line_no",
                        *[field_by_name(F.col("header"), F.col("fields"), c).alias(c) for c in columns])


def union_by_name(lines: DataFrame, columns: list[str] = US_COUNTY_COLUMNS) -> DataFrame:
    """Stack the US county members of all archives by column name."""
    return select_by_header(lines, columns, member_feed(F.col("member")) == "us_counts")


def world_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Data lines of the world snapshot members, by header name."""
    return select_by_header(lines, WORLD_SNAPSHOT_COLUMNS,
                            member_feed(F.col("member")) == "world_snapshot")
