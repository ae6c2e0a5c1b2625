"""Parsing of report-time text into timestamps without zone.

Feeds write times in several layouts.  A timestamp is built from its parts with
``try_make_timestamp_ntz`` and any offset is subtracted, so the result is in UTC
whatever the session time zone, and text that fits no layout gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts:
#   compact   yyyyMMdd
#   iso_date  yyyy-MM-dd
#   iso_time  yyyy-MM-dd then T or space, HH:mm, optional :ss and fraction, optional Z or offset
#   us_date   M/d/yy or M/d/yyyy
#   us_time   M/d/yy or M/d/yyyy then a space and H:mm
COMPACT = r"^([0-9]{4})([0-9]{2})([0-9]{2})\z"
ISO = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
       r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(\.[0-9]+)?)?"
       r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z")
US = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})(?: ([0-9]{1,2}):([0-9]{2}))?\z"

ALL_FORMATS = ("compact", "iso_date", "iso_time", "us_date", "us_time")


def _parts(text: Column, pattern: str, groups: int) -> Column:
    """The capture groups of ``pattern`` as an array, from a single regex match.

    Replacing the whole text by its groups joined with a separator, then splitting,
    matches the pattern once per row instead of once per group.
    """
    template = "\u0001".join(f"${i}" for i in range(1, groups + 1))
    return F.split(F.regexp_replace(text, pattern, template), "\u0001")


def _with_parts(text: Column, pattern: str, groups: int, build) -> Column:
    """``build(parts)`` with the groups bound once, as the variable of a lambda.

    The parts are used by many sub-expressions inside conditional branches, where
    Spark does not share common sub-expressions; binding them evaluates the regex
    once per row.
    """
    return F.get(F.transform(F.array(_parts(text, pattern, groups)), build), 0)


def _int(parts: Column, index: int) -> Column:
    return F.get(parts, index).try_cast("int")


def _ntz(year, month, day, hour=None, minute=None, seconds=None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        year, month, day,
        F.coalesce(hour, zero) if hour is not None else zero,
        F.coalesce(minute, zero) if minute is not None else zero,
        F.coalesce(seconds, F.lit(0).cast("decimal(8,6)")) if seconds is not None
        else F.lit(0).cast("decimal(8,6)"))


def _iso(text: Column, with_time: bool) -> Column:
    return _with_parts(text, ISO, 8, lambda p: _iso_from_parts(p, with_time))


def _iso_from_parts(p: Column, with_time: bool) -> Column:
    second = F.coalesce(F.nullif(F.get(p, 5), F.lit("")), F.lit("0"))
    seconds = F.concat(second, F.substring(F.get(p, 6), 1, 7)).try_cast("decimal(8,6)")
    zone = F.get(p, 7)
    digits = F.regexp_replace(zone, "[^0-9]", "")
    offset_seconds = (F.when(zone.startswith("-"), -1).otherwise(1)
                      * (F.substring(digits, 1, 2).try_cast("int") * 3600
                         + F.coalesce(F.nullif(F.substring(digits, 3, 2), F.lit("")).try_cast("int"),
                                      F.lit(0)) * 60))
    local = _ntz(_int(p, 0), _int(p, 1), _int(p, 2), _int(p, 3), _int(p, 4), seconds)
    if not with_time:
        return F.when(F.get(p, 3) == "", local)
    return F.when((zone == "") | (zone == "Z"), local).otherwise(
        F.timestamp_add("SECOND", -offset_seconds, local))


def _us(text: Column, with_time: bool) -> Column:
    return _with_parts(text, US, 5, lambda p: _us_from_parts(p, with_time))


def _us_from_parts(p: Column, with_time: bool) -> Column:
    year = _int(p, 2)
    year = F.when(year < 100, year + 2000).otherwise(year)
    value = _ntz(year, _int(p, 0), _int(p, 1), _int(p, 3), _int(p, 4))
    return value if with_time else F.when(F.get(p, 3) == "", value)


def parse_timestamp(text: Column, formats: tuple[str, ...] = ALL_FORMATS) -> Column:
    """Parse text to ``timestamp_ntz`` in UTC, trying the given layouts in order.

    ``iso_time`` also accepts a plain date, and ``us_time`` a date without a time.
    Text that matches none of the layouts, or names an impossible date, is NULL.
    """
    text = text.cast("string")
    candidates = []
    if "compact" in formats:
        candidates.append(F.when(text.rlike(COMPACT), _ntz(
            F.substring(text, 1, 4).try_cast("int"), F.substring(text, 5, 2).try_cast("int"),
            F.substring(text, 7, 2).try_cast("int"))))
    if "iso_time" in formats or "iso_date" in formats:
        candidates.append(F.when(text.rlike(ISO), _iso(text, "iso_time" in formats)))
    if "us_time" in formats or "us_date" in formats:
        candidates.append(F.when(text.rlike(US), _us(text, "us_time" in formats)))
    return F.coalesce(*candidates).cast("timestamp_ntz")


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of a zoned timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def utc_hour(instant: Column) -> Column:
    """A zoned timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)
