"""Feed normalisers: each raw feed to the staging shape in one projection.

Every normaliser is a single ``select`` of built-in expressions: no shuffle, no
Python, one output row per input row.  Counts come out as bigint so that the
conform step can see values that do not fit the 32-bit staging columns.

``more`` columns, such as where a row came from, are computed from the input and kept.

The feeds disagree on missing values, and each rule is kept as the feed needs it:
the API keeps missing counts NULL, the province and series feeds fill with 0 after
subtracting, the snapshot fills before subtracting.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.functions.numbers import fill_zero, parse_number, whole_number
from caseledger.functions.times import ALL_FORMATS, parse_timestamp
from caseledger.schemas import STG_US_COLUMNS, STG_WORLD_COLUMNS

# Time given to every row of the undated world snapshot unless a caller says otherwise.
DEFAULT_SNAPSHOT_AS_OF = "2019-05-22 00:27:53"



def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _no_text() -> Column:
    return F.lit(None).cast("string")


def _world(country, state, conf_cases, new_conf_cases, total_conf, act_cases, critical_cases,
           new_deaths, total_deaths, new_recov, total_recov, date) -> list[Column]:
    values = [country, state, conf_cases, new_conf_cases, total_conf, act_cases, critical_cases,
              new_deaths, total_deaths, new_recov, total_recov, date]
    out = []
    for name, value in zip(STG_WORLD_COLUMNS, values):
        kind = "string" if name in ("country", "state") else "timestamp_ntz" if name == "date" else "bigint"
        out.append(value.cast(kind).alias(name))
    return out


def _us(date, state, conf_cases, conf_cases_incr, death, death_incr, hospitalized,
        hospital_incr) -> list[Column]:
    values = [date, state, conf_cases, conf_cases_incr, death, death_incr, hospitalized,
              hospital_incr]
    out = []
    for name, value in zip(STG_US_COLUMNS, values):
        kind = "string" if name == "state" else "timestamp_ntz" if name == "date" else "bigint"
        out.append(value.cast(kind).alias(name))
    return out


def normalize_api_summary(elements: DataFrame, null_text: str | None = None,
                          more: Sequence[Column] = ()) -> DataFrame:
    """API elements (from ``explode_envelope``) to world staging; missing counts stay NULL.

    ``null_text`` optionally writes a literal text instead of NULL for the state.
    """
    c = F.col
    state = F.lit(null_text).cast("string") if null_text is not None else _no_text()
    return elements.select(*_world(
        c("Country"), state, c("TotalConfirmed") - c("NewConfirmed"), c("NewConfirmed"),
        c("TotalConfirmed"), _zero(), _zero(), c("NewDeaths"), c("TotalDeaths"), c("NewRecovered"),
        c("TotalRecovered"), parse_timestamp(c("Date"), ("iso_time",))), *more)


def _z(column: str) -> Column:
    return fill_zero(whole_number(F.col(column)))


def normalize_province_report(lines: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """Province report lines (totals, no increments) to world staging."""
    c = F.col
    return lines.select(*_world(
        c("country_region"), c("province_state"), _z("confirmed"), _zero(), _z("confirmed"),
        _z("active"), _zero(), _zero(), _z("deaths"), _zero(), _z("recovered"),
        parse_timestamp(c("last_update"), ALL_FORMATS)), *more)


def normalize_country_series(lines: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """Daily country series lines to world staging: subtract first, then fill gaps."""
    c = F.col
    prior = fill_zero(whole_number(c("total_cases") - c("new_cases")))
    return lines.select(*_world(
        c("location"), _no_text(), prior, _z("new_cases"), _z("total_cases"), _zero(), _zero(),
        _z("new_deaths"), _z("total_deaths"), _zero(), _zero(),
        parse_timestamp(c("date"), ("iso_date",))), *more)


def _n0(column: str) -> Column:
    return fill_zero(parse_number(F.col(column)))


def normalize_state_testing(lines: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """State testing lines, counts as text with junk, to US staging; junk counts are 0."""
    c = F.col
    return lines.select(*_us(
        parse_timestamp(c("date"), ("compact", "iso_date")), c("state"), _n0("positive"),
        _n0("positiveIncrease"), _n0("death"), _n0("deathIncrease"), _n0("hospitalized"),
        _n0("hospitalizedIncrease")), *more)


def normalize_us_counts(rows: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """Archived US county lines (from ``union_by_name``) to US staging, one row per line."""
    c = F.col
    return rows.select(*_us(
        parse_timestamp(c("date"), ("iso_date", "us_date")), c("state_name"), _n0("confirmed"),
        _zero(), _n0("deaths"), _zero(), _zero(), _zero()), *more)


def normalize_world_snapshot(rows: DataFrame, as_of: str | datetime = DEFAULT_SNAPSHOT_AS_OF,
                             more: Sequence[Column] = ()) -> DataFrame:
    """The undated country snapshot to world staging: fill before subtracting, stamp ``as_of``."""
    c = F.col

    def n(column: str) -> Column:
        return parse_number(c(column))

    stamp = F.lit(str(as_of)).cast("timestamp_ntz")
    return rows.select(*_world(
        c("country"), _no_text(), fill_zero(n("total_cases") - fill_zero(n("new_cases"))),
        fill_zero(n("new_cases")), fill_zero(n("total_cases")), fill_zero(n("active_cases")),
        fill_zero(n("serious_critical_cases")), fill_zero(n("new_deaths")),
        fill_zero(n("total_deaths")), _zero(), fill_zero(n("total_recovered")), stamp), *more)
