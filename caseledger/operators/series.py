"""Analytics over the daily country series and the province reports.

Series queries first reduce the raw lines to one total per location and day (a
grouped aggregation with map-side combine, so republished or repeated lines cost
one partial row per task).  Windows then run per location over at most one row
per calendar day, which bounds every window partition by the calendar span, not
by the number of raw lines, however skewed the feed is.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.functions.numbers import whole_number
from caseledger.functions.text import trim_unicode
from caseledger.functions.times import ALL_FORMATS, parse_timestamp

PLACE = ["country_region", "province_state", "admin2"]


def _not_aggregate(iso_code: Column) -> Column:
    """Rows that are not aggregates such as World (iso codes starting ``OWID_``)."""
    return ~F.coalesce(iso_code.startswith("OWID_"), F.lit(False))


def _max_number(column: str) -> Column:
    c = F.col(column)
    return F.max(F.when(~F.isnan(c), c))


def series_day(series: DataFrame) -> Column:
    return F.to_date(parse_timestamp(F.col("date"), ("iso_date",)))


def countries(series: DataFrame) -> DataFrame:
    """The series without its aggregates, such as the world."""
    return series.filter(_not_aggregate(F.col("iso_code")))


def day_totals(series: DataFrame) -> DataFrame:
    """``location, day, total_cases``: greatest non-null total per location and day."""
    return (series.select("location", series_day(series).alias("day"), "total_cases")
            .filter(F.col("day").isNotNull())
            .groupBy("location", "day").agg(_max_number("total_cases").alias("_t"))
            .filter(F.col("_t").isNotNull())
            .select("location", "day", whole_number(F.col("_t")).alias("total_cases")))


def daily_new_cases(series: DataFrame) -> DataFrame:
    """``location, day, total_cases, previous_day, new_cases`` derived from totals."""
    w = Window.partitionBy("location").orderBy("day")
    totals = day_totals(series)
    return totals.select(
        "location", "day", "total_cases",
        F.lag("day").over(w).alias("previous_day"),
        (F.col("total_cases") - F.lag("total_cases").over(w)).alias("new_cases"))


def _day_number(day: Column) -> Column:
    return F.unix_date(day)


def rolling_new_cases(series: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of derived new cases over calendar days ``day-days+1 .. day``."""
    w = (Window.partitionBy("location").orderBy(_day_number(F.col("day")))
         .rangeBetween(-(days - 1), 0))
    base = daily_new_cases(series)
    return base.select("location", "day", F.avg("new_cases").over(w).alias(f"avg_{days}d"),
                       F.count("new_cases").over(w).cast("int").alias("days_used"))


def latest_totals(series: DataFrame) -> DataFrame:
    """``location, latest_day, total_cases`` of non-aggregate locations."""
    totals = day_totals(series.filter(_not_aggregate(F.col("iso_code"))))
    return totals.groupBy("location").agg(
        F.max("day").alias("latest_day"),
        F.max_by("total_cases", "day").alias("total_cases"))


def top_countries_by_cases(series: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations with the highest latest total, ranked 1..k.

    ``orderBy().limit()`` plans a top-k per partition and a final merge of k rows,
    with no global sort.
    """
    top = latest_totals(series).orderBy(F.col("total_cases").desc(), F.col("location").asc()).limit(k)
    w = Window.orderBy(F.col("total_cases").desc(), F.col("location").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "location", "latest_day",
                      "total_cases")


def case_fatality(series: DataFrame) -> DataFrame:
    """Latest day with both totals: cases, deaths and deaths / cases."""
    rows = series.filter(_not_aggregate(F.col("iso_code")))
    per_day = (rows.select("location", series_day(rows).alias("day"), "total_cases", "total_deaths")
               .filter(F.col("day").isNotNull())
               .groupBy("location", "day")
               .agg(_max_number("total_cases").alias("c"), _max_number("total_deaths").alias("d"))
               .filter(F.col("c").isNotNull() & F.col("d").isNotNull()))
    latest = per_day.groupBy("location").agg(
        F.max("day").alias("latest_day"),
        F.max_by(F.struct(whole_number(F.col("c")).alias("cases"),
                          whole_number(F.col("d")).alias("deaths")), "day").alias("v"))
    return latest.select("location", "latest_day", "v.cases", "v.deaths",
                         F.when(F.col("v.cases") != 0, F.col("v.deaths") / F.col("v.cases"))
                         .alias("fatality_ratio"))


def cases_per_million(series: DataFrame) -> DataFrame:
    rows = series.filter(_not_aggregate(F.col("iso_code")))
    population = rows.groupBy(F.col("location").alias("_place")).agg(F.max("population").alias("population"))
    latest = latest_totals(series).join(population, F.col("location").eqNullSafe(F.col("_place")), "left")
    return latest.select("location", "latest_day", "total_cases", "population",
                         F.when(F.col("population") != 0,
                                F.col("total_cases") * 1_000_000 / F.col("population"))
                         .alias("per_million"))


def weekly_by_continent(series: DataFrame) -> DataFrame:
    """New cases of each continent's locations summed by week starting Monday."""
    continent = (series.filter(F.col("continent").isNotNull())
                 .groupBy(F.col("location").alias("_place")).agg(F.max("continent").alias("continent")))
    base = daily_new_cases(series).filter(F.col("new_cases").isNotNull())
    joined = base.join(continent, F.col("location").eqNullSafe(F.col("_place")))
    return (joined.groupBy("continent", F.to_date(F.date_trunc("week", F.col("day"))).alias("week_start"))
            .agg(F.sum("new_cases").alias("new_cases"),
                 F.count_distinct(F.struct("location")).alias("locations")))


def gap_fill(series: DataFrame) -> DataFrame:
    """Every calendar day between a location's first and last total, carrying totals.

    Each total stands for its own day and the days up to the next one.
    """
    until = F.date_sub(F.lead("day").over(Window.partitionBy("location").orderBy("day")), 1)
    held = day_totals(series).withColumn("_until", F.coalesce(until, F.col("day")))
    return (held.select("location", F.explode(F.sequence("day", "_until")).alias("_day"), "total_cases", "day")
            .select("location", F.col("_day").alias("day"), "total_cases",
                    (F.col("_day") != F.col("day")).alias("filled")))


def negative_corrections(series: DataFrame) -> DataFrame:
    """Location-days whose series reports negative new cases, from one aggregation."""
    negative = F.col("new_cases") < 0
    return (series.groupBy("location", "date").agg(
        F.min(F.when(negative, F.col("new_cases"))).alias("new_cases"),
        _max_number("total_cases").alias("total_cases"),
        F.count_if(negative).alias("reports"))
        .filter(F.col("reports") > 0))


def doubling_time(series: DataFrame, min_total: int = 100) -> DataFrame:
    """Days each location's total took to double, found per location in one pass.

    Totals may fall between days, so the latest earlier day at or below half the
    total cannot be found by a running window.  Each location's day totals (one row
    per calendar day) are grouped and scanned with numpy.
    """
    import numpy as np
    import pandas as pd

    def per_location(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day").reset_index(drop=True)
        totals = pdf["total_cases"].to_numpy(dtype="float64")
        days = pdf["day"].to_numpy()
        half_idx = np.full(len(pdf), -1)
        # Earlier days that a later day with no more cases does not stand in for: their
        # totals rise, so the latest one at or below half is found by bisection.
        standing, at = [], []
        for i, total in enumerate(totals.tolist()):
            place = bisect_right(standing, total / 2)
            if total >= min_total and place:
                half_idx[i] = at[place - 1]
            keep_to = bisect_left(standing, total)
            del standing[keep_to:], at[keep_to:]
            standing.append(total)
            at.append(i)
        keep = totals >= min_total
        out = pdf.loc[keep, ["location", "day", "total_cases"]].copy()
        idx = half_idx[keep]
        half = [days[j] if j >= 0 else None for j in idx]
        out["half_day"] = pd.Series(half, index=out.index, dtype="object")
        out["days_to_double"] = pd.Series(
            [(d - h).days if h is not None else None for d, h in zip(out["day"], half)],
            index=out.index, dtype="Int32")
        return out

    return day_totals(series).groupBy("location").applyInPandas(
        per_location, "location string, day date, total_cases bigint, half_day date, days_to_double int")


# -- province reports -----------------------------------------------------------------

def report_times(reports: DataFrame) -> DataFrame:
    """Distinct non-null report-time texts with their row counts and parsed value."""
    return (reports.filter(F.col("last_update").isNotNull())
            .groupBy("last_update").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("parsed", parse_timestamp(F.col("last_update"), ALL_FORMATS)))


def parsed_reports(reports: DataFrame) -> DataFrame:
    return (reports.withColumn("report_time", parse_timestamp(F.col("last_update"), ALL_FORMATS))
            .filter(F.col("report_time").isNotNull()))


def latest_report_per_place(reports: DataFrame) -> DataFrame:
    """Each place's most recent report, ties broken by the greatest counts, NULL lowest.

    One aggregation of ``max(struct(...))``: structs compare field by field with
    NULL lowest, and the aggregation combines map-side before the shuffle.
    """
    best = F.max(F.struct(F.col("report_time"), F.col("confirmed"), F.col("deaths"),
                          F.col("recovered"), F.col("active"))).alias("b")
    return (parsed_reports(reports).groupBy(*PLACE).agg(best)
            .select(*PLACE, F.col("b.report_time").alias("last_report"), "b.confirmed",
                    "b.deaths", "b.recovered", "b.active"))


def province_rollup(reports: DataFrame, series: DataFrame) -> DataFrame:
    """Province and county reports summed per country and day, beside the series."""
    rows = parsed_reports(reports).filter(F.col("confirmed").isNotNull() & ~F.isnan("confirmed"))
    per_place = (rows.groupBy(*PLACE, F.to_date("report_time").alias("day"))
                 .agg(F.max("confirmed").alias("place_total")))
    per_country = (per_place.groupBy(F.col("country_region").alias("country"), "day")
                   .agg(F.count(F.lit(1)).alias("places"),
                        whole_number(F.sum("place_total")).alias("province_sum")))
    totals = day_totals(series).select(F.col("location").alias("country"), "day",
                                       F.col("total_cases").alias("series_total"))
    return (per_country.join(totals, on=["country", "day"], how="left")
            .select("country", "day", "places", "province_sum", "series_total",
                    (F.col("province_sum") - F.col("series_total")).alias("difference")))


def dedupe_reports(reports: DataFrame) -> DataFrame:
    """Distinct report contents with their copies and the objects carrying them."""
    content = [c for c in reports.columns if c not in ("path", "line_no")]
    return reports.groupBy(*content).agg(F.count(F.lit(1)).alias("copies"),
                                         F.count_distinct("path").alias("objects"))


def match_key(name: Column) -> Column:
    """A country name without surrounding white space and in lower case."""
    return F.lower(trim_unicode(name))


def reconcile_place_names(reports: DataFrame, series: DataFrame) -> DataFrame:
    """Map name variants differing in case or surrounding white space to one spelling."""
    names = (reports.select(F.col("country_region").alias("raw_name"))
             .unionAll(series.select(F.col("location").alias("raw_name")))
             .filter(F.col("raw_name").isNotNull())
             .groupBy("raw_name").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("match_key", match_key(F.col("raw_name"))))
    preferred = names.groupBy("match_key").agg(
        F.min(F.struct((-F.col("rows")).alias("neg"), F.col("raw_name"))).getField("raw_name")
        .alias("preferred"))
    return names.join(preferred, on="match_key").select("raw_name", "match_key", "preferred", "rows")


def feed_discrepancy(api_rows: DataFrame, series: DataFrame) -> DataFrame:
    """API confirmed totals against the series day totals for the same country and day."""
    api = (api_rows.filter(F.col("date").isNotNull() & F.col("total_conf").isNotNull())
           .groupBy("country", F.to_date("date").alias("day"))
           .agg(F.max(F.struct("date", "total_conf")).getField("total_conf").alias("api_total")))
    totals = day_totals(series).select(F.col("location").alias("country"), "day",
                                       F.col("total_cases").alias("series_total"))
    return api.join(totals, on=["country", "day"], how="inner").select(
        "country", "day", "api_total", "series_total",
        (F.col("api_total") - F.col("series_total")).alias("difference"))


def outlier_increments(series: DataFrame, lookback_days: int = 28, min_values: int = 14,
                       threshold: float = 5.0) -> DataFrame:
    """Location-days whose new cases stray from the median of the previous weeks.

    The window holds the values of the ``lookback_days`` calendar days before the
    day (at most one per day), so the median and the median absolute deviation
    are computed from a bounded array inside the JVM.
    """
    base = daily_new_cases(series).filter(F.col("new_cases").isNotNull())
    w = (Window.partitionBy("location").orderBy(_day_number(F.col("day")))
         .rangeBetween(-lookback_days, -1))
    with_window = base.withColumn("_w", F.collect_list("new_cases").over(w))

    def median(arr: Column) -> Column:
        s = F.array_sort(arr)
        n = F.size(s)
        mid = F.get(s, (n / 2).cast("int"))
        low = F.get(s, (n / 2).cast("int") - 1)
        return F.when(n % 2 == 1, mid.cast("double")).otherwise((low + mid) / 2.0)

    med = median(F.col("_w"))
    stats = (with_window.filter(F.size("_w") >= min_values)
             .withColumn("med", med)
             .withColumn("mad", median(F.transform("_w", lambda x: F.abs(x - F.col("med"))))))
    deviation = F.abs(F.col("new_cases") - F.col("med"))
    flagged = F.when(F.col("mad") > 0, deviation > threshold * F.col("mad")).otherwise(deviation != 0)
    return stats.filter(flagged).select("location", "day", "new_cases", "med", "mad")


def approx_distinct_places(reports: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct places per report day.

    By default the count is exact, from two aggregations: distinct (day, place)
    pairs first (combined map-side), then a count per day, so no task holds more
    than its share of pairs.  With ``rsd`` a HyperLogLog++ sketch per day is used
    instead, whose memory is fixed per day; its error on small days can exceed
    a few percent, because the sketch has no exact mode for small sets.
    """
    days = parsed_reports(reports).withColumn("day", F.to_date("report_time"))
    if rsd is not None:
        place = F.to_json(F.array(*[F.col(c) for c in PLACE]))
        return days.groupBy("day").agg(F.approx_count_distinct(place, rsd).alias("places"))
    pairs = days.select("day", *PLACE).distinct()
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("places"))


def approx_new_case_quantiles(series: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of each location's derived new cases (GK sketch)."""
    base = daily_new_cases(series).filter(F.col("new_cases").isNotNull())
    q = F.percentile_approx("new_cases", [0.5, 0.9], accuracy)
    return (base.groupBy("location").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("location", "n", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90")))


def top_places_by_reports(reports: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` places with the most report lines.

    Counts are exact: a grouped count combines map-side, so even a place holding a
    third of all lines costs one partial row per task, and the top-k is a bounded
    per-partition selection.
    """
    return (reports.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("reports"))
            .orderBy(F.col("reports").desc(), *[F.col(c).asc_nulls_first() for c in PLACE])
            .limit(k))
