"""Panels: one row per place and day that brings together what several feeds say of it.

Every feed is projected to the panel's columns first, and one aggregation merges them.  It combines rows before the
shuffle, so repeated lines and places with very many of them cost little, and no feed is joined to another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.functions.numbers import parse_number, whole_number
from caseledger.functions.times import parse_timestamp
from caseledger.operators.series import match_key


def _reported(feed: int, name: str, time: str, confirmed: Column, deaths: Column, recovered: Column) -> list[Column]:
    """A feed's country, day and counts; ``feed`` is its bit in the set of feeds."""
    return [match_key(F.col(name)).alias("country"), F.to_date(parse_timestamp(F.col(time))).alias("day"),
            confirmed.alias("confirmed"), deaths.alias("deaths"), recovered.alias("recovered"), F.lit(feed).alias("feed")]


def country_day_panel(api_elements: DataFrame, reports: DataFrame, series: DataFrame) -> DataFrame:
    """``country, day, confirmed, deaths, recovered, feeds``: the greatest counts of any feed, and how many have the day.

    Names that differ only in case or surrounding white space are one country.  Names that the series uses for an
    aggregate such as the world are left out, and so are rows without a name or day.  Of the province reports only those
    on whole countries count.
    """
    def whole(column: str) -> Column:
        return whole_number(F.col(column))

    unknown = F.lit(None).cast("bigint")
    rows = (api_elements.select(*_reported(1, "Country", "Date", F.col("TotalConfirmed"), F.col("TotalDeaths"),
                                           F.col("TotalRecovered")))
            .unionByName(reports.filter(F.col("province_state").isNull() & F.col("admin2").isNull()).select(
                *_reported(2, "country_region", "last_update", whole("confirmed"), whole("deaths"), whole("recovered"))))
            .unionByName(series.select(
                *_reported(4, "location", "date", whole("total_cases"), whole("total_deaths"), unknown))))
    merged = (rows.filter(F.col("country").isNotNull() & F.col("day").isNotNull()).groupBy("country", "day")
              .agg(*[F.max(count).alias(count) for count in ("confirmed", "deaths", "recovered")],
                   F.bit_count(F.bit_or("feed")).alias("feeds")))
    aggregates = (series.filter(F.col("iso_code").startswith("OWID_"))
                  .select(match_key(F.col("location")).alias("country")).distinct())
    return merged.join(aggregates, on="country", how="left_anti")


def us_state_day_panel(testing: DataFrame, county_rows: DataFrame) -> DataFrame:
    """``state_fips, day`` with the greatest counts of state testing, and county counts added up.

    ``county_rows`` are archived lines by column name.  A county counts once with its greatest values, however many
    archives and lines it is in, and lines without a county code are one county.  Rows without a state number or day are
    left out.  A measure that no row of the state and day gives is NULL.
    """
    def number(column: str, name: str) -> Column:
        return F.max(parse_number(F.col(column))).alias(name)

    tested = (testing.withColumn("day", F.to_date(parse_timestamp(F.col("date"), ("compact", "iso_date"))))
              .filter(F.col("fips").isNotNull() & F.col("day").isNotNull())
              .groupBy(F.col("fips").alias("state_fips"), "day")
              .agg(number("positive", "positives"), number("totalTestResults", "tests"),
                   number("hospitalized", "hospitalized"), number("death", "deaths")))
    counties = (county_rows.withColumn("day", F.to_date(parse_timestamp(F.col("date"), ("iso_date", "us_date"))))
                .filter(F.col("state_fips").isNotNull() & F.col("day").isNotNull())
                .groupBy("state_fips", "day", "county_fips")
                .agg(number("confirmed", "county_confirmed"), number("deaths", "county_deaths"))
                .withColumn("counties", F.lit(1)))
    both = tested.unionByName(counties.drop("county_fips"), allowMissingColumns=True)
    return both.groupBy("state_fips", "day").agg(
        *[F.max(measure).alias(measure) for measure in ("positives", "tests", "hospitalized", "deaths")],
        F.coalesce(F.sum("counties"), F.lit(0)).cast("bigint").alias("counties"),
        F.sum("county_confirmed").alias("county_confirmed"), F.sum("county_deaths").alias("county_deaths"))
