"""Daily incidence per location on a contiguous calendar, the input of the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseledger.operators.series import countries, day_totals


def daily_incidence(series: DataFrame) -> DataFrame:
    """``location, day, total_cases, incidence``: one row per calendar day per country.

    A rise between two reported totals is spread evenly over the days it covers, and
    downward corrections count as 0 new cases.  A country's first day has 0.
    """
    by_day = Window.partitionBy("location").orderBy("day")
    steps = (day_totals(countries(series))
             .withColumns({"_before": F.lag("day").over(by_day), "_total": F.lag("total_cases").over(by_day)}))
    days = F.coalesce(F.datediff("day", "_before"), F.lit(1))
    rise = F.greatest(F.coalesce(F.col("total_cases") - F.col("_total"), F.lit(0)), F.lit(0)) / days
    first = F.coalesce(F.date_add("_before", 1), F.col("day"))
    return steps.select("location", F.explode(F.sequence(first, "day")).alias("day"),
                        "total_cases", rise.cast("double").alias("incidence"))
