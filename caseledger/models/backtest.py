"""Replays the seven-day forecast at every past week, each time with what was known then.

The model is that of :mod:`caseledger.models.forecast`: for each day ahead, a weighted linear model over averages of the
recent new cases of all countries.  Its least-squares solution needs only sums over the training rows.  They are added up
once per day on which a target became known, and running totals over the days then give every cutoff a model of its own,
without a training job for each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.models.forecast import FEATURES, HORIZONS, recent_averages
from caseledger.operators.series import gap_fill

#: Pull of a model towards the average of the last week, which it starts from.
PRIOR_WEIGHT = 1e-3
_PRIOR = [float(name == "avg_7") for name in FEATURES]
_PAIRS = [(one, two) for place, one in enumerate(FEATURES) for two in FEATURES[place:]]


def _known_series(series: DataFrame) -> DataFrame:
    """Each country's total for every calendar day, as it was known on that day, and its new cases.

    A rise over days without a report counts on the day that reported it, because nobody knew of it before.  A location
    is left out if any of its rows marks it as an aggregate.
    """
    aggregates = (series.filter(F.col("iso_code").startswith("OWID_"))
                  .select(F.col("location").alias("_aggregate")).distinct())
    places = series.join(aggregates, F.col("location").eqNullSafe(F.col("_aggregate")), "left_anti")
    by_day = Window.partitionBy("location").orderBy("day")
    rise = F.greatest(F.col("total_cases") - F.lag("total_cases").over(by_day), F.lit(0))
    return gap_fill(places).select("location", "day", "total_cases",
                                   F.coalesce(rise, F.lit(0)).cast("double").alias("incidence"))


def _sums(rows: DataFrame) -> DataFrame:
    """For each day ahead and day on which a target became known: the sums that least squares needs.

    They are decimals, whose sum doesn't depend on the order in which tasks finish.
    """
    targets = F.array(*[F.struct(F.lit(ahead).alias("ahead"), F.col(f"target_{ahead}").alias("target"))
                        for ahead in range(1, HORIZONS + 1)])
    known = (rows.select("day", "weight", *FEATURES, F.explode(targets).alias("_")).select("*", "_.ahead", "_.target")
             .filter(F.col("target").isNotNull()))

    def total(one: str, two: str) -> Column:
        return F.sum((F.col("weight") * F.col(one) * F.col(two)).cast("decimal(38,9)")).cast("double").alias(f"{one}*{two}")

    return known.groupBy("ahead", F.date_add("day", F.col("ahead")).alias("day")).agg(
        *[total(*pair) for pair in _PAIRS], *[total(name, "target") for name in FEATURES])


def _fit(sums: pd.DataFrame) -> pd.DataFrame:
    """The model of one day ahead for every Sunday, from the sums up to it."""
    sums = sums.sort_values("day")
    running = sums.drop(columns=["ahead", "day"]).cumsum()
    days = pd.to_datetime(sums["day"])
    sundays = pd.date_range(days.iloc[0], days.iloc[-1], freq="W-SUN")
    models = []
    for at in np.searchsorted(days, sundays, side="right") - 1:
        totals = running.iloc[at]
        squares = np.array([[totals.get(f"{one}*{two}", totals.get(f"{two}*{one}")) for two in FEATURES] for one in FEATURES])
        products = np.array([totals[f"{name}*target"] for name in FEATURES])
        models.append(np.linalg.solve(squares + PRIOR_WEIGHT * np.eye(len(FEATURES)),
                                      products + PRIOR_WEIGHT * np.array(_PRIOR)))
    return pd.DataFrame({"cutoff": sundays.date, "ahead": sums["ahead"].iloc[0], "model": models})


def backtest_forecasts(series: DataFrame) -> DataFrame:
    """``location, cutoff, forecast, actual, last_week``: new cases of the week after each cutoff.

    Cutoffs are the Sundays with a total seven days before and after.  ``forecast`` was learned from days up to the cutoff
    alone; ``actual`` and ``last_week`` are differences of totals and may be negative.  Locations with a short or flat
    history have a row for every week like all others.
    """
    known = _known_series(series)
    rows = recent_averages(known, "total_cases").checkpoint()
    models = (_sums(rows).groupBy("ahead").applyInPandas(_fit, "cutoff date, ahead int, model array<double>")
              .groupBy("cutoff").agg(F.array_sort(F.collect_list(F.struct("ahead", "model"))).alias("models")))
    by_day = Window.partitionBy("location").orderBy("day")
    weeks = rows.select("location", F.col("day").alias("cutoff"), F.array(*FEATURES).alias("averages"),
                        (F.lead("total_cases", 7).over(by_day) - F.col("total_cases")).alias("actual"),
                        (F.col("total_cases") - F.lag("total_cases", 7).over(by_day)).alias("last_week"))
    cutoffs = weeks.filter((F.dayofweek("cutoff") == 1) & F.col("actual").isNotNull() & F.col("last_week").isNotNull())

    def week(models: Column) -> Column:
        return F.aggregate(models, F.lit(0.0), lambda total, one: total + F.greatest(F.lit(0.0), F.aggregate(
            F.zip_with(one["model"], "averages", lambda factor, average: factor * average),
            F.lit(0.0), lambda sum_, part: sum_ + part)))

    return cutoffs.join(models, on="cutoff").select("location", "cutoff", week(F.col("models")).alias("forecast"),
                                                    "actual", "last_week")
