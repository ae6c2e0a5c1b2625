"""Time-varying reproduction number per location (Cori et al., 2013), inside the JVM.

R over a trailing window is estimated as the posterior mean of a Gamma prior
updated by the incidence and the total infectiousness, where infectiousness is the
incidence of the previous days weighted by the serial-interval distribution.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseledger.models.incidence import daily_incidence

# Serial interval: gamma with mean 4.7 days and standard deviation 2.9 days.
SERIAL_INTERVAL_MEAN = 4.7
SERIAL_INTERVAL_SD = 2.9
SERIAL_INTERVAL_DAYS = 20
# Gamma prior of R: shape 1, scale 5.
PRIOR_SHAPE = 1.0
PRIOR_SCALE = 5.0


def serial_interval_weights(mean: float = SERIAL_INTERVAL_MEAN, sd: float = SERIAL_INTERVAL_SD,
                            days: int = SERIAL_INTERVAL_DAYS) -> list[float]:
    """Gamma density at lags 1..days, normalised to sum to 1."""
    shape = (mean / sd) ** 2
    scale = sd ** 2 / mean
    dens = [math.exp((shape - 1) * math.log(s) - s / scale - math.lgamma(shape) - shape * math.log(scale))
            for s in range(1, days + 1)]
    total = sum(dens)
    return [d / total for d in dens]


def reproduction_number(series: DataFrame, window_days: int = 7) -> DataFrame:
    """``location, day, incidence, infectiousness, r_mean, r_sd`` per calendar day."""
    weights = serial_interval_weights()
    lags = len(weights)
    w_arr = F.array(*[F.lit(v) for v in weights])
    by_day = Window.partitionBy("location").orderBy("day")
    past = by_day.rowsBetween(-lags, -1)
    inc = daily_incidence(series)
    hist = inc.withColumn("_h", F.collect_list("incidence").over(past))
    n = F.size("_h")
    infectiousness = F.when(n == 0, F.lit(0.0)).otherwise(F.aggregate(
        F.sequence(F.lit(0), n - 1), F.lit(0.0),
        lambda acc, j: acc + F.get(F.col("_h"), j) * F.get(w_arr, n - j - 1)))
    trailing = by_day.rowsBetween(-(window_days - 1), 0)
    est = (hist.withColumn("infectiousness", infectiousness)
           .withColumn("_si", F.sum("incidence").over(trailing))
           .withColumn("_sl", F.sum("infectiousness").over(trailing))
           .withColumn("_k", F.count(F.lit(1)).over(trailing)))
    shape = F.lit(PRIOR_SHAPE) + F.col("_si")
    scale = 1.0 / (F.lit(1.0 / PRIOR_SCALE) + F.col("_sl"))
    valid = (F.col("_k") == window_days) & (F.col("_sl") > 0)
    return est.select("location", "day", "incidence", "infectiousness",
                      F.when(valid, shape * scale).alias("r_mean"),
                      F.when(valid, F.sqrt(shape) * scale).alias("r_sd"))
