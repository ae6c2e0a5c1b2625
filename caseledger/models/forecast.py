"""Seven-day forecasts of new cases, trained with MLlib across every location's history.

One linear model per horizon (direct multi-horizon forecasting) on averages of the
recent incidence.  Training is a distributed least-squares fit over all countries'
history, in which a day weighs less the more cases a country has, so that large
countries don't decide alone.  Forecasts start from each country's last day.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseledger.models.incidence import daily_incidence

HORIZONS = 7
FEATURES = ["lvl_0", "avg_7", "avg_7_lag7", "avg_7_lag14", "avg_28"]


def forecast_features(series: DataFrame) -> DataFrame:
    """Per location and day: averages of the recent incidence, and future targets."""
    return recent_averages(daily_incidence(series))


def recent_averages(inc: DataFrame, *more: str) -> DataFrame:
    """Features and targets from the ``incidence`` of every calendar day, with ``more`` columns kept."""
    by_day = Window.partitionBy("location").orderBy("day")

    def trailing_mean(days: int, lag: int = 0):
        return F.avg("incidence").over(by_day.rowsBetween(-(days - 1) - lag, -lag))

    # A country with a short history is forecast from what there is.
    recent = trailing_mean(7)
    return inc.select(
        "location", "day", "incidence", *more,
        F.col("incidence").alias("lvl_0"),
        recent.alias("avg_7"),
        F.coalesce(trailing_mean(7, 7), recent).alias("avg_7_lag7"),
        F.coalesce(trailing_mean(7, 14), trailing_mean(7, 7), recent).alias("avg_7_lag14"),
        trailing_mean(28).alias("avg_28"),
        (1 / (1 + trailing_mean(28))).alias("weight"),
        *[F.lead("incidence", h).over(by_day).alias(f"target_{h}") for h in range(1, HORIZONS + 1)])


def train(features: DataFrame, reg_param: float = 1e-6):
    """One fitted model per horizon, trained on the rows whose target is known."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = assembler.transform(features)
    models = {}
    for h in range(1, HORIZONS + 1):
        target = f"target_{h}"
        lr = LinearRegression(featuresCol="features", labelCol=target, regParam=reg_param,
                              elasticNetParam=0.0, solver="normal", fitIntercept=False, weightCol="weight")
        models[h] = lr.fit(rows.filter(F.col(target).isNotNull()))
    return models


def predict(models, origins: DataFrame) -> DataFrame:
    """``location, origin_day, day, horizon, predicted_new_cases`` for each origin row."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = assembler.transform(origins)
    parts = []
    for h, model in models.items():
        scored = model.transform(rows).select(
            "location", F.col("day").alias("origin_day"), F.date_add("day", h).alias("day"),
            F.lit(h).alias("horizon"),
            F.greatest("prediction", F.lit(0.0)).alias("predicted_new_cases"))
        parts.append(scored)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def forecast_country_cases(series: DataFrame) -> DataFrame:
    """Forecast the seven days after each location's last reported day."""
    features = forecast_features(series).checkpoint()
    models = train(features)
    last = features.groupBy("location").agg(F.max_by(F.struct("day", *FEATURES), "day").alias("last"))
    return predict(models, last.select("location", "last.*"))
