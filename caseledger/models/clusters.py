"""Clustering of locations by the shape of their epidemic curves (MLlib k-means).

A curve is the share of a country's cases that it had by each week of a common calendar.
It rises where cases came, so clusters group similar timing and shape regardless of
size, and a single week with a backlog moves it little.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.models.incidence import daily_incidence


def weekly_curves(series: DataFrame) -> DataFrame:
    """``location, curve, peak_week``: share of cases by each week of the common calendar."""
    inc = daily_incidence(series)
    span = inc.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span is None or span["first"] is None:
        return inc.select("location", F.array().cast("array<double>").alias("curve"), F.lit(0).alias("peak_week"))
    first = F.lit(span["first"])
    weeks = (span["last"] - span["first"]).days // 7 + 1
    weekly = (inc.groupBy("location", F.floor(F.datediff("day", first) / 7).cast("int").alias("week"))
              .agg(F.sum("incidence").alias("cases")))
    per_location = weekly.groupBy("location").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "cases"))).alias("m"), F.sum("cases").alias("all"),
        F.max_by("week", "cases").alias("peak_week"))
    so_far = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda week: F.aggregate(
        F.map_values(F.map_filter("m", lambda other, _: other <= week)), F.lit(0.0), lambda total, cases: total + cases)
        / F.when(F.col("all") > 0, F.col("all")).otherwise(F.lit(1.0)))
    return per_location.select("location", so_far.alias("curve"), "peak_week")


def cluster_curves(series: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """``location, cluster, peak_week``: k-means over the normalised weekly curves."""
    curves = weekly_curves(series).withColumn("features", array_to_vector("curve")).checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(curves)
    return model.transform(curves).select("location", F.col("cluster").cast("int").alias("cluster"), "peak_week")
