"""The versions that a place's daily counts went through as objects restated them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseledger.operators.series import PLACE, parsed_reports
from caseledger.sources.listing import routed_objects

COUNTS = ["confirmed", "deaths", "recovered", "active"]


def report_revisions(reports: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per place, day and version: its counts, and from when to when they were the latest.

    An object states the greatest of each count that its lines give for a place and day.  Objects are taken in the order
    in which they were written, and one that changes a count opens the next version.  Repeated lines and statements that
    change nothing open none.  The last version has no end.  NULL is a place's name like any other, and NaN counts as
    missing.

    Lines are reduced to statements before anything is joined or sorted, so an object that repeats a place very often
    costs no more than one that names it once.
    """
    greatest = [F.max(F.when(~F.isnan(count), F.col(count))).alias(count) for count in COUNTS]
    stated = (parsed_reports(reports).withColumn("day", F.to_date("report_time"))
              .groupBy("path", *PLACE, "day").agg(*greatest))
    objects = routed_objects(listing, "province").select("path", "modified_at")
    in_order = Window.partitionBy(*PLACE, "day").orderBy("modified_at", "path")
    counts = F.struct(*COUNTS)
    # The first statement has none before it, which differs from one without any counts.
    changed = (stated.join(objects, on="path")
               .withColumn("_changed", ~counts.eqNullSafe(F.lag(counts).over(in_order))).filter("_changed"))
    return changed.select(*PLACE, "day", F.row_number().over(in_order).alias("version"), *COUNTS,
                          F.col("modified_at").alias("valid_from"), F.lead("modified_at").over(in_order).alias("valid_to"))
