"""Conforming candidate rows to the staging table: widths and the 32-bit count range.

A candidate fails when a text column is longer than its declared width (counted in
characters) or when a count does not fit a 32-bit integer.  The first failing
check names the reason; rows without a reason go to staging, the others to the
quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseledger.schemas import (
    INT32_MAX, INT32_MIN, STG_US_COUNTS, STG_WORLD_COUNTS, US_WIDTHS, WORLD_WIDTHS,
)


def rejection_reason(widths: dict[str, int], counts: list[str]) -> Column:
    """The first failing check of a candidate row, or NULL when the row fits."""
    reason = F.lit(None).cast("string")
    out_of_range = F.lit(False)
    for name in counts:
        out_of_range = out_of_range | F.coalesce(~F.col(name).between(INT32_MIN, INT32_MAX), F.lit(False))
    checks = [(F.coalesce(F.length(F.col(col)) > width, F.lit(False)), f"{col}_too_long")
              for col, width in widths.items()]
    checks.append((out_of_range, "count_out_of_range"))
    for condition, name in reversed(checks):
        reason = F.when(condition, F.lit(name)).otherwise(reason)
    return reason


def tag_world(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("reason", rejection_reason(WORLD_WIDTHS, STG_WORLD_COUNTS))


def tag_us(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("reason", rejection_reason(US_WIDTHS, STG_US_COUNTS))
