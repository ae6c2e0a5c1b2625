"""Custom feeds: a caller's clean-and-load function between a reader and a sink."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Result = TypeVar("Result")


def run_custom_feed(source: DataFrame, clean: Callable[[DataFrame], DataFrame],
                    sink: Callable[[DataFrame], Result]) -> Result:
    """Apply ``clean`` to the source rows as a lazy transformation, then hand them to ``sink``."""
    return sink(source.transform(clean))
