"""Column builders: number and time parsing, path matching and CSV field splitting.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and need no Python worker.
"""

from caseledger.functions.numbers import (
    NUMBER_PATTERN, fill_zero, parse_number, prior_total, whole_number,
)
from caseledger.functions.times import (
    ALL_FORMATS, parse_timestamp, utc_date, utc_hour,
)
from caseledger.functions.text import csv_fields, field_by_name, trim_unicode

__all__ = [
    "NUMBER_PATTERN", "fill_zero", "parse_number", "prior_total", "whole_number",
    "ALL_FORMATS", "parse_timestamp", "utc_date", "utc_hour",
    "csv_fields", "field_by_name", "trim_unicode",
]
