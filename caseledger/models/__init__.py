"""Epidemic models over the daily series: growth curves, reproduction number, forecasts, clusters.

All of them start from the daily totals per location (one row per calendar day), so
each per-location group is bounded by the calendar span rather than by raw lines.
"""
