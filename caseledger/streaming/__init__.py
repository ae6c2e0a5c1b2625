"""Structured Streaming jobs: incremental staging refresh, API monitors, keyed upserts."""
