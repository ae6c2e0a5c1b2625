"""Readers: stored tables, the bucket listing, the summary API, JSON lines and ZIP/CSV."""
