"""The bucket listing: prefixes, recursive discovery and routing of objects to feeds.

A listing is a DataFrame with at least ``path`` (the full object URI).  Routing is a
chain of ``when`` expressions on the path, so it prunes objects before any line of
them is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "s3://open-case-lake"

# The three feed prefixes of the bucket, as plain text at the start of a path.
FEED_PREFIXES = [
    f"{BUCKET}/enigma-jhu/json",
    f"{BUCKET}/rearc-covid-19-testing-data/json",
    f"{BUCKET}/rearc-covid-19-world-cases-deaths-testing/json",
]

# Feed markers in match order: the first marker a path contains names its feed.
FEED_MARKERS = [
    ("enigma-jhu", "province"),
    ("rearc-covid-19-testing-data", "testing"),
    ("rearc-covid-19-world-cases-deaths-testing", "series"),
]

JSON_SUFFIX = ".json"
EXCLUDED_MARKER = "VSWorkspaceState"


def prefix_of(path: Column, prefixes: list[str] = FEED_PREFIXES) -> Column:
    """The first prefix the path starts with, or NULL."""
    expr = F.lit(None).cast("string")
    for prefix in reversed(prefixes):
        expr = F.when(path.startswith(prefix), F.lit(prefix)).otherwise(expr)
    return expr


def is_readable_json(path: Column) -> Column:
    """A JSON object a feed may read: ends with ``.json`` and is not workspace state."""
    return path.endswith(JSON_SUFFIX) & ~path.contains(EXCLUDED_MARKER)


def feed_of_path(path: Column, markers: list[tuple[str, str]] = FEED_MARKERS) -> Column:
    """The feed a path names, first marker winning; NULL when the object is skipped."""
    expr = F.lit(None).cast("string")
    for marker, feed in reversed(markers):
        expr = F.when(path.contains(marker), F.lit(feed)).otherwise(expr)
    return F.when(is_readable_json(path), expr)


def scan_prefixes(listing: DataFrame, prefixes: list[str] = FEED_PREFIXES) -> DataFrame:
    """Every object under the feed prefixes, at any depth and with any name."""
    return (listing.select("path", prefix_of(F.col("path"), prefixes).alias("prefix"),
                           "size_bytes", "modified_at")
            .filter(F.col("prefix").isNotNull()))


def scan_recursive(listing: DataFrame, prefixes: list[str] = FEED_PREFIXES) -> DataFrame:
    """JSON objects under the prefixes at any depth, without workspace-state files."""
    return (scan_prefixes(listing, prefixes)
            .filter(is_readable_json(F.col("path")))
            .select("path", "size_bytes"))


def route_by_path(listing: DataFrame) -> DataFrame:
    """Every listed object with the feed it belongs to, or NULL when skipped."""
    return listing.select("path", feed_of_path(F.col("path")).alias("feed"))


def routed_objects(listing: DataFrame, feed: str | None = None) -> DataFrame:
    """Objects routed to a feed (or to any feed), with their listing metadata."""
    routed = listing.withColumn("feed", feed_of_path(F.col("path"))).filter(F.col("feed").isNotNull())
    if feed is not None:
        routed = routed.filter(F.col("feed") == feed)
    return routed


def lines_of_routed_objects(lines: DataFrame, listing: DataFrame, feed: str) -> DataFrame:
    """The feed lines whose object is listed and routed to ``feed``.

    A left-semi join on the path: each line is kept at most once, and AQE turns the
    join into a broadcast when the routed listing is measured to be small.
    """
    paths = routed_objects(listing, feed).select("path")
    return lines.join(paths, on="path", how="left_semi")
