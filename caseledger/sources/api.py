"""The summary API: fetching documents and exploding their per-country envelope."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseledger.functions.numbers import parse_number

COUNT_KEYS = ["NewConfirmed", "TotalConfirmed", "NewDeaths", "TotalDeaths", "NewRecovered",
              "TotalRecovered"]
TEXT_KEYS = ["Country", "CountryCode", "Slug"]

# Counts are read as text so that 12.0 or "12" parse instead of failing the record.
ELEMENT_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in TEXT_KEYS]
    + [T.StructField(k, T.StringType()) for k in COUNT_KEYS]
    + [T.StructField("Date", T.StringType())])
ENVELOPE_SCHEMA = T.StructType([T.StructField("Countries", T.ArrayType(ELEMENT_SCHEMA))])


def is_usable() -> Column:
    """Whether a document was fetched and its body holds a ``Countries`` array."""
    return (F.col("status") == 200) & F.from_json("body", ENVELOPE_SCHEMA).getField("Countries").isNotNull()


def explode_envelope(documents: DataFrame) -> DataFrame:
    """One row per element of the ``Countries`` array of each usable document.

    A document is usable when its fetch succeeded (status 200) and its body parses
    as a JSON object holding a ``Countries`` array.  Other top-level keys are not
    parsed at all, and unusable documents give no rows instead of an error.
    """
    parsed = (documents.filter(F.col("status") == 200)
              .select("doc_id", F.from_json("body", ENVELOPE_SCHEMA,
                                            {"mode": "PERMISSIVE"}).alias("doc"))
              .filter(F.col("doc.Countries").isNotNull()))
    exploded = parsed.select("doc_id", F.posexplode("doc.Countries").alias("position", "e"))
    return exploded.select(
        "doc_id", F.col("position").cast("int").alias("position"),
        *[F.col(f"e.{k}").alias(k) for k in TEXT_KEYS],
        *[parse_number(F.col(f"e.{k}")).alias(k) for k in COUNT_KEYS],
        F.col("e.Date").alias("Date"))


def fetch_retry_summary(documents: DataFrame) -> DataFrame:
    """Per URL: fetches, successes, rate limits, server errors and usable documents."""
    return documents.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status") == 200).alias("succeeded"),
        F.count_if(F.col("status") == 429).alias("rate_limited"),
        F.count_if(F.col("status") >= 500).alias("server_errors"),
        F.count_if(is_usable()).alias("usable"),
        F.max("attempt").alias("max_attempt"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"))


# ---------------------------------------------------------------------------
# Fetching.  Each task fetches the URLs of its partition; the retry loop is per URL.

FETCH_SCHEMA = "url string, status int, attempts int, body string, error string"

Transport = Callable[[str, float], tuple[int, str | None]]


def urllib_transport(url: str, timeout: float) -> tuple[int, str | None]:
    """GET a URL and return (status, body text); HTTP errors return their status."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None) or 200
            return status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace") if err.fp else None


def fetch_one(url: str, transport: Transport, max_attempts: int, wait_seconds: float,
              timeout: float, sleep: Callable[[float], None] = time.sleep) -> dict:
    """Fetch with bounded retry: wait and retry on 429, fail at once on other errors."""
    attempts = 0
    while True:
        attempts += 1
        try:
            status, body = transport(url, timeout)
        except Exception as exc:  # network failure: reported on the row, not raised
            return {"url": url, "status": None, "attempts": attempts, "body": None,
                    "error": f"{type(exc).__name__}: {exc}"}
        if status == 200:
            return {"url": url, "status": 200, "attempts": attempts, "body": body, "error": None}
        if status == 429 and attempts < max_attempts:
            sleep(wait_seconds)
            continue
        reason = "rate limited at the retry limit" if status == 429 else f"HTTP {status}"
        return {"url": url, "status": status, "attempts": attempts, "body": None, "error": reason}


def fetch_json(urls: DataFrame, url_column: str = "url", max_attempts: int = 3,
               wait_seconds: float = 5.0, timeout: float = 30.0,
               transport: Transport | None = None, partitions: int | None = None,
               strict: bool = True) -> DataFrame:
    """Fetch the document at every URL of a table, spread over the executors.

    Returns ``(url, status, attempts, body, error)``: a body for status 200, an error
    text otherwise.  A 429 is retried after ``wait_seconds`` up to ``max_attempts``
    tries; any other status fails the URL at once.  A failed URL fails the task that fetches it,
    whatever columns are read, unless ``strict`` is off: then failures stay as rows.
    """
    send = transport or urllib_transport

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [fetch_one(u, send, max_attempts, wait_seconds, timeout)
                    for u in batch[url_column]]
            failed = [row for row in rows if row["error"]]
            if strict and failed:
                raise RuntimeError(f"fetching {failed[0]['url']} failed: {failed[0]['error']}")
            yield pd.DataFrame(rows, columns=["url", "status", "attempts", "body", "error"])

    source = urls.select(F.col(url_column).alias(url_column))
    if partitions:
        source = source.repartition(partitions)
    return source.mapInPandas(fetch_partition, FETCH_SCHEMA)
