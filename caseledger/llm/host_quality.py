"""Quality rules on documents, made stricter on hosts whose documents often fail them.

Every document is measured against rules that have a limit each.  The share of a host's
documents beyond a limit is shrunk towards the rate of all hosts by a beta prior that is fitted
to the hosts themselves, so a host with few documents isn't judged by chance.  On hosts whose
shrunk rate is high, documents must stay within half of each limit.  A document far from every
limit is kept on any host.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from caseledger.llm.columns import add_text_columns
from caseledger.llm.words import (SPACED, repeated, row_sums, rows_of, runs, span_keys, split_words, text_bytes,
                                  within_rows)

MIN_WORDS = 50
REPEATED_PERCENT = 50
SYMBOLS_PER_WORD = 0.1
REPEATED_LINES = 0.3
#: Added to a document's lines, so that one repeated line of a few fails no document.
SPARE_LINES = 5
CAPITALS = 0.5
STRICT_HOST_RATE = 0.3
HEAVIEST_PRIOR = 1000

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
#: By code point, up to the highest that four bytes can state.
_CHARACTERS = np.arange(0x110000, dtype=np.uint32).view("U1")
_LETTER, _CAPITAL = (np.pad(test(_CHARACTERS), (0, (1 << 21) - len(_CHARACTERS)))
                     for test in (np.char.isalpha, np.char.isupper))
#: First bytes of characters of two, three and four bytes: least, end, and the bits that belong to the code point.
_LONGER = [(0xC0, 0xE0, 0x1F), (0xE0, 0xF0, 0x0F), (0xF0, 0xF8, 0x07)]

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, "
            "n_repeat_words bigint, n_capitals bigint, n_letters bigint")


def _letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a capital, and whether any letter, starts at each byte, in every script."""
    capitals, letters = _CAPITAL[:256][data], _LETTER[:256][data]
    beyond = np.flatnonzero(data >= 0x80)
    capitals[beyond] = letters[beyond] = False
    for more, (least, end, bits) in enumerate(_LONGER, 1):
        at = beyond[(data[beyond] >= least) & (data[beyond] < end)]
        code = data[at].astype(np.int64) & bits
        for ahead in range(1, more + 1):
            code = code << 6 | data[np.minimum(at + ahead, len(data) - 1)] & 0x3F
        capitals[at], letters[at] = _CAPITAL[code], _LETTER[code]
    return capitals, letters


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, lines, repeated lines, repeated words and capitals."""
    data, offsets = text_bytes(texts)
    rows = len(texts)
    words = split_words(data, offsets, fold=False)
    n_words = np.bincount(words.row, minlength=rows)
    in_words = SPACED[data]
    capitals, letters = _letters(data)
    line_start, line_end = runs(data != 0x0A, offsets)
    seen = np.zeros(len(data) + 1, np.int64)
    np.cumsum(in_words, out=seen[1:])
    worded = seen[line_end] > seen[line_start]
    line_start, line_end = line_start[worded], line_end[worded]
    line_row = rows_of(line_start, offsets)
    lines = within_rows(line_row, span_keys(data, line_start, line_end))
    again = np.ones(len(lines), bool)
    again[np.unique(lines, return_index=True)[1]] = False
    covered = np.zeros(len(words.key), bool)
    if len(words.key) >= 3:
        windows = words.key[:-2] + words.key[1:-1] * np.uint64(3) + words.key[2:] * np.uint64(0x10001)
        starts = np.flatnonzero(words.row[:-2] == words.row[2:])
        twice = starts[repeated(within_rows(words.row[starts], windows[starts]))]
        for ahead in range(3):
            covered[twice + ahead] = True
    return {
        "n_words": n_words,
        "word_chars": row_sums(in_words & _STARTS_CHARACTER[data], offsets),
        "n_symbols": row_sums(_SYMBOLS[data], offsets),
        "n_lines": np.bincount(line_row, minlength=rows),
        "n_dup_lines": np.bincount(line_row[again], minlength=rows),
        "n_repeat_words": np.bincount(words.row[covered], minlength=rows),
        "n_capitals": row_sums(capitals, offsets),
        "n_letters": row_sums(letters, offsets),
    }


def _share(part: str, whole: str):
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _with_strain(docs: DataFrame, text: str) -> DataFrame:
    """Measures, ``base_failed``, and ``strain``: the largest measure as a share of its rule's limit."""
    measured = add_text_columns(docs, text, measure, MEASURES)
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")))
    return measured.withColumns({
        "base_failed": failed,
        "strain": F.greatest(_share("n_symbols", "n_words") / SYMBOLS_PER_WORD,
                             F.col("n_dup_lines") / (F.col("n_lines") + SPARE_LINES) / REPEATED_LINES,
                             _share("n_capitals", "n_letters") / CAPITALS),
    })


def host_rates(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """One row per host (null is one): documents, failures, and the shrunk failure rate ``host_rate``.

    The beta prior has the mean of all documents and the weight that the spread between hosts
    supports, by the method of moments, up to ``HEAVIEST_PRIOR`` documents.
    """
    bad = F.col("base_failed") | (F.col("strain") > 1)
    hosts = (_with_strain(docs.select(F.col(host).alias("host"), F.col(text).alias("text")), "text")
             .groupBy("host").agg(F.count("*").alias("host_documents"), F.sum(bad.cast("long")).alias("host_failures")))
    rates = hosts.checkpoint()
    rate = F.col("host_failures") / F.col("host_documents")
    total = rates.agg(
        F.count("*").alias("hosts"), F.sum("host_documents").alias("documents"), F.sum("host_failures").alias("bad"),
        F.sum(F.col("host_failures") * rate).alias("bad_rate"),
        F.sum(F.col("host_documents").cast("double") * F.col("host_documents")).alias("squares")).first()
    mean, weight = _beta_prior(total) if total.hosts else (0.0, 1.0)
    return rates.withColumn("host_rate", (F.col("host_failures") + mean * weight)
                            / (F.col("host_documents") + weight))


def _beta_prior(total: Row) -> tuple[float, float]:
    """Mean and weight of the beta prior that matches the mean and the spread of the hosts' rates."""
    mean = total.bad / total.documents
    within = mean * (1 - mean)
    spread = total.bad_rate - total.documents * mean * mean - (total.hosts - 1) * within
    variance = max(spread / max(total.documents - total.squares / total.documents, 1.0), within / HEAVIEST_PRIOR)
    return mean, within / variance if variance else 1.0


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with its measures, ``base_failed``, ``host_rate`` and the verdict ``kept``.

    A null or empty text has no words and fails.  Documents without a host form one host.
    Repeated rows are judged each by itself and agree.  An empty table gives an empty result.
    An input column with the name of a result column is replaced.
    """
    judged = _with_strain(docs.withColumn("_host", F.col(host)), text)
    rates = host_rates(docs, host, text).select(F.col("host").alias("_rated"), "host_rate")
    limit = F.when(F.col("host_rate") > STRICT_HOST_RATE, 0.5).otherwise(1.0)
    return (judged.drop("host_rate", "kept").join(rates, F.col("_host").eqNullSafe(F.col("_rated")), "left")
            .withColumn("kept", ~F.col("base_failed") & (F.col("strain") <= limit)).drop("_host", "_rated"))


def keep_good_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose verdict is to keep, with the columns of ``docs``."""
    whole = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_row"),
                        F.col(host).alias("_source"), F.col(text).alias("_words"))
    return judge_documents(whole, "_source", "_words").where("kept").select("_row.*")
