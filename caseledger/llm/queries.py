"""Corpus jobs: each takes (spark, folder), reads its whole table and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.llm import (byte_pairs, decontamination, host_quality, interpolation, lexical_search, licences, mixing,
                            personal_data, secrets, similarity_join, substring_dedup, url_filter)
from caseledger.session import share_library

#: Verdict, host and path prefix.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/")]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    share_library(spark)
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")


def _span_list(spans, kinds: tuple[str, ...]):
    """Spans as ``kind:start:end``, by start and then in the order of ``kinds``, joined by commas."""
    order = F.array(*map(F.lit, kinds))
    placed = F.transform(spans, lambda span: F.struct(
        span["start"], F.array_position(order, span["kind"]),
        F.concat_ws(":", span["kind"], span["start"], span["end"]).alias("shown")))
    return F.array_join(F.transform(F.array_sort(placed), lambda span: span["shown"]), ",")


def _span_counts(spans, kinds: tuple[str, ...]) -> list:
    found = F.transform(spans, lambda span: span["kind"])
    return [(F.size(found) - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]


def host_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept under its host's rules."""
    return host_quality.judge_documents(_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_rate")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources meet their target weights."""
    return mixing.mix_sources(_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and in how many items."""
    found = decontamination.find_benchmark_text(_documents(spark, folder).select("doc_id", "text"),
                                                spark.read.parquet(f"{folder}/benchmark.parquet"))
    names = F.array_join(F.array_sort("items"), ",")
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by pattern, a digest of their spans, and all spans."""
    found = personal_data.find_personal_data(_documents(spark, folder).select("doc_id", "text"))
    kinds = personal_data.KINDS
    return found.select(
        "doc_id", *_span_counts(F.col("pattern_spans"), kinds),
        F.sha2(_span_list(F.col("pattern_spans"), kinds), 256).alias("base_sha256"),
        _span_list(F.concat("pattern_spans", "added_spans"), kinds).alias("spans"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document: how many, and the licence, line and likeness of each."""
    found = licences.find_licences(_documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", F.size("licences").cast("long").alias("n_notices"),
                        F.array_distinct("licences.licence").alias("names"), "licences")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its aliases."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    judged = url_filter.judge_urls(pages, URL_RULES, targets=url_filter.declared_targets(F.col("html"), F.col("url")))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of their spans, and all spans."""
    found = secrets.find_secrets(_documents(spark, folder).select("doc_id", "text"))
    kinds = tuple(kind for kind, *_ in secrets.STRONG)
    return found.select(
        "doc_id", *_span_counts(F.col("pattern_spans"), kinds),
        F.sha2(_span_list(F.col("pattern_spans"), kinds), 256).alias("base_sha256"),
        _span_list(F.concat("pattern_spans", "added_spans"), secrets.KINDS).alias("spans"))


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest document."""
    return similarity_join.similar_documents(_documents(spark, folder))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is under a model of the others; a fifth of the documents is kept out of the model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = interpolation.score_documents(_documents(spark, folder), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier ones already have, and a digest of what is left."""
    left = substring_dedup.remove_repeats(_documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The tokens of every text: how many, a digest of their ids, and a digest of the text that they decode to.

    ``tokenizers`` is the folder of vocabularies, by default the one that TOKENIZER_DIR names.
    """
    ranks = byte_pairs.read_vocabulary(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode_texts(_documents(spark, folder).select("doc_id", "text"), ranks, keep_text=False)
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode_tokens(ranks, F.col("tokens")), 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents whose words fit each benchmark item best."""
    return lexical_search.rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
