"""Prepares the documents of a corpus for training: filter, deduplicate, decontaminate, redact, mix.

Every stage takes (spark, docs, folder) and returns a DataFrame.  ``run`` writes each stage's result
as Parquet under the session's shared checkpoint folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.llm.decontamination import remove_benchmark_text
from caseledger.llm.host_quality import keep_good_documents
from caseledger.llm.mixing import mix_sources
from caseledger.llm.personal_data import mask_personal_data
from caseledger.llm.similarity_join import drop_near_copies
from caseledger.session import run_folder, share_library


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules of their host."""
    return keep_good_documents(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return _recount(remove_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data masked."""
    return _recount(mask_personal_data(docs))


def _recount(docs: DataFrame) -> DataFrame:
    """``n_chars`` after a change of the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often."""
    return mix_sources(docs).where("copies > 0")


STAGES = [
    ("filter_quality", filter_quality),
    ("drop_near_copies", keep_one_copy),
    ("remove_benchmarks", remove_benchmarks),
    ("mask_personal_data", mask_people),
    ("mix_sources", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the mixed corpus."""
    share_library(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = run_folder(spark, "corpus")
    for place, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{target}/{place}-{name}")
        docs = spark.read.parquet(f"{target}/{place}-{name}")
    return docs
