"""Prepare a folder of documents for model training, stage by stage.

``run(spark, folder)`` takes the folder's ``documents`` through STAGES. Each stage
works on everything that the one before kept; its result is written to the shared
checkpoint folder and read back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primeledger.llm import corpus, identifiers, leaks, merges, quality, similarity
from primeledger.sources.writers import keep


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail a quality rule go."""
    return quality.keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are similar, directly or through others, the one with the smallest id stays."""
    return similarity.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return leaks.drop_leaks(docs, corpus.table(spark, folder, "benchmark"))


def without_identifiers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data gives way to its kind in square brackets; ``n_chars`` follows the text."""
    clean = identifiers.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, and the text that they decode to."""
    return merges.decode(merges.encode(docs))


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_identifiers),
    ("byte-pair encoding", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the folder's documents to the last stage's result."""
    docs = corpus.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, folder))
    return docs
