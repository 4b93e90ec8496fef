"""The operators applied to the tables of a corpus folder, with digests of their outputs.

Every function takes the session and the folder that holds ``documents``, ``pages`` and
``benchmark`` as Parquet, reads its whole table and returns one row per row of it
unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from primeledger.llm import (copies, identifiers, leaks, licenses, merges, pages, quality, repeats, similarity,
                             token_counts, urls)

#: Hosts with path prefixes, and what becomes of their pages.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether it passes the quality rules."""
    report = quality.quality_report(table(spark, folder, "documents"))
    m = F.col("measures")
    return report.select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"), m["n_dup_lines"].alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"),
        F.arrays_overlap("failed", F.array(F.lit("n_words"), F.lit("repeated_word_ratio"))).alias("base_failed"),
        "kept", "failed")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when passages that earlier documents hold are removed."""
    left = repeats.remove_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copy that stays for every document, with a digest of its text without white space."""
    return copies.exact_copies(table(spark, folder, "documents"),
                               {"text_sha256": F.sha2(copies.normalised(F.col("text")), 256)})


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and license of which the document carries a notice."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and the number of documents it is similar to."""
    return similarity.near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item of which the document holds a passage."""
    return leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = identifiers.find_identifiers(table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in identifiers.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text that they decode to."""
    coded = merges.decode(merges.encode(table(spark, folder, "documents"), vocabulary), vocabulary)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), vocabulary, limit=2048)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that fits every page's URL best, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return (urls.filter_urls(table(spark, folder, "pages").select("page_id", "url"), rules)
            .select("page_id", "host", "path", "rule", "verdict"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
