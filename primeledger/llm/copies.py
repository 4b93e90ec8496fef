"""Exact copies of whole texts, white space aside, found by progressive refinement.

A first pass over the texts counts them by length and, within a length, by a hash of
their beginning. Only texts that share both with another one are hashed in full, in a
second pass. Texts never leave their task: what is shuffled are lengths and hashes.
Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primeledger.sources.writers import keep

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"
#: Characters at the beginning of a text that are hashed before the whole.
BEGINNING = 64
#: Bits of the filter for each (length, beginning) that several texts share, and its largest size.
#: Beyond that size, at a few million shared beginnings, more texts are hashed in full than need be.
BITS_EACH, MOST_BITS = 16, 1 << 24
#: A group with more than this share of all rows is joined by broadcast; there are fewer than 1000 of them.
HOT_SHARE = 0.001


def normalised(text: Column) -> Column:
    """The text without white space; a null text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _measured(docs: DataFrame, **more: Column) -> DataFrame:
    """``more`` with the normalised text, its length and a hash of its beginning."""
    plain = docs.select(*[c.alias(n) for n, c in more.items()], normalised(F.col("text")).alias("_plain"))
    return plain.select("*", F.length("_plain").alias("_length"),
                        F.xxhash64(F.substring("_plain", 1, BEGINNING)).alias("_start"))


def _shared_beginnings(docs: DataFrame) -> tuple[Column, int]:
    """A bit per hashed (length, beginning) that several texts share, as an array of 64-bit words; and its size."""
    spark = docs.sparkSession
    shared = keep(_measured(docs).groupBy("_length", "_start").agg(F.count("*").alias("n")).where("n > 1")
                  .select(F.xxhash64("_length", "_start").alias("hash")))
    bits = min(MOST_BITS, 64 << max(0, shared.count() * BITS_EACH // 64).bit_length())
    bit = F.pmod("hash", F.lit(bits))
    words = (shared.groupBy(F.floor(bit / 64).alias("id"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(hash, {bits}) % 64 as int))")).alias("word")))
    full = spark.range(bits // 64).join(words, "id", "left").select("id", F.coalesce("word", F.lit(0)).alias("word"))
    ordered = F.array_sort(F.collect_list(F.struct("id", "word")))
    return full.select(F.transform(ordered, lambda w: w["word"])).scalar(), bits


def exact_copies(docs: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """For every document the one of its copies that stays.

    Texts are copies when they are equal without white space; null and empty texts are
    copies of each other. The one with the most characters stays, then the one with the
    smallest ``doc_id`` (a null id comes last). Returns per input row ``doc_id``,
    ``keep_id``, ``group_size`` (rows in the group, repeated rows included) and ``kept``;
    rows that repeat the id that stays are all marked as kept. ``carry`` names further
    expressions of the input row to return beside them.
    """
    carry = carry or {}
    words, bits = _shared_beginnings(docs)
    measured = _measured(docs, doc_id=F.col("doc_id"), _chars=F.length(F.coalesce("text", F.lit(""))), **carry)
    place = F.pmod(F.xxhash64("_length", "_start"), F.lit(bits))
    flagged = measured.withColumn("_place", place).withColumn("_word", F.get(words, F.floor(F.col("_place") / 64)))
    shared = F.expr("getbit(_word, cast(_place % 64 as int)) = 1")
    rows = keep(flagged.select("doc_id", "_chars", *carry, F.when(shared, F.sha2("_plain", 256)).alias("_digest")))

    first = F.struct((-F.col("_chars")).alias("c"), F.col("doc_id").isNull().alias("n"), F.col("doc_id").alias("i"))
    groups = keep(rows.where("_digest is not null").groupBy("_digest").agg(
        F.count("*").alias("_size"), F.min(first)["i"].alias("_keep")).where("_size > 1"))
    limit = rows.count() * HOT_SHARE
    hot = groups.where(F.col("_size") > limit).select("_digest", F.struct("_size", "_keep").alias("_hot"))
    rest = groups.where(F.col("_size") <= limit).select(
        F.col("_digest").alias("_key"), F.struct("_size", "_keep").alias("_cold"))
    # rows that need no second join get a key of their own, so that they spread over the tasks
    own = F.concat(F.lit("doc "), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    joined = (rows.join(F.broadcast(hot), "_digest", "left")
              .withColumn("_key", F.when(F.col("_hot").isNull() & F.col("_digest").isNotNull(), F.col("_digest"))
                          .otherwise(own))
              .join(rest, "_key", "left").withColumn("_group", F.coalesce("_hot", "_cold")))
    keep_id = F.when(F.col("_group").isNull(), F.col("doc_id")).otherwise(F.col("_group._keep"))
    return joined.select("doc_id", keep_id.alias("keep_id"), F.coalesce("_group._size", F.lit(1)).alias("group_size"),
                         keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), *carry)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their own columns. Rows without an id stay."""
    gone = exact_copies(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
