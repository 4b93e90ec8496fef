"""URL filters: allow and block entries for hosts and path prefixes, of any number.

A blocked Bloom filter of the listed entries passes the few prefixes of each URL
that may be listed to an exact hash join, which removes the filter's false hits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest filter, in 64-bit blocks (8 MB). Longer lists only pass more false hits to the join.
MAX_BLOCKS = 1 << 20
_BITS = 4


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty when it is null or has no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def _bits(key: Column) -> Column:
    """A key's bits inside its 64-bit block."""
    h = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for k in range(_BITS):
        mask = mask.bitwiseOR(F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.shiftright(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")))
    return mask


def bloom_filter(keys: DataFrame, n_keys: int) -> np.ndarray:
    """The blocked Bloom filter of the column ``key``: every key sets its bits in one block."""
    blocks = min(MAX_BLOCKS, max(64, 1 << (n_keys // 4).bit_length()))
    rows = (keys.groupBy(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"))
            .agg(F.bit_or(_bits(F.col("key"))).alias("bits")).toPandas())  # at most MAX_BLOCKS rows
    out = np.zeros(blocks, np.int64)
    out[rows["block"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return out


def possible_hits(key: Column, bits: np.ndarray) -> Column:
    """Whether a key may be in the filter; false for a null key."""
    @F.pandas_udf("boolean")
    def may_hold(block: pd.Series, mask: pd.Series) -> pd.Series:
        m = mask.to_numpy(np.int64)
        return pd.Series(bits[block.to_numpy(np.int64)] & m == m)

    return key.isNotNull() & may_hold(F.pmod(F.xxhash64(key), F.lit(len(bits))), _bits(key))


def may_be_in(listed: DataFrame, column: str) -> Column:
    """Whether a row's ``column`` may be among that of ``listed``; a join then need not shuffle the other rows."""
    key = F.col(column).cast("string")
    n = listed.agg(F.approx_count_distinct(column)).first()[0]
    return possible_hits(key, bloom_filter(listed.select(key.alias("key")), n))


def filter_urls(pages: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every row's ``url`` by the longest listed entry that fits it.

    ``listed`` holds (host, path, verdict). An entry fits its host and all subdomains
    when the URL's path starts with the entry's; of equally long ones the longer host
    wins, then the smaller verdict. Returns the input rows with host, path, rule
    (null when nothing fits) and verdict (``default`` then). Rows whose url is null or
    has no ``://`` have an empty host and path, and get the default. Columns of
    ``pages`` with one of these names are replaced.
    """
    entries = (listed.where("host is not null and path is not null")
               .groupBy(F.concat("host", F.lit("\n"), "path").alias("key"))
               .agg(F.min("verdict").alias("listed_verdict"), F.min(F.length("path")).alias("length")))
    lengths = [r["length"] for r in entries.select("length").distinct().orderBy("length").collect()]
    bits = bloom_filter(entries, entries.count())

    host, path = url_parts(F.col("url"))
    parsed = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
                         lambda n: F.substring(F.col("path"), F.lit(1), n))
    tried = (parsed.select("host", "path").distinct()
             .select("host", "path", F.explode(suffixes).alias("h"), starts.alias("starts"))
             .select("host", "path", "h", F.explode("starts").alias("p"))
             .withColumn("key", F.concat("h", F.lit("\n"), "p")))
    hits = tried.where(possible_hits(F.col("key"), bits))
    best = (hits.join(entries, "key").groupBy("host", "path")
            .agg(F.max(F.struct((F.length("h") + F.length("p")).alias("n"), F.length("h").alias("m"),
                                F.concat("h", "p").alias("rule"), F.col("listed_verdict").alias("verdict"))).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))
    return (parsed.join(best, ["host", "path"], "left")
            .select(*[parsed[c] for c in parsed.columns], "rule",
                    F.coalesce("verdict", F.lit(default)).alias("verdict")))
