"""Shared weight mixes: parse share-link query strings and rank careers under every mix.

Parsing follows how a browser reads the link: a leading '?' is dropped, pieces
split on '&' and at their first '=', names and values are percent-decoded with
'+' as space, the first occurrence of a name counts, and a value is read like
``Number()``. A missing name or a value that is not a number keeps the default
weight; a number is clamped to 0..100. All of it runs inside each row with
higher-order array functions, so parsing needs no shuffle.

Ranking every career under every distinct mix would score mixes x careers rows. Instead,
:mod:`primeledger.operators.weight_cells` finds the few careers that can be in a mix's top
ranks. The average over all mixes needs no pairs of a mix and a career either: see
:func:`crowd_scores`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from primeledger.functions.numbers import js_number, url_component
from primeledger.operators.ranking import SCORES, global_rank, rank_order
from primeledger.operators.weight_cells import contenders

# Share-link parameter names, in score order, with the default weight of each.
MIX_PARAMS = (("peak", "w_peak", 35.0), ("win", "w_win", 30.0), ("era", "w_era", 20.0), ("long", "w_long", 15.0))
WEIGHT_COLS = tuple(c for _, c, _ in MIX_PARAMS)


def _pairs(query: Column) -> Column:
    """Array of (name, value) of a query string, in order; no '=' means an empty value."""
    q = F.when(query.startswith("?"), F.substr(query, F.lit(2))).otherwise(query)
    pieces = F.split(q, "&")

    def piece(p: Column) -> Column:
        eq = F.instr(p, "=")
        name = F.when(eq > 0, F.substr(p, F.lit(1), eq - F.lit(1))).otherwise(p)
        value = F.when(eq > 0, F.substr(p, eq + F.lit(1))).otherwise(F.lit(""))
        return F.struct(url_component(name).alias("name"), url_component(value).alias("value"))

    return F.transform(pieces, lambda x: piece(x))


def first_values(mixes: DataFrame) -> DataFrame:
    """mix_id with the decoded first value of each weight parameter (null when missing)."""
    with_pairs = mixes.select("mix_id", "query").withColumn("_p", _pairs(F.col("query")))
    def named(param: str):
        return lambda x: x["name"] == F.lit(param)

    cols = []
    for param, _, _ in MIX_PARAMS:
        hit = F.filter("_p", named(param))
        cols.append(F.try_element_at(hit, F.lit(1))["value"].alias(f"raw_{param}"))
    return with_pairs.select("mix_id", *cols)


def parsed_mixes(mixes: DataFrame) -> DataFrame:
    """Four clamped weights per shared mix, the way the share link is read."""
    raw = first_values(mixes)
    out = []
    for param, col, default in MIX_PARAMS:
        num = js_number(f"raw_{param}")
        w = (F.when(F.col(f"raw_{param}").isNull() | F.isnan(num), F.lit(default))
             .otherwise(F.least(F.greatest(num, F.lit(0.0)), F.lit(100.0)) + F.lit(0.0)))
        out.append(w.alias(col))
    return raw.select("mix_id", *out)


def mix_weight_anomalies(mixes: DataFrame) -> DataFrame:
    """(mix_id, weight name, issue, raw value) for every weight the reader ignored, clamped or defaulted."""
    raw = first_values(mixes)
    issues = []
    for param, _, _ in MIX_PARAMS:
        value = F.col(f"raw_{param}")
        num = js_number(value)
        issue = (F.when(value.isNull(), F.lit("missing"))
                 .when(F.isnan(num), F.lit("not_a_number"))
                 .when((num < F.lit(0.0)) | (num > F.lit(100.0)), F.lit("clamped")))
        issues.append(F.when(issue.isNotNull(), F.struct(F.lit(param).alias("weight_name"),
                                                         issue.alias("issue"), value.alias("raw_value"))))
    found = raw.select("mix_id", F.explode(F.filter(F.array(*issues), lambda x: x.isNotNull())).alias("a"))
    return found.select("mix_id", "a.weight_name", "a.issue", "a.raw_value")


def mix_popularity(mixes: DataFrame) -> DataFrame:
    """Per distinct weight vector: how many shared mixes parse to it, and when it was first and last shared."""
    parsed = parsed_mixes(mixes).join(mixes.select("mix_id", "shared_at"), on="mix_id", how="inner")
    return parsed.groupBy(*WEIGHT_COLS).agg(
        F.count(F.lit(1)).alias("mixes"), F.min("shared_at").alias("first_shared_at"),
        F.max("shared_at").alias("last_shared_at"))


def distinct_mixes(parsed: DataFrame) -> DataFrame:
    """Distinct weight vectors with the number of shared mixes that parse to each."""
    return parsed.groupBy(*WEIGHT_COLS).agg(F.count(F.lit(1)).alias("mixes"))


def leaderboard_by_mix(profiles: DataFrame, mixes: DataFrame, k: int = 100) -> DataFrame:
    """Each distinct mix's top ``k`` careers with their composite and the number of mixes sharing it."""
    scored = contenders(profiles, mixes, list(WEIGHT_COLS), k)
    order = Window.partitionBy("cell", "share", *WEIGHT_COLS).orderBy(*rank_order())
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select(*WEIGHT_COLS, "mixes", "rank", "player_id", "composite")


def _known(scores: Iterable[Column]) -> Column:
    """A number for the set of scores that are not null."""
    return sum((F.when(s.isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, s in enumerate(scores)), F.lit(0))


def crowd_scores(profiles: DataFrame, mixes: DataFrame) -> DataFrame:
    """``profiles`` with ``crowd_score``: the mean composite over every shared mix that gives one.

    A composite is the sum of a career's known scores, each times its weight's share of the
    weights of known scores. So the mean composite is the sum of the scores times their
    mean shares, and careers that miss the same scores have the same mean shares. One pass
    over the mixes finds the mean shares for each of the 15 sets of known scores.
    """
    shares = []
    for known in range(1, 1 << len(SCORES)):
        used = [F.col(w) if known >> i & 1 else F.lit(0.0) for i, w in enumerate(WEIGHT_COLS)]
        total = sum(used[1:], used[0])
        means = [F.avg(F.when(total > 0, w / total)) for w in used]
        shares.append(F.struct(F.lit(known).alias("_known"), *[m.alias(w) for m, w in zip(means, WEIGHT_COLS)]))
    table = mixes.agg(F.array(*shares).alias("s")).select(F.inline("s"))
    joined = profiles.withColumn("_known", _known(map(F.col, SCORES))).join(F.broadcast(table), "_known")
    terms = [F.when(F.col(s).isNotNull(), F.col(s) * F.col(w)).otherwise(F.lit(0.0)) for s, w in zip(SCORES, WEIGHT_COLS)]
    score = F.when(F.col(WEIGHT_COLS[0]).isNotNull(), sum(terms[1:], terms[0]))
    return joined.withColumn("crowd_score", score).where("crowd_score is not null").select(*profiles.columns, "crowd_score")


def crowd_ranking(profiles: DataFrame, mixes: DataFrame) -> DataFrame:
    """All careers by their mean composite over the shared mixes, and how many mixes each one heads.

    ``mixes`` has one row per shared mix, so equal mixes of several users all count.
    """
    heads = (leaderboard_by_mix(profiles, distinct_mixes(mixes), 1).groupBy("player_id")
             .agg(F.sum("mixes").alias("firsts")))
    order = [F.desc(F.round("crowd_score", 9)), F.desc_nulls_last(F.round("peak_z", 9)), F.asc("player_id")]
    ranked = global_rank(crowd_scores(profiles, mixes).select("player_id", "player_name", "peak_z", "crowd_score"), order)
    return (ranked.join(heads, "player_id", "left")
            .select("rank", "player_id", "player_name", "crowd_score", F.coalesce("firsts", F.lit(0)).alias("firsts")))
