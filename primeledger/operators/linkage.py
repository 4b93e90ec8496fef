"""Probabilistic record linkage of old-era slugs to modern ids (Fellegi and Sunter, 1969).

Records near the era boundary are blocked on their name key, so only pairs
that share a key are compared; each pair's match probability combines the
prior, the rarity of the shared name and the gap between the old career's end
and the modern career's start:

    tf    = records with this name key (both sides) / all records (both sides)
    odds  = prior / (1 - prior) * (m_name / tf) * (m_year / u_year)
    p     = odds / (1 + odds)

Everything is joins and column arithmetic; the model has no trained state.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from primeledger.functions.names import name_key
from primeledger.functions.seasons import is_modern, is_old, season_end_year
from primeledger.settings import ConfidenceBands, LinkageSettings

RECORD_COLUMNS = ("side", "player_id", "player_name", "year", "name_key")
CROSSWALK_COLUMNS = ("old_player_id", "modern_player_id", "name_old", "name_modern", "year_old",
                     "year_modern", "match_probability", "manually_reviewed")


def boundary_records(panel: DataFrame, settings: LinkageSettings = LinkageSettings()) -> DataFrame:
    """One record per (id, spelling) whose career touches the era boundary.

    Old side: careers whose latest old season is at least ``old_last_season_from``,
    with that season's end year. Modern side: careers whose first season is at
    most ``modern_first_season_to``, with that season's end year.
    """
    old = (panel.where(is_old("season")).groupBy("player_id", "player_name")
           .agg(F.max("season").alias("_s"))
           .where(F.col("_s") >= F.lit(settings.old_last_season_from))
           .select(F.lit("old").alias("side"), "player_id", "player_name",
                   season_end_year("_s").alias("year")))
    modern = (panel.where(is_modern("season")).groupBy("player_id", "player_name")
              .agg(F.min("season").alias("_s"))
              .where(F.col("_s") <= F.lit(settings.modern_first_season_to))
              .select(F.lit("modern").alias("side"), "player_id", "player_name",
                      season_end_year("_s").alias("year")))
    return old.unionByName(modern).withColumn("name_key", name_key("player_name"))


def name_frequencies(records: DataFrame) -> DataFrame:
    """Share of all boundary records, both sides together, that carry each name key."""
    total = records.select(F.count(F.lit(1))).scalar()
    return (records.groupBy("name_key").agg(F.count(F.lit(1)).alias("records"))
            .select("name_key", "records", (F.col("records") / total.cast("double")).alias("tf")))


def with_frequencies(records: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Boundary records with the share ``tf`` of records that carry their name key.

    There are far fewer records than pairs of them, so the share is attached before pairing.
    """
    return records.join(frequencies.select("name_key", "tf"), "name_key", "left")


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Every (modern record, old record) pair with an equal, non-null name key.

    Blocking is an inner equi-join on the key, so records are never paired
    within a source. A very common name yields all of its pairs, as the model
    requires; AQE splits such a skewed key across tasks. Pairs keep the name's share
    ``tf`` if the records have it.
    """
    shares = [c for c in ("tf",) if c in records.columns]
    keyed = records.where(F.col("name_key").isNotNull())
    m = keyed.where(F.col("side") == "modern").select(
        F.col("player_id").cast("long").alias("modern_player_id"),
        F.col("player_name").alias("name_modern"), F.col("year").alias("year_modern"), "name_key", *shares)
    o = keyed.where(F.col("side") == "old").select(
        F.col("player_id").alias("old_player_id"), F.col("player_name").alias("name_old"),
        F.col("year").alias("year_old"), "name_key")
    pairs = m.join(o, on="name_key", how="inner")
    return pairs.select("modern_player_id", "old_player_id", "name_modern", "name_old",
                        "year_modern", "year_old", "name_key", *shares)


def year_level(gap: Column, settings: LinkageSettings = LinkageSettings()) -> tuple[Column, Column]:
    """(level name, Bayes factor m/u) of the first year-gap level the gap falls in."""
    level = None
    factor = None
    for name, bound, m, u in settings.year_levels:
        cond = gap <= F.lit(bound) if bound is not None else F.lit(True)
        if level is None:
            level, factor = F.when(cond, F.lit(name)), F.when(cond, F.lit(m / u))
        else:
            level, factor = level.when(cond, F.lit(name)), factor.when(cond, F.lit(m / u))
    return level, factor


def link_probabilities(pairs: DataFrame, settings: LinkageSettings = LinkageSettings()) -> DataFrame:
    """Match probability of each candidate pair from the rarity ``tf`` of its name and the year gap."""
    gap = F.abs(F.col("year_modern") - F.col("year_old"))
    level, factor = year_level(gap, settings)
    prior_odds = settings.prior / (1.0 - settings.prior)
    odds = F.lit(prior_odds) * (F.lit(settings.name_m) / F.col("tf")) * factor
    return pairs.select("modern_player_id", "old_player_id", "name_modern", "name_old",
                        "year_modern", "year_old", level.alias("year_level"),
                        (odds / (F.lit(1.0) + odds)).alias("match_probability"))


def apply_review(links: DataFrame, reviews: DataFrame) -> DataFrame:
    """Remove pairs reviewed as wrong; flag links whose old name was confirmed by hand.

    Exclusions are an anti-join on both ids; the confirmed flag is an exact,
    case-sensitive match of the old name. The review list is hand-kept and tiny,
    so Spark broadcasts it from its file size. Probabilities are unchanged.
    """
    excluded = (reviews.where(F.col("decision") == "excluded")
                .select("old_player_id", "modern_player_id").dropDuplicates())
    confirmed = (reviews.where((F.col("decision") == "confirmed") & F.col("name_old").isNotNull())
                 .select("name_old").dropDuplicates().withColumn("manually_reviewed", F.lit(True)))
    kept = links.join(excluded, on=["old_player_id", "modern_player_id"], how="left_anti")
    flagged = kept.join(confirmed, on="name_old", how="left")
    return flagged.withColumn("manually_reviewed", F.coalesce("manually_reviewed", F.lit(False)))


def career_crosswalk(links: DataFrame, reviews: DataFrame) -> DataFrame:
    """The reviewed crosswalk, all probabilities (unordered; see :func:`crosswalk_order`)."""
    return apply_review(links, reviews).select(*CROSSWALK_COLUMNS)


def crosswalk_order() -> list:
    """Written order of the crosswalk: most probable first, then by ids and names."""
    return [F.desc("match_probability"), "old_player_id", "modern_player_id", "name_old", "name_modern"]


def confidence_bands(crosswalk: DataFrame, bands: ConfidenceBands = ConfidenceBands()) -> DataFrame:
    """Total links and counts in the high, medium and low confidence bands."""
    p = F.col("match_probability")
    return crosswalk.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(p >= bands.high).alias("high"),
        F.count_if((p >= bands.medium) & (p < bands.high)).alias("medium"),
        F.count_if(p < bands.medium).alias("low"),
    )


def review_queue(crosswalk: DataFrame, below: float = 0.80) -> DataFrame:
    """Low-confidence links for a human to check, worst first."""
    return (crosswalk.where(F.col("match_probability") < below)
            .orderBy("match_probability", "old_player_id", "modern_player_id"))


def gap_histogram(panel: DataFrame, settings: LinkageSettings = LinkageSettings()) -> DataFrame:
    """How far apart old careers end and modern careers start, for exactly equal raw names."""
    old = (panel.where(is_old("season")).groupBy("player_name").agg(F.max("season").alias("_s"))
           .where(F.col("_s") >= F.lit(settings.old_last_season_from))
           .select("player_name", season_end_year("_s").alias("year_old")))
    modern = (panel.where(is_modern("season")).groupBy("player_name").agg(F.min("season").alias("_s"))
              .where(F.col("_s") <= F.lit(settings.modern_first_season_to))
              .select("player_name", season_end_year("_s").alias("year_modern")))
    joined = old.join(modern, on="player_name", how="inner")
    return (joined.groupBy((F.col("year_modern") - F.col("year_old")).alias("gap"))
            .agg(F.count(F.lit(1)).alias("pairs")))


def crosswalk_conflicts(crosswalk: DataFrame) -> DataFrame:
    """Ids linked more than once: old ids with several modern ids, modern ids with several old ids."""
    p = F.col("match_probability")
    old = (crosswalk.groupBy(F.col("old_player_id").alias("player_id"))
           .agg(F.count_distinct("modern_player_id").alias("links"), F.max(p).alias("max_probability"),
                F.min(p).alias("min_probability"))
           .withColumn("side", F.lit("old")))
    modern = (crosswalk.groupBy(F.col("modern_player_id").cast("string").alias("player_id"))
              .agg(F.count_distinct("old_player_id").alias("links"), F.max(p).alias("max_probability"),
                   F.min(p).alias("min_probability"))
              .withColumn("side", F.lit("modern")))
    both = old.unionByName(modern).where(F.col("links") > 1)
    return both.select("side", "player_id", "links", "max_probability", "min_probability")


# ---------------------------------------------------------------------------
# Parameter estimation (expectation maximisation over unlabeled pairs)
# ---------------------------------------------------------------------------

ESTIMATE_SCHEMA = T.StructType([
    T.StructField("comparison", T.StringType()), T.StructField("level", T.StringType()),
    T.StructField("m_probability", T.DoubleType()), T.StructField("u_probability", T.DoubleType()),
    T.StructField("pairs", T.LongType()), T.StructField("iterations", T.IntegerType()),
    T.StructField("prior", T.DoubleType()), T.StructField("converged", T.BooleanType()),
])


def level_counts(pairs: DataFrame, frequencies: DataFrame, settings: LinkageSettings = LinkageSettings()) -> DataFrame:
    """Candidate pairs counted per (year level, records sharing the name key).

    This is the only pass over the pairs; the result has at most one row per
    level and distinct name multiplicity, whatever the data size.
    """
    gap = F.abs(F.col("year_modern") - F.col("year_old"))
    level, _ = year_level(gap, settings)
    return (pairs.join(frequencies.select("name_key", "tf"), on="name_key", how="left")
            .groupBy(level.alias("level"), "tf").agg(F.count(F.lit(1)).alias("n")))


def estimate_link_parameters(pairs: DataFrame, frequencies: DataFrame,
                             settings: LinkageSettings = LinkageSettings(),
                             max_iterations: int | None = None, tolerance: float = 1e-10) -> DataFrame:
    """Learn the year levels' m and u probabilities and the prior from unlabeled pairs.

    Expectation maximisation on the name-adjusted model: each pair's prior odds
    of a match come from the prior and its name's rarity, the year level's m/u
    ratio updates them, and the posterior weights re-estimate m, u and the
    prior. The E and M steps run on the aggregated level counts, which are
    bounded by the number of levels times the distinct name multiplicities.

    The fit runs until a step changes the parameters by less than ``tolerance``, or
    for ``max_iterations`` where given. ``converged`` is false if it was stopped
    before, or if a parameter ended at its bound, so that the pairs don't determine it.
    """
    spark = pairs.sparkSession
    counts = [(r["level"], r["tf"], r["n"]) for r in level_counts(pairs, frequencies, settings).collect()]
    levels = [name for name, *_ in settings.year_levels]
    m = {name: mm for name, _, mm, _ in settings.year_levels}
    u = {name: uu for name, _, _, uu in settings.year_levels}
    prior = settings.prior
    iterations, converged = 0, False
    while not converged and (max_iterations is None or iterations < max_iterations):
        iterations += 1
        wm = {lv: 0.0 for lv in levels}
        wu = {lv: 0.0 for lv in levels}
        for lv, tf, n in counts:
            if tf is None or lv is None:
                continue
            odds = prior / (1.0 - prior) * (settings.name_m / tf) * (m[lv] / u[lv])
            post = 1.0 if math.isinf(odds) else odds / (1.0 + odds)
            wm[lv] += n * post
            wu[lv] += n * (1.0 - post)
        sm, su = sum(wm.values()), sum(wu.values())
        if sm <= 0 or su <= 0:
            break
        new_m = {lv: max(wm[lv] / sm, 1e-12) for lv in levels}
        new_u = {lv: max(wu[lv] / su, 1e-12) for lv in levels}
        new_prior = min(max(sm / (sm + su), 1e-9), 1 - 1e-9)
        delta = max(abs(new_m[lv] - m[lv]) + abs(new_u[lv] - u[lv]) for lv in levels) + abs(new_prior - prior)
        m, u, prior = new_m, new_u, new_prior
        converged = delta < tolerance
    bounded = not 1e-9 < prior < 1 - 1e-9 or min(*m.values(), *u.values()) <= 1e-12
    per_level = {lv: 0 for lv in levels}
    for lv, _, n in counts:
        if lv in per_level:
            per_level[lv] += n
    rows = [("year", lv, float(m[lv]), float(u[lv]), int(per_level[lv]), iterations, float(prior),
             converged and not bounded) for lv in levels]
    return spark.createDataFrame(rows, ESTIMATE_SCHEMA)
