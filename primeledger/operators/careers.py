"""Careers: identity map, prime-season averages, longevity and the season-scores mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primeledger.operators.stats import zscore_over
from primeledger.settings import ScoringSettings

PROFILE_COLUMNS = ("player_id", "player_name", "prime_span_start", "prime_span_end",
                   "prime_season_count", "peak_z", "winning_z", "era_score", "longevity_z")
MART_COLUMNS = ("player_id", "player_name", "season", "peak_z", "winning_z", "era_score", "longevity_z")


def identity_map(panel: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each panel id to its linked modern id, one row per link; an unlinked id maps to itself.

    One hop only: a modern id is never re-mapped, and an old id linked to two
    modern ids gives two rows. A pair linked through two
    spellings counts once, so no season is credited twice to one career.
    """
    ids = panel.select("player_id").distinct()
    links = crosswalk.select(F.col("old_player_id").alias("player_id"),
                             F.col("modern_player_id").cast("string").alias("_canon")).distinct()
    mapped = ids.join(links, on="player_id", how="left")
    return mapped.select("player_id", F.coalesce("_canon", "player_id").alias("canonical_player_id"))


def best_link_identity_map(panel: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """As :func:`identity_map`, using only each old id's most probable link (ties: smallest modern id)."""
    best = crosswalk.groupBy("old_player_id").agg(
        F.min_by("modern_player_id", F.struct((-F.col("match_probability")).alias("p"),
                                              F.col("modern_player_id").alias("m"))).alias("modern_player_id"))
    return identity_map(panel, best)


def season_scores(panel: DataFrame, peak: DataFrame, winning: DataFrame, era: DataFrame) -> DataFrame:
    """Every panel row with its three season scores; every match combination is a row."""
    key = ["player_id", "season"]
    p = peak.select(*key, "peak_z")
    w = winning.select(*key, "winning_z")
    e = era.select(*key, "era_score")
    return (panel.select("player_id", "player_name", "season")
            .join(p, on=key, how="left").join(w, on=key, how="left").join(e, on=key, how="left"))


def season_rows(panel: DataFrame, peak: DataFrame, winning: DataFrame, era: DataFrame,
                ids: DataFrame) -> DataFrame:
    """The season scores with each row's canonical id, one row per link."""
    return season_scores(panel, peak, winning, era).join(ids, on="player_id", how="left")


def career_names(panel: DataFrame) -> DataFrame:
    """Display name of each id: its own named panel row of the latest season (greatest name on a tie).

    A row without a name carries no spelling, so it never blanks out the name.
    """
    latest = F.max(F.struct("season", "player_name"))
    named = panel.where(F.col("player_name").isNotNull())
    return named.groupBy("player_id").agg(latest.getField("player_name").alias("player_name"))


def prime_careers(rows: DataFrame, panel: DataFrame, settings: ScoringSettings = ScoringSettings()) -> DataFrame:
    """Per canonical id: count, span and mean scores over prime seasons (peak_z at the threshold or above).

    The comparison is on ``round(peak_z, 9)`` so summation order cannot move a
    season across the threshold. A career without a prime season has no row.
    """
    prime = rows.where(F.round("peak_z", 9) >= F.lit(settings.prime_threshold))
    agg = prime.groupBy(F.col("canonical_player_id").alias("player_id")).agg(
        F.count(F.lit(1)).alias("prime_season_count"),
        F.min("season").alias("prime_span_start"),
        F.max("season").alias("prime_span_end"),
        F.avg("peak_z").alias("peak_z"),
        F.avg("winning_z").alias("winning_z"),
        F.avg("era_score").alias("era_score"),
    )
    named = agg.join(career_names(panel), on="player_id", how="left")
    return named.select("player_id", "player_name", "prime_span_start", "prime_span_end",
                        "prime_season_count", "peak_z", "winning_z", "era_score")


def longevity_scores(careers: DataFrame) -> DataFrame:
    """z of the prime season count among all careers with a prime."""
    z = zscore_over(careers.select("player_id", "prime_season_count"), "prime_season_count", "longevity_z")
    return z.select("player_id", "prime_season_count", "longevity_z")


def season_scores_mart(rows: DataFrame, longevity: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every player-season with its season scores and its career's longevity score.

    ``rows`` are season rows with canonical ids. They may be season scores without them if
    ``ids`` is given: then ids get their career's score first, and the many seasons are joined only once.
    """
    lz = longevity.select(F.col("player_id").alias("canonical_player_id"), "longevity_z")
    if ids is None:
        return rows.join(lz, on="canonical_player_id", how="left").select(*MART_COLUMNS)
    rated = ids.join(lz, on="canonical_player_id", how="left")
    return rows.join(rated, on="player_id", how="left").select(*MART_COLUMNS)


def career_profiles(careers: DataFrame, longevity: DataFrame) -> DataFrame:
    """One profile per career with a prime: span, count and all four career scores."""
    lz = longevity.select("player_id", "longevity_z")
    return careers.join(lz, on="player_id", how="inner").select(*PROFILE_COLUMNS)


def unranked_careers(panel: DataFrame, enriched: DataFrame, peak: DataFrame, ids: DataFrame,
                     careers: DataFrame) -> DataFrame:
    """Every career without a prime season, and what kept it out of the ranking.

    ``reason`` is no_metrics if no season has a rate of win shares, little_play if none
    was long enough to be scored, else below_bar.
    """
    missing = ids.join(careers.select(F.col("player_id").alias("canonical_player_id")), "canonical_player_id", "left_anti")
    seasons = enriched.groupBy("player_id", "season").agg(F.count("ws_per_48").alias("rated"))
    scores = peak.groupBy("player_id", "season").agg(F.count("*").alias("judged"), F.max("peak_z").alias("peak_z"))
    rows = missing.join(seasons, "player_id", "left").join(scores, ["player_id", "season"], "left")
    found = rows.groupBy(F.col("canonical_player_id").alias("player_id")).agg(
        F.count_distinct("season").alias("seasons"),
        F.count_distinct(F.when(F.col("peak_z").isNotNull(), F.col("season"))).alias("scored_seasons"),
        F.max("peak_z").alias("best_peak_z"), F.sum("rated").alias("rated"), F.sum("judged").alias("judged"))
    reason = (F.when(F.coalesce("rated", F.lit(0)) == 0, "no_metrics")
              .when(F.coalesce("judged", F.lit(0)) == 0, "little_play").otherwise("below_bar"))
    return (found.join(career_names(panel), "player_id", "left")
            .select("player_id", "player_name", "seasons", "scored_seasons", "best_peak_z", reason.alias("reason")))


def profile_order() -> list:
    """Served order of profiles: peak_z descending, then id."""
    return [F.desc_nulls_last("peak_z"), F.asc("player_id")]
