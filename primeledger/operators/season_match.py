"""Identities judged by playing records: whole season histories of the two sources side by side.

Names are shared by namesakes and spelled in several ways. The number of games in each
season tells them apart: two different players rarely agree on it for years.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primeledger.functions.names import name_key
from primeledger.functions.seasons import is_modern
from primeledger.operators.careers import career_names
from primeledger.operators.landing import current_rows
from primeledger.sources.schemas import NATURAL_KEYS


def season_lines(advanced_log: DataFrame) -> DataFrame:
    """One line per slug and season of the second source: games, minutes and the keys of all its names.

    Both counts are the greatest of the combined rows or, without one, the sum over the teams.
    """
    current = current_rows(advanced_log, NATURAL_KEYS["advanced_stats"])

    def total(column: str):
        whole = F.max(F.when(F.col("is_combined_totals"), F.col(column)))
        parts = F.sum(F.when(~F.col("is_combined_totals"), F.col(column)))
        return F.coalesce(whole.cast("long"), parts)

    return (current.withColumn("name_key", name_key("name")).groupBy("slug", "season")
            .agg(total("games_played").alias("games"), total("minutes_played").alias("minutes"),
                 F.collect_set("name_key").alias("name_keys")))


def source_id_map(panel: DataFrame, lines: DataFrame) -> DataFrame:
    """Each modern player's slug in the second source: of those that share its name in a season, the best match.

    The slug with the same games in most seasons wins, then the one that shares most
    seasons, then the smallest. ``candidates`` counts the slugs compared.
    """
    modern = panel.where(is_modern("season"))
    mine = modern.where("player_name_key is not null").select(
        "player_id", "season", F.col("player_name_key").alias("name_key"), "games_played").distinct()
    theirs = lines.where(is_modern("season")).select("slug", "season", "games", F.explode("name_keys").alias("name_key"))
    met = mine.join(theirs, ["season", "name_key"])
    agreeing = F.when(F.col("games") == F.col("games_played"), F.col("season"))
    pairs = met.groupBy("player_id", "slug").agg(F.count_distinct("season").alias("shared_seasons"),
                                                 F.count_distinct(agreeing).alias("agreeing_seasons"))
    order = F.struct((-F.col("agreeing_seasons")).alias("a"), (-F.col("shared_seasons")).alias("s"), F.col("slug").alias("i"))
    best = pairs.groupBy("player_id").agg(F.min_by(F.struct(*pairs.columns[1:]), order).alias("b"),
                                          F.count("*").alias("candidates"))
    return (modern.select("player_id").distinct().join(best, "player_id", "left")
            .select("player_id", "b.slug", *[F.coalesce(c, F.lit(0)).alias(n) for c, n in (
                ("b.shared_seasons", "shared_seasons"), ("b.agreeing_seasons", "agreeing_seasons"),
                ("candidates", "candidates"))]))


def match_unmatched_players(panel: DataFrame, enriched: DataFrame, lines: DataFrame) -> DataFrame:
    """The slug behind each modern player whose name finds no metrics, from games and minutes alone.

    A season fits a line with the same games whose minutes differ by no more than both
    sources' rounding allows. Lines are looked up by season, games and a bucket of minutes as
    wide as that, so only near ones are compared. A match is ``certain`` if no other slug
    fits as many seasons, and at least two and half of the player's seasons fit.
    """
    matched = enriched.where("per is not null").select("player_id").distinct()
    players = panel.where(is_modern("season")).select("player_id").distinct().join(matched, "player_id", "left_anti")
    own = panel.join(players, "player_id", "left_semi").select("player_id", "season", "games_played", "min_per_game")

    def slack(games: str) -> Column:
        return F.lit(Decimal("0.5")) + F.lit(Decimal("0.05")) * F.col(games)

    played = F.col("games_played") * F.col("min_per_game")
    bucket = F.floor(played / slack("games_played"))
    asked = (own.where("games_played > 0 and min_per_game is not null").withColumn("played", played)
             .withColumn("bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1))))
    known = lines.where("games > 0 and minutes is not null").select(
        "slug", "season", F.col("games").cast("int").alias("games_played"), "minutes",
        F.floor(F.col("minutes") / slack("games")).alias("bucket"))
    fits = asked.join(known, ["season", "games_played", "bucket"]).where(
        F.abs(F.col("minutes") - F.col("played")) <= slack("games_played"))
    counts = fits.groupBy("player_id", "slug").agg(F.count_distinct("season").alias("n"))
    tops = counts.groupBy("player_id", "n").agg(F.min("slug").alias("slug"), (F.count("*") - 1).alias("rivals"))
    best = tops.groupBy("player_id").agg(F.max(F.struct("n", "slug", "rivals")).alias("b"))
    seasons = own.groupBy("player_id").agg(F.count_distinct("season").alias("seasons"))
    found = (seasons.join(best, "player_id", "left").join(career_names(panel), "player_id", "left")
             .select("player_id", "player_name", "b.slug", F.coalesce("b.n", F.lit(0)).alias("fitting_seasons"), "seasons",
                     F.coalesce("b.rivals", F.lit(0)).alias("rivals")))
    n = F.col("fitting_seasons")
    return found.withColumn("certain", (F.col("rivals") == 0) & (n >= 2) & (2 * n >= F.col("seasons")))


def verify_links(crosswalk: DataFrame, modern_totals: DataFrame, lines: DataFrame) -> DataFrame:
    """Every link of the crosswalk with the evidence of its seasons since the first source began.

    The second source keeps a player's slug, so a right link shows the same seasons with
    the same games on both sides. At least half of the shared seasons must agree.
    """
    links = crosswalk.groupBy("old_player_id", "modern_player_id").agg(
        F.max(F.col("match_probability").cast("double")).alias("match_probability"))
    theirs = lines.where(is_modern("season")).select(F.col("slug").alias("old_player_id"), "season", "games")
    mine = modern_totals.select(F.col("player_id").alias("modern_player_id"), "season", "gp", F.lit(True).alias("shared"))
    seasons = links.join(theirs, "old_player_id", "left").join(mine, ["modern_player_id", "season"], "left")
    counted = seasons.groupBy("old_player_id", "modern_player_id", "match_probability").agg(
        F.count_distinct("season").alias("slug_seasons"),
        F.count_distinct(F.when(F.col("shared"), F.col("season"))).alias("shared_seasons"),
        F.count_distinct(F.when(F.col("games") == F.col("gp"), F.col("season"))).alias("agreeing_seasons"))
    supported = (F.col("shared_seasons") > 0) & (2 * F.col("agreeing_seasons") >= F.col("shared_seasons"))
    verdict = F.when(F.col("slug_seasons") == 0, "unverified").when(supported, "supported").otherwise("contradicted")
    return counted.withColumn("verdict", verdict)
