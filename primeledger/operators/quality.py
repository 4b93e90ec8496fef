"""Quality reports: join coverage, unmatched names, name-key collisions, missing team records, pulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primeledger.functions.seasons import is_modern
from primeledger.operators.landing import current_rows
from primeledger.sources.schemas import NATURAL_KEYS


def coverage_probe() -> Column:
    """The metric that shows an advanced match: per for modern seasons, bpm for older ones."""
    return F.when(is_modern("season"), F.col("per")).otherwise(F.col("bpm"))


def coverage_by_season(enriched: DataFrame) -> DataFrame:
    """Per season: panel rows, rows with an advanced match, and the match rate."""
    agg = enriched.groupBy("season").agg(F.count(F.lit(1)).alias("total"),
                                         F.count(coverage_probe()).alias("matched"))
    return agg.withColumn("match_rate", F.try_divide(F.col("matched").cast("double"), F.col("total")))


def coverage_total(enriched: DataFrame, before: str | None = None) -> DataFrame:
    """Overall coverage, optionally only for seasons before ``before`` (text order)."""
    rows = enriched if before is None else enriched.where(F.col("season") < F.lit(before))
    agg = rows.agg(F.count(F.lit(1)).alias("total"), F.count(coverage_probe()).alias("matched"))
    return agg.withColumn("match_rate", F.try_divide(F.col("matched").cast("double"), F.col("total")))


def unmatched_names(enriched: DataFrame) -> DataFrame:
    """Per season with any: unmatched rows and their names sorted by code point (nulls counted, not listed)."""
    rows = enriched.where(coverage_probe().isNull())
    return rows.groupBy("season").agg(F.count(F.lit(1)).alias("unmatched"),
                                      F.sort_array(F.collect_list("player_name")).alias("names"))


def unmatched_players(enriched: DataFrame) -> DataFrame:
    """(season, player_id, player_name) of every panel row without an advanced match; no list grows with the data."""
    return enriched.where(coverage_probe().isNull()).select("season", "player_id", "player_name")


def name_key_collisions(panel: DataFrame, staged: DataFrame) -> DataFrame:
    """Name keys standing for several players in a season, and the rows the name join makes for them."""
    modern = panel.where(is_modern("season") & F.col("player_name_key").isNotNull())
    m = modern.groupBy(F.col("player_name_key").alias("name_key"), "season").agg(
        F.count_distinct("player_id").alias("modern_ids"), F.count(F.lit(1)).alias("_panel_rows"))
    a = (staged.where(F.col("player_name_key").isNotNull())
         .groupBy(F.col("player_name_key").alias("name_key"), "season")
         .agg(F.count_distinct("slug").alias("advanced_slugs"), F.count(F.lit(1)).alias("_staged_rows")))
    both = m.join(a, on=["name_key", "season"], how="full_outer")
    both = both.select(
        "name_key", "season",
        F.coalesce("modern_ids", F.lit(0)).alias("modern_ids"),
        F.coalesce("advanced_slugs", F.lit(0)).alias("advanced_slugs"),
        (F.coalesce("_panel_rows", F.lit(0)) * F.greatest(F.coalesce("_staged_rows", F.lit(0)), F.lit(1)))
        .alias("joined_rows"))
    return both.where((F.col("modern_ids") > 1) | (F.col("advanced_slugs") > 1))


def missing_team_records(enriched: DataFrame, panel: DataFrame, standings: DataFrame) -> DataFrame:
    """Team-seasons with win shares but no team record, with the number of player rows affected."""
    rows = (enriched.where(F.col("win_shares").isNotNull()).select("player_id", "season")
            .join(panel.select("player_id", "season", "team_key"), on=["player_id", "season"], how="inner"))
    missing = rows.join(standings.select("team_key", "season"), on=["team_key", "season"], how="left_anti")
    return missing.groupBy("team_key", "season").agg(F.count(F.lit(1)).alias("player_rows"))


def pull_audit_one(log: DataFrame, name: str) -> DataFrame:
    """Per season of one landing log: pulls, rows, repeats and superseded rows."""
    key = NATURAL_KEYS[name]
    landed = log.groupBy("season").agg(
        F.count_distinct("pull_id").alias("pulls"), F.count(F.lit(1)).alias("rows_landed"),
        F.min("pulled_at").alias("first_pulled_at"), F.max("pulled_at").alias("last_pulled_at"))
    distinct = log.dropDuplicates().groupBy("season").agg(F.count(F.lit(1)).alias("distinct_rows"))
    current = current_rows(log, key).groupBy("season").agg(F.count(F.lit(1)).alias("current_rows"))
    out = (landed.join(distinct, on="season", how="left").join(current, on="season", how="left")
           .withColumn("current_rows", F.coalesce("current_rows", F.lit(0))))
    return out.select(F.lit(name).alias("log_name"), "season", "pulls", "rows_landed", "distinct_rows",
                      "current_rows", (F.col("distinct_rows") - F.col("current_rows")).alias("superseded_rows"),
                      "first_pulled_at", "last_pulled_at")


def pull_audit(logs: dict[str, DataFrame]) -> DataFrame:
    """Pull report over every landing log."""
    parts = [pull_audit_one(df, name) for name, df in logs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
