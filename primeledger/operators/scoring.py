"""Season scores: peak (within season), winning impact (team share, within season), era (all seasons)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primeledger.functions.seasons import is_modern, is_old
from primeledger.operators.stats import population_stats, z_expr, zscore_over, zscore_within
from primeledger.settings import ScoringSettings

_KEY = ["player_id", "player_name", "season"]


def qualified(df: DataFrame, metrics: list[str], settings: ScoringSettings = ScoringSettings()) -> DataFrame:
    """Rows with all ``metrics`` known and enough exposure.

    Exposure is games times the per-game minutes as already rounded to one
    place, kept in decimal so the inclusive bound is exact.
    """
    cond = F.col("games_played") * F.col("min_per_game") >= F.lit(settings.min_exposure_minutes)
    for m in metrics:
        cond = cond & F.col(m).isNotNull()
    return df.where(cond)


def peak_scores(enriched: DataFrame, settings: ScoringSettings = ScoringSettings()) -> DataFrame:
    """z of win shares per 48 minutes within the season, over qualified rows."""
    pop = qualified(enriched, ["ws_per_48"], settings).select(*_KEY, "ws_per_48")
    return zscore_within(pop, "ws_per_48", ["season"], "peak_z", bounded_groups=True)


def team_shares(enriched: DataFrame, panel: DataFrame, standings: DataFrame) -> DataFrame:
    """Each player's share of the team's season win shares times the team's win rate.

    The team total is a partial aggregate joined back; the number of teams grows
    with the data, so the join strategy is left to the planner and AQE, which
    broadcast it only when its measured size allows.
    """
    rows = enriched.where(F.col("win_shares").isNotNull()).select(*_KEY, "win_shares")
    teams = panel.select("player_id", "season", "team_key")
    rows = rows.join(teams, on=["player_id", "season"], how="inner")
    totals = rows.groupBy("team_key", "season").agg(F.sum("win_shares").cast("double").alias("team_total"))
    out = (rows.join(totals, on=["team_key", "season"], how="inner")
           .join(standings, on=["team_key", "season"], how="inner"))
    raw = F.try_divide(F.col("win_shares").cast("double"), F.when(F.col("team_total") != 0, F.col("team_total")))
    return out.select(*_KEY, "team_key", "win_shares", "team_total", "win_pct",
                      (raw * F.col("win_pct").cast("double")).alias("winning_impact_raw"))


def winning_scores(shares: DataFrame) -> DataFrame:
    """z of the team-share winning impact within the season; no exposure filter."""
    rows = shares.select(*_KEY, "winning_impact_raw")
    return zscore_within(rows, "winning_impact_raw", ["season"], "winning_z", bounded_groups=True)


def era_scores(enriched: DataFrame, settings: ScoringSettings = ScoringSettings()) -> DataFrame:
    """Mean of the all-time z of plus-minus and of true shooting, over qualified rows."""
    pop = qualified(enriched, ["bpm", "ts_pct"], settings).select(*_KEY, "bpm", "ts_pct")
    z = zscore_over(zscore_over(pop, "bpm", "_bz"), "ts_pct", "_tz", population=pop)
    return z.select(*_KEY, "bpm", "ts_pct", ((F.col("_bz") + F.col("_tz")) / F.lit(2.0)).alias("era_score"))


def baseline_scores(enriched: DataFrame, settings: ScoringSettings = ScoringSettings()) -> DataFrame:
    """Old-era seasons scored against a baseline fitted only on modern seasons (out of sample)."""
    known = enriched.where(F.col("bpm").isNotNull() & F.col("ts_pct").isNotNull())
    base = known.where(is_modern("season") & (F.col("games_played") >= settings.baseline_min_games))
    bm, bs = population_stats(base, "bpm")
    tm, ts = population_stats(base, "ts_pct")
    scored = known.where(is_old("season"))
    bz = z_expr(F.col("bpm").cast("double"), bm, bs)
    tz = z_expr(F.col("ts_pct").cast("double"), tm, ts)
    return scored.select(*_KEY, bz.alias("bpm_z"), tz.alias("ts_z"),
                         ((bz + tz) / F.lit(2.0)).alias("era_score"))
