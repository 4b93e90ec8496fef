"""Declared schemas of the landing logs, reference lists and use logs, and their natural keys."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D, _B, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _struct(*cols: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_PULL = (("pull_id", _L), ("pulled_at", _TS))

MODERN_TOTALS = _struct(
    ("player_id", _L), ("player_name", _S), ("season", _S), ("team_id", _L), ("gp", _I),
    ("mp_pg", _D), ("pts_pg", _D), ("reb_pg", _D), ("ast_pg", _D), ("stl_pg", _D), ("blk_pg", _D),
    ("tov_pg", _D), *_PULL,
)

MODERN_STANDINGS = _struct(
    ("team_id", _L), ("season", _S), ("wins", _I), ("losses", _I), ("win_pct", _D), *_PULL,
)

OLD_STINTS = _struct(
    ("slug", _S), ("name", _S), ("season", _S), ("team", _S), ("games_played", _I),
    ("minutes_played", _I), ("points", _I), ("offensive_rebounds", _I), ("defensive_rebounds", _I),
    ("assists", _I), ("steals", _I), ("blocks", _I), ("turnovers", _I), *_PULL,
)

OLD_STANDINGS = _struct(("team", _S), ("season", _S), ("wins", _I), ("losses", _I), *_PULL)

ADVANCED_METRICS = (
    "player_efficiency_rating", "true_shooting_percentage", "usage_percentage",
    "offensive_win_shares", "defensive_win_shares", "win_shares", "win_shares_per_48_minutes",
    "offensive_box_plus_minus", "defensive_box_plus_minus", "box_plus_minus",
    "value_over_replacement_player",
)

ADVANCED_STATS = _struct(
    ("slug", _S), ("name", _S), ("season", _S), ("team", _S), ("positions", T.ArrayType(_S, True)),
    ("age", _I), ("games_played", _I), ("minutes_played", _I),
    *[(m, _D) for m in ADVANCED_METRICS],
    ("is_combined_totals", _B), *_PULL,
)

LINK_REVIEWS = _struct(
    ("review_id", _L), ("decision", _S), ("name_old", _S), ("old_player_id", _S),
    ("modern_player_id", _L), ("reviewed_at", _TS),
)

NAME_OVERRIDES = _struct(("player_id", _L), ("player_name", _S), ("reason", _S))

SHARED_MIXES = _struct(("mix_id", _S), ("shared_at", _TS), ("query", _S))

DESCRIPTION_STORE = _struct(
    ("player_id", _S), ("generated_at", _TS), ("model", _S), ("text", _S), ("error", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "modern_totals": MODERN_TOTALS,
    "modern_standings": MODERN_STANDINGS,
    "old_stints": OLD_STINTS,
    "old_standings": OLD_STANDINGS,
    "advanced_stats": ADVANCED_STATS,
    "link_reviews": LINK_REVIEWS,
    "name_overrides": NAME_OVERRIDES,
    "shared_mixes": SHARED_MIXES,
    "description_store": DESCRIPTION_STORE,
}

# Natural key of each landing log: a later pull of a key restates it.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "modern_totals": ("player_id", "season"),
    "modern_standings": ("team_id", "season"),
    "old_stints": ("slug", "season", "team"),
    "old_standings": ("team", "season"),
    "advanced_stats": ("slug", "season", "team"),
}

LANDING_LOGS = tuple(NATURAL_KEYS)

# Career profile columns, as served.
CAREER_PROFILE = _struct(
    ("player_id", _S), ("player_name", _S), ("prime_span_start", _S), ("prime_span_end", _S),
    ("prime_season_count", _L), ("peak_z", _D), ("winning_z", _D), ("era_score", _D),
    ("longevity_z", _D),
)

SEASON_SCORES = _struct(
    ("player_id", _S), ("player_name", _S), ("season", _S), ("peak_z", _D), ("winning_z", _D),
    ("era_score", _D), ("longevity_z", _D),
)

CROSSWALK = _struct(
    ("old_player_id", _S), ("modern_player_id", _L), ("name_old", _S), ("name_modern", _S),
    ("year_old", _I), ("year_modern", _I), ("match_probability", _D), ("manually_reviewed", _B),
)
