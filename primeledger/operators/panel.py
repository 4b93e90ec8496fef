"""The player-season panel: both eras stacked, typed, keyed by name, enriched with advanced metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primeledger.functions.names import name_key
from primeledger.functions.numbers import to_decimal
from primeledger.functions.seasons import is_modern, is_old
from primeledger.operators.landing import PULL_COLS, land_modern_totals, land_old_totals, preferred_lines

PER_GAME_MODERN = ("mp_pg", "pts_pg", "reb_pg", "ast_pg", "stl_pg", "blk_pg", "tov_pg")
PER_GAME = ("min_per_game", "pts_per_game", "reb_per_game", "ast_per_game", "stl_per_game",
            "blk_per_game", "tov_per_game")

# Staged advanced metrics: (raw column, staged name, precision, scale).
STAGED_METRICS = (
    ("player_efficiency_rating", "per", 6, 2),
    ("true_shooting_percentage", "ts_pct", 5, 3),
    ("usage_percentage", "usg_pct", 5, 3),
    ("offensive_win_shares", "ows", 6, 2),
    ("defensive_win_shares", "dws", 6, 2),
    ("win_shares", "win_shares", 6, 2),
    ("win_shares_per_48_minutes", "ws_per_48", 6, 3),
    ("offensive_box_plus_minus", "obpm", 6, 2),
    ("defensive_box_plus_minus", "dbpm", 6, 2),
    ("box_plus_minus", "bpm", 6, 2),
    ("value_over_replacement_player", "vorp", 6, 2),
)

# The metrics carried onto every panel row.
ENRICH_METRICS = ("per", "ts_pct", "usg_pct", "win_shares", "ws_per_48", "bpm", "vorp")

# Those of them that the season scores are made of.
SCORED_METRICS = ("ts_pct", "win_shares", "ws_per_48", "bpm")

# Rates that only the panel itself shows.
UNSCORED = PER_GAME[1:]

PANEL_COLUMNS = ("player_id", "player_name", "player_name_key", "season", "team_key",
                 "games_played", *PER_GAME)


def apply_overrides(modern: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace known-bad source-A names by id, before any name key is derived.

    The override list is hand-kept and tiny; Spark broadcasts it from its file size.
    """
    fixes = overrides.select("player_id", F.col("player_name").alias("_fixed_name")).dropDuplicates(["player_id"])
    return (modern.join(fixes, on="player_id", how="left")
            .withColumn("player_name", F.coalesce("_fixed_name", "player_name")).drop("_fixed_name"))


def unify_panel(modern_current: DataFrame, old_totals: DataFrame, overrides: DataFrame) -> DataFrame:
    """Both eras as one typed panel with text ids, team keys, name keys and those DECIMAL(5,1) rates that both have."""
    rates = [(m, o) for m, o in zip(PER_GAME_MODERN, PER_GAME) if m in modern_current.columns and o in old_totals.columns]
    modern = apply_overrides(modern_current, overrides)
    m = modern.select(
        F.col("player_id").cast("string").alias("player_id"),
        "player_name",
        "season",
        F.col("team_id").cast("string").alias("team_key"),
        F.col("gp").cast("int").alias("games_played"),
        *[to_decimal(src, 5, 1).alias(dst) for src, dst in rates],
    )
    o = old_totals.select(
        F.col("slug").alias("player_id"),
        F.col("name").alias("player_name"),
        "season",
        F.col("team").alias("team_key"),
        F.col("games_played").cast("int").alias("games_played"),
        *[to_decimal(c, 5, 1).alias(c) for _, c in rates],
    )
    both = m.unionByName(o).withColumn("player_name_key", name_key("player_name"))
    return both.select(*[c for c in PANEL_COLUMNS if c in both.columns])


def scored_panel(modern_log: DataFrame, stint_log: DataFrame, overrides: DataFrame) -> DataFrame:
    """The panel without its ``UNSCORED`` rates, straight from the logs.

    What only those rates need is never shuffled. Ids are text from the start, so landing
    leaves the rows dealt by the panel's own key, (player_id, season).
    """
    text_id = F.col("player_id").cast("string")
    modern = land_modern_totals(modern_log.drop(*PER_GAME_MODERN[1:]).withColumn("player_id", text_id))
    old = land_old_totals(stint_log.select("slug", "name", "season", "team", "games_played", "minutes_played", *PULL_COLS))
    return unify_panel(modern, old, overrides.withColumn("player_id", text_id))


def unify_standings(modern_standings: DataFrame, old_standings: DataFrame) -> DataFrame:
    """Both eras' team records as one DECIMAL(5,3) win rate per team key and season."""
    m = modern_standings.select(F.col("team_id").cast("string").alias("team_key"), "season", "win_pct")
    o = old_standings.select(F.col("team").alias("team_key"), "season", "win_pct")
    return m.unionByName(o).select("team_key", "season", to_decimal("win_pct", 5, 3).alias("win_pct"))


def _cast_checks() -> F.Column:
    """Array of (column, raw value) for every metric that does not fit its staged type."""
    checks = [
        F.when(F.col(raw).isNotNull() & to_decimal(raw, p, s).isNull(),
               F.struct(F.lit(raw).alias("column_name"), F.col(raw).alias("raw_value")))
        for raw, _, p, s in STAGED_METRICS
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def split_cast_failures(advanced_current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged rows, quarantined values) of the current advanced lines, in one map-side pass.

    A value fails when, rounded to its staged scale, it needs more integer digits
    than the staged type allows (a usage of 100.0 in DECIMAL(5,3)). A row with a
    failing value is left out of the stage; each failing value becomes one
    quarantine row. Nothing fails the load.
    """
    checked = advanced_current.withColumn("_failures", _cast_checks())
    staged = checked.where(F.size("_failures") == 0).select(
        "slug",
        F.col("name").alias("player_name"),
        name_key("name").alias("player_name_key"),
        "season", "team", "positions",
        F.col("age").cast("int").alias("age"),
        F.col("games_played").cast("int").alias("games_played"),
        F.col("minutes_played").cast("int").alias("minutes_played"),
        *[to_decimal(raw, p, s).alias(dst) for raw, dst, p, s in STAGED_METRICS],
    )
    quarantined = (checked.where(F.size("_failures") > 0)
                   .select("slug", "name", "season", F.explode("_failures").alias("f"))
                   .select("slug", "name", "season", "f.column_name", "f.raw_value"))
    return staged, quarantined


def staged_metrics(log: DataFrame, metrics: tuple[str, ...] = ENRICH_METRICS) -> DataFrame:
    """What :func:`enrich` needs of the staged rows, straight from the log of advanced lines.

    Metrics get their staged types before the lines are chosen, so few bytes a line travel.
    """
    fits = F.size(_cast_checks()) == 0
    typed = log.select("slug", "name", "season", "team", "is_combined_totals", *PULL_COLS, fits.alias("_fits"),
                       *[to_decimal(raw, p, s).alias(dst) for raw, dst, p, s in STAGED_METRICS if dst in metrics])
    return preferred_lines(typed).where("_fits").select(
        "slug", name_key("name").alias("player_name_key"), "season", *metrics)


def enrich(panel: DataFrame, staged: DataFrame, buckets: int | None = None,
           wanted: tuple[str, ...] = ENRICH_METRICS) -> DataFrame:
    """Attach the staged metrics, all seven or those ``wanted``, to every panel row.

    Modern seasons join on (name key, season), since the sources share no id;
    old seasons join on (slug, season). Every panel row is kept; each matching
    staged row gives its own output row, so name collisions multiply rows. Both
    joins are shuffle equi-joins; AQE splits a skewed name key. With ``buckets``, modern rows
    are dealt by (player_id, season) again after their join; old rows never left that order.
    """
    metrics = [F.col(m) for m in wanted]
    by_name = staged.select(F.col("player_name_key").alias("_k"), F.col("season").alias("_s"), *metrics)
    by_slug = staged.select(F.col("slug").alias("_k"), F.col("season").alias("_s"), *metrics)

    modern = panel.where(is_modern("season"))
    old = panel.where(is_old("season"))
    m = modern.join(by_name, (modern.player_name_key == by_name._k) & (modern.season == by_name._s), "left")
    o = old.join(by_slug, (old.player_id == by_slug._k) & (old.season == by_slug._s), "left")
    cols = ["player_id", "player_name", "season"]
    tail = ["games_played", "min_per_game", *wanted]
    m = m.select(*cols, F.col("team_key").alias("team_id"), *tail)
    if buckets:
        m = m.repartition(buckets, "player_id", "season")
    o = o.select(*cols, F.lit(None).cast("string").alias("team_id"), *tail)
    return m.unionByName(o)
