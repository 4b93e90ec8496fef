"""Landing: turn append-only source pulls into current tables.

A pull of a season restates it, so for each natural key the rows of the pull
that landed last win; rows that landed twice collapse to one. A key has few distinct
rows, one per pull, so they are gathered by key, and the log is shuffled only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primeledger.functions.numbers import safe_ratio
from primeledger.sources.schemas import ADVANCED_METRICS, NATURAL_KEYS

PULL_COLS = ("pull_id", "pulled_at")


def latest_rows(log: DataFrame, key: tuple[str, ...], near: tuple[str, ...] = (), sliced: bool = False) -> DataFrame:
    """Distinct rows of the pull that landed last per key; equal times go to the larger pull id.

    Key columns may be null; nulls compare equal to each other here. Rows are dealt to
    tasks by ``near``, some columns of the key, for a later step that groups by these.
    With ``sliced``, each task gets a slice of the rows in the order of ``near``.
    """
    rest = [(F.col(c) + F.lit(0.0)).alias(c) if t == "double" else c  # -0.0 becomes 0.0, so that equal rows collapse
            for c, t in log.dtypes if c not in key]
    dealt = log.repartitionByRange(*near) if sliced else log.repartition(*(near or key))
    pulls = dealt.groupBy(*key).agg(
        F.max(F.struct("pulled_at", "pull_id")).alias("_last"), F.collect_set(F.struct(*rest)).alias("_rows"))
    won = F.filter("_rows", lambda r: r["pull_id"].eqNullSafe(F.col("_last")["pull_id"]))
    return pulls.select(*key, F.inline(won)).select(*log.columns)


def current_rows(log: DataFrame, key: tuple[str, ...], keep_pull_cols: bool = False,
                 near: tuple[str, ...] = (), sliced: bool = False) -> DataFrame:
    """Rows of each key's winning pull, exact repeats collapsed.

    Key columns may be null; nulls compare equal to each other here.
    """
    kept = latest_rows(log, key, near, sliced)
    if keep_pull_cols:
        return kept
    return kept.drop(*PULL_COLS)


def land_modern_totals(log: DataFrame) -> DataFrame:
    """Current source-A per-game lines, one per player and season (values as landed)."""
    return current_rows(log, NATURAL_KEYS["modern_totals"])


def land_modern_standings(log: DataFrame) -> DataFrame:
    """Current source-A team records; the published win rate is kept as is."""
    return current_rows(log, NATURAL_KEYS["modern_standings"])


def land_old_standings(log: DataFrame) -> DataFrame:
    """Current source-B team records with the derived win rate wins / (wins + losses)."""
    cur = current_rows(log, NATURAL_KEYS["old_standings"])
    return cur.select("team", "season", "wins", "losses",
                      safe_ratio("wins", F.col("wins") + F.col("losses")).alias("win_pct"))


def current_stints(log: DataFrame, by_season: bool = False) -> DataFrame:
    """Current source-B team stints with a known player."""
    near = ("season", "slug") if by_season else ("slug", "season")
    cur = current_rows(log, NATURAL_KEYS["old_stints"], near=near, sliced=by_season)
    return cur.where(F.col("slug").isNotNull() & F.col("name").isNotNull())


_STINT_TOTALS = {
    "minutes_played": "min_per_game",
    "points": "pts_per_game",
    "rebounds": "reb_per_game",
    "assists": "ast_per_game",
    "steals": "stl_per_game",
    "blocks": "blk_per_game",
    "turnovers": "tov_per_game",
}


def _most_games_order() -> Column:
    """Ordering for ``min_by``: most games first, then the smallest team text."""
    return F.struct((-F.coalesce(F.col("games_played"), F.lit(-1))).alias("g"), F.col("team").alias("t"))


def roll_up_stints(stints: DataFrame) -> DataFrame:
    """One season line per (slug, name, season): summed totals, primary team and per-game rates.

    Totals that the stints lack get no rate.
    """
    if "offensive_rebounds" in stints.columns:
        stints = stints.withColumn("rebounds", F.col("offensive_rebounds") + F.col("defensive_rebounds"))
    totals = {c: out for c, out in _STINT_TOTALS.items() if c in stints.columns}
    agg = stints.groupBy("slug", "name", "season").agg(
        F.sum("games_played").cast("int").alias("games_played"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals],
        F.min_by(F.col("team"), _most_games_order()).alias("team"),
    )
    games = F.col("games_played")
    rates = [F.when(games != 0, safe_ratio(c, games)).alias(out) for c, out in totals.items()]
    return agg.select("slug", "name", "season", "team", "games_played", *rates)


def land_old_totals(log: DataFrame, by_season: bool = False) -> DataFrame:
    """Current source-B stints rolled up to one season line per player.

    With ``by_season``, a season's lines lie in few tasks, ready to be stored by season.
    """
    return roll_up_stints(current_stints(log, by_season))


def primary_teams(log: DataFrame) -> DataFrame:
    """Traded old-era player-seasons: stint count, primary team, its games and whether it was a tie.

    Two partial aggregates: stints are first counted per games value (keeping the
    smallest team), then the top games value of each player-season is taken.
    """
    stints = current_stints(log)
    keys = ["slug", "name", "season"]
    per_games = stints.groupBy(*keys, "games_played").agg(
        F.count(F.lit(1)).alias("n"), F.min("team").alias("team"))
    order = F.struct((-F.coalesce(F.col("games_played"), F.lit(-1))).alias("g"), F.col("team").alias("t"))
    per = per_games.groupBy(*keys).agg(
        F.sum("n").alias("stints"),
        F.min_by(F.struct("team", "games_played", "n"), order).alias("p"),
    ).where(F.col("stints") > 1)
    return per.select(*keys, "stints", F.col("p.team").alias("team"),
                      F.col("p.games_played").alias("team_games"), (F.col("p.n") > 1).alias("tied"))


def flatten_positions(col: str = "positions") -> Column:
    """Positions list joined by ','; a null or empty list gives null."""
    c = F.col(col)
    return F.when(F.size(c) > 0, F.array_join(c, ","))


def land_advanced(log: DataFrame, dedupe_key: tuple[str, ...] = ("name", "season"),
                  by_season: bool = False) -> DataFrame:
    """Current source-B advanced lines, one per (name, season), the combined row preferred.

    Among equal candidates the smallest slug and then the smallest team win.
    One of two namesakes in a season is dropped; pass
    ``dedupe_key=("slug", "season")`` to keep both. With ``by_season``, a season's lines
    lie in few tasks, ready to be stored by season.
    """
    out_cols = ["slug", "name", "season", "team", "positions", "age", "games_played",
                "minutes_played", *ADVANCED_METRICS]
    return preferred_lines(log.withColumn("positions", flatten_positions()), dedupe_key, by_season).select(*out_cols)


def preferred_lines(log: DataFrame, dedupe_key: tuple[str, ...] = ("name", "season"),
                    by_season: bool = False) -> DataFrame:
    """The current line that :func:`land_advanced` prefers per ``dedupe_key``, with whatever other columns ``log`` has.

    A player's lines of a season meet in one task, which passes on only the preferred one.
    """
    cur = latest_rows(log, NATURAL_KEYS["advanced_stats"], near=("slug", "season")).drop(*PULL_COLS)
    ranked = ["slug", "team"]
    rest = [c for c in cur.columns if c not in (*dedupe_key, *ranked, "is_combined_totals")]
    line = F.struct((~F.col("is_combined_totals")).alias("_single"), *[c for c in ranked if c not in dedupe_key], *rest)
    if by_season:
        own = cur.groupBy(*dict.fromkeys(("slug", "season", *dedupe_key))).agg(F.min(line).alias("_line"))
        cur, line = own.repartitionByRange(*sorted(dedupe_key, key=lambda c: c != "season")), F.col("_line")
    return cur.groupBy(*dedupe_key).agg(F.min(line).alias("r")).select(*dedupe_key, "r.*").drop("_single")
