"""Ranking careers: weighted composite, leaderboards, search, comparison and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from primeledger.functions.text import search_match, span_text
from primeledger.settings import DEFAULT_WEIGHTS, Weights
from primeledger.sources.writers import keep

SCORES = ("peak_z", "winning_z", "era_score", "longevity_z")


def _w(value) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def composite(weights=DEFAULT_WEIGHTS, scores=SCORES) -> Column:
    """Weighted mean over the scores that are known and carry a positive weight; null if none do.

    ``weights`` is a :class:`Weights` or a sequence of four numbers or columns.
    """
    ws = weights.as_tuple() if isinstance(weights, Weights) else tuple(weights)
    num = None
    den = None
    for s, w in zip(scores, ws):
        wc = _w(w)
        use = F.col(s).isNotNull() & (wc > F.lit(0.0))
        term = F.when(use, F.col(s) * wc).otherwise(F.lit(0.0))
        weight = F.when(use, wc).otherwise(F.lit(0.0))
        num = term if num is None else num + term
        den = weight if den is None else den + weight
    return F.when(den > F.lit(0.0), num / den)


def rank_order(score: str = "composite") -> list:
    """Leaderboard order: score descending, then peak_z descending (nulls last), then id."""
    return [F.desc(score), F.desc_nulls_last("peak_z"), F.asc("player_id")]


def leaderboard(profiles: DataFrame, weights=DEFAULT_WEIGHTS, term: str | None = "", k: int = 100) -> DataFrame:
    """Top ``k`` careers by composite after the name search; rank counts positions after the search."""
    scored = (profiles.withColumn("composite", composite(weights))
              .where(F.col("composite").isNotNull())
              .where(search_match("player_name", term)))
    top = scored.orderBy(*rank_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order())).cast("int"))
    return ranked.select("rank", "player_id", "player_name", "composite", *SCORES)


def ranked_profiles(profiles: DataFrame, weights=DEFAULT_WEIGHTS, term: str | None = "", k: int | None = None) -> DataFrame:
    """All columns of ``profiles`` with rank and composite, for the first ``k`` careers or for all."""
    scored = (profiles.withColumn("composite", composite(weights)).where(F.col("composite").isNotNull())
              .where(search_match("player_name", term)))
    ranked = global_rank(scored if k is None else scored.orderBy(*rank_order()).limit(k), rank_order())
    facts = [c for c in profiles.columns if c not in SCORES]
    return ranked.select("rank", *facts, "composite", *SCORES)


def _positions(df: DataFrame, order: list) -> DataFrame:
    """``df`` with ``_at``, the position 1..n under a total ``order``, without moving all rows to one task.

    The rows are range-partitioned and sorted, then numbered by
    ``monotonically_increasing_id`` (partition index in the high bits, position
    in the low bits). The sorted, numbered rows are written so the numbers
    are stable; each partition's offset comes from a count per partition, a
    table with one row per partition.
    """
    numbered = keep(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    out = numbered.join(F.broadcast(offsets), on="_pid", how="inner")
    return out.withColumn("_at", F.col("_off") + F.col("_pos") + F.lit(1)).drop("_pid", "_pos", "_mid", "_off")


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Position 1..n of every row under a total ``order``."""
    return _positions(df, order).withColumn(name, F.col("_at").cast("int")).drop("_at")


def rank_within(df: DataFrame, by: str, order: list, name: str = "rank") -> DataFrame:
    """Position of every row within its group, for few, large groups such as seasons.

    All rows are numbered together, group after group, so no group has to fit in one
    task. Each group's first number comes from a count per group.
    """
    placed = _positions(df, [F.asc(by), *order])
    first = placed.groupBy(by).agg(F.min("_at").alias("_first"))
    out = placed.join(F.broadcast(first), on=by, how="inner")
    return out.withColumn(name, (F.col("_at") - F.col("_first") + F.lit(1)).cast("int")).drop("_at", "_first")


def default_ranks(profiles: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """(player_id, rank) of every career with a composite, under the leaderboard order, no cut."""
    scored = profiles.withColumn("composite", composite(weights)).where(F.col("composite").isNotNull())
    return global_rank(scored.select("player_id", "peak_z", "composite"), rank_order()).select("player_id", "rank")


def compare_careers(profiles: DataFrame, pairs: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Two careers side by side for each requested (id_a, id_b) pair of different, known ids."""
    p = profiles.withColumn("composite", composite(weights)).withColumn(
        "span", span_text("prime_span_start", "prime_span_end"))
    cols = ["player_name", "span", "composite", *SCORES]
    a = p.select(F.col("player_id").alias("id_a"), *[F.col(c).alias(f"{c}_a") for c in cols])
    b = p.select(F.col("player_id").alias("id_b"), *[F.col(c).alias(f"{c}_b") for c in cols])
    req = pairs.select("id_a", "id_b").where(F.col("id_a") != F.col("id_b"))
    out = req.join(a, on="id_a", how="inner").join(b, on="id_b", how="inner")
    return out.select(
        "id_a", "id_b", F.col("player_name_a").alias("name_a"), F.col("player_name_b").alias("name_b"),
        "span_a", "span_b", "composite_a", "composite_b",
        *[f"{s}_{side}" for s in SCORES for side in ("a", "b")])


def suggest_opponents(profiles: DataFrame, player_id, term: str | None, k: int = 8) -> DataFrame:
    """Up to ``k`` careers other than ``player_id`` whose name matches a non-blank term."""
    if not (term or "").strip():
        return profiles.select("player_id", "player_name", "peak_z").limit(0)
    pid = player_id if isinstance(player_id, Column) else F.lit(player_id)
    rows = profiles.where((F.col("player_id") != pid) & search_match("player_name", term))
    return (rows.orderBy(F.desc_nulls_last("peak_z"), F.asc("player_id")).limit(k)
            .select("player_id", "player_name", "peak_z"))


def sample_careers(profiles: DataFrame, n: int = 1, seed: int = 0) -> DataFrame:
    """A repeatable uniform sample of ``n`` careers: the smallest seeded hashes of the ids."""
    h = F.xxhash64(F.lit(int(seed)), F.col("player_id"))
    return profiles.orderBy(h, F.col("player_id")).limit(n)


def name_search(profiles: DataFrame, term: str | None) -> DataFrame:
    """Careers whose name contains the trimmed term, ignoring case (accents matter)."""
    return profiles.where(search_match("player_name", term))


def _named(rows: DataFrame, names) -> DataFrame:
    if isinstance(names, DataFrame):
        wanted = names.select(F.col(names.columns[0]).alias("player_name")).distinct()
        return rows.join(wanted, on="player_name", how="left_semi").select(*rows.columns)
    return rows.where(F.col("player_name").isin(list(names)))


def best_seasons(mart: DataFrame, names) -> DataFrame:
    """Chosen players' season rows, best peak season first within each player."""
    return _named(mart, names).orderBy("player_name", F.desc_nulls_last("peak_z"), "season")


def entity_history(mart: DataFrame, names) -> DataFrame:
    """Chosen players' season rows (names as a list or a one-column table), by name and season."""
    return _named(mart, names).orderBy("player_name", "season")


def season_leaders(mart: DataFrame) -> DataFrame:
    """Per season, the player-season with the best peak, winning and era score (ties: smallest id).

    One partial aggregate per season: each task keeps only its own leaders
    before the shuffle, so a season with very many rows costs no more.
    """
    out = []
    for score in ("peak_z", "winning_z", "era_score"):
        known = F.when(F.col(score).isNotNull(), F.struct("player_id", "player_name", score))
        order = F.struct((-F.col(score)).alias("s"), F.col("player_id").alias("i"))
        out.append(F.min_by(known, F.when(F.col(score).isNotNull(), order)).alias(score))
    best = mart.groupBy("season").agg(*out)
    return best.select(
        "season",
        F.col("peak_z.player_id").alias("peak_player_id"), F.col("peak_z.player_name").alias("peak_player_name"),
        F.col("peak_z.peak_z").alias("peak_z"),
        F.col("winning_z.player_id").alias("winning_player_id"),
        F.col("winning_z.player_name").alias("winning_player_name"), F.col("winning_z.winning_z").alias("winning_z"),
        F.col("era_score.player_id").alias("era_player_id"), F.col("era_score.player_name").alias("era_player_name"),
        F.col("era_score.era_score").alias("era_score"))


def top_longevity(mart: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` distinct (name, longevity_z) pairs of the season table."""
    return (mart.where(F.col("longevity_z").isNotNull()).select("player_name", "longevity_z").distinct()
            .orderBy(F.desc("longevity_z"), F.asc("player_name")).limit(k))
