"""How the ranking of careers changed: after every season, and between two rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from primeledger.operators.careers import career_names
from primeledger.operators.ranking import composite, global_rank, rank_within
from primeledger.operators.stats import zscore_within
from primeledger.operators.text import display_profiles
from primeledger.settings import DEFAULT_WEIGHTS, ScoringSettings

SEASON_SCORES = ("peak_z", "winning_z", "era_score")


def _rounded_order() -> list:
    """Best first by composite, then by peak score, both to 9 places, then by id."""
    return [F.desc(F.round("composite", 9)), F.desc_nulls_last(F.round("peak_z", 9)), F.asc("player_id")]


def careers_by_season(rows: DataFrame, panel: DataFrame, settings: ScoringSettings = ScoringSettings()) -> DataFrame:
    """Every career's scores as they stood after each season, from its first prime season on.

    A career's prime seasons are summed up to each of them. The sums hold until its next
    prime season, so they are repeated for the seasons in between, of which there are
    never more than the calendar has.
    """
    prime = rows.where(F.round("peak_z", 9) >= F.lit(settings.prime_threshold))
    sums = [F.struct(F.sum(s).alias("sum"), F.count(s).alias("n")).alias(s) for s in SEASON_SCORES]
    seasons = prime.groupBy(F.col("canonical_player_id").alias("player_id"), "season").agg(F.count("*").alias("n"), *sums)

    order = Window.partitionBy("player_id").orderBy("season")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = seasons.select(
        "player_id", "season", F.lead("season").over(order).alias("next"), F.sum("n").over(so_far).alias("prime_season_count"),
        *[F.try_divide(F.sum(f"{s}.sum").over(so_far), F.sum(f"{s}.n").over(so_far)).alias(s) for s in SEASON_SCORES])
    calendar = panel.select(F.collect_set("season")).scalar()
    held = F.filter("calendar", lambda s: (s >= F.col("season")) & (F.col("next").isNull() | (s < F.col("next"))))
    standing = totals.withColumn("calendar", calendar).withColumn("season", F.explode(held)).drop("next", "calendar")
    return zscore_within(standing, "prime_season_count", ["season"], "longevity_z", bounded_groups=True)


def rank_history(rows: DataFrame, panel: DataFrame, settings: ScoringSettings = ScoringSettings(),
                 weights=DEFAULT_WEIGHTS) -> DataFrame:
    """The ranking of all careers as it stood after each season, without a cut."""
    standing = careers_by_season(rows, panel, settings).withColumn("composite", composite(weights))
    ranked = rank_within(standing.where("composite is not null"), "season", _rounded_order())
    return (ranked.join(career_names(panel), "player_id", "left")
            .select("season", "player_id", "player_name", "prime_season_count", "composite", "rank"))


def career_changes(later: DataFrame, earlier: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Careers whose rank or shown facts differ between two sets of profiles, and what became of them.

    ``regenerate`` says that a description of the career has to be written anew: it is
    new, or a fact that is shown with it reads differently.
    """
    def standing(profiles: DataFrame, side: str) -> DataFrame:
        scored = profiles.withColumn("composite", composite(weights)).select("player_id", "peak_z", "composite")
        ranks = global_rank(scored.where("composite is not null"), _rounded_order()).select("player_id", "rank")
        facts = display_profiles(profiles, weights).drop("composite_text")
        shown = F.struct(*[c for c in facts.columns if c != "player_id"])
        return (facts.join(ranks, "player_id", "left")
                .select("player_id", F.col("rank").alias(f"{side}_rank"), shown.alias(side)))

    both = standing(later, "new").join(standing(earlier, "old"), "player_id", "full")
    restated = ~F.col("new").eqNullSafe(F.col("old"))
    moved = ~F.col("new_rank").eqNullSafe(F.col("old_rank"))
    change = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "dropped").when(moved, "moved")
              .otherwise("restated"))
    return both.where(restated | moved).select(
        "player_id", F.when(F.col("new").isNull(), F.col("old.player_name")).otherwise(F.col("new.player_name"))
        .alias("player_name"), change.alias("change"), "old_rank", "new_rank",
        (F.col("new").isNotNull() & restated).alias("regenerate"))
