"""Plan shape of the main relations, and properties of the scores that must hold for any input."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from primeledger.operators import landing as L
from primeledger.operators import mixes as M
from primeledger.operators import scoring as S
from primeledger.operators import weight_cells
from primeledger.operators.stats import zscore_over, zscore_within
from primeledger.plans.pipeline import Run
from tests.support import data_dir, diff_results

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lazy_run(spark):
    return Run(spark, data_dir("sf0.001"), materialize=False)


@pytest.mark.parametrize("relation", ["panel", "enriched", "peak", "winning", "era", "crosswalk", "mart", "profiles"])
def test_no_cartesian_products_or_python_in_main_plans(lazy_run, relation):
    plan = _plan(getattr(lazy_run, relation))
    for word in FORBIDDEN:
        assert word not in plan, f"{relation}: {word}"


def test_scores_use_no_window_operators(lazy_run):
    """Statistics are aggregates joined back or scalar subqueries, never windows (no one-partition pass)."""
    for relation in ("peak", "winning", "era", "longevity", "mart"):
        plan = _plan(getattr(lazy_run, relation))
        assert not re.search(r"[+:]- Window\b", plan), relation


def test_landing_shuffles_each_log_once(lazy_run):
    for relation in ("modern_totals", "modern_standings", "old_totals", "old_standings"):
        assert len(re.findall(r"[+:]- Exchange\b", _plan(getattr(lazy_run, relation)))) == 1, relation


def test_rows_to_store_by_season_are_dealt_while_landing(spark, lazy_run):
    """No further shuffle gathers a season's lines, and they are the same lines."""
    i = lazy_run.inputs
    for land, log, shuffles in ((L.land_old_totals, i.old_stints, 1), (L.land_advanced, i.advanced_stats, 2)):
        rows = land(log, by_season=True)
        assert len(re.findall(r"[+:]- Exchange\b", _plan(rows))) == shuffles
        assert not diff_results(rows.toPandas(), land(log).toPandas())
        files = rows.select("season", F.spark_partition_id()).distinct().collect()
        assert len(files) < len({season for season, _ in files}) + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_ranking_mixes_moves_no_pair_of_mix_and_career(spark):
    """The few bars of cells go to the pairs, and ranks are numbered where the pairs were made."""
    profiles = spark.range(300).selectExpr("cast(id as string) player_id", "id / 7 peak_z", "(id * 37) % 100 / 9 winning_z",
                                           "(id * 11) % 70 / 8 era_score", "(id * 5) % 40 / 6 longevity_z")
    mixes = spark.createDataFrame([(35.0, 30.0, 20.0, 15.0, 1), (80.0, 10.0, 5.0, 40.0, 2)],
                                  "w_peak double, w_win double, w_era double, w_long double, mixes long")
    plan = _plan(M.leaderboard_by_mix(profiles, mixes, 5))
    above_join = plan[:plan.index("SortMergeJoin")]
    assert "Window" in above_join and "Exchange" not in above_join
    pairs = profiles.withColumn("cell", F.array(*[F.lit(1)] * 4))
    assert "SortMergeJoin" not in _plan(weight_cells._contenders(pairs.hint("merge"), 2, 5))


def test_leaderboard_by_mix_has_no_cross_product(spark):
    run = Run(spark, data_dir("sf0.001"))
    mixes = M.distinct_mixes(M.parsed_mixes(run.inputs.shared_mixes))
    plan = _plan(M.leaderboard_by_mix(run.profiles, mixes))
    for word in FORBIDDEN:
        assert word not in plan


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                          st.floats(min_value=-50, max_value=50, allow_nan=False, width=32)),
                min_size=1, max_size=40))
def test_zscores_have_mean_zero_and_unit_deviation(spark, rows):
    df = spark.createDataFrame([(g, float(x)) for g, x in rows], "g string, x double")
    z = zscore_within(df, "x", ["g"], "z")
    stats = z.groupBy("g").agg(F.avg("z").alias("m"), F.stddev_samp("z").alias("s"), F.count("z").alias("n"),
                               F.stddev_samp("x").alias("sx")).collect()
    for r in stats:
        if r["n"] >= 2 and r["sx"] and r["sx"] > 1e-6:
            assert r["m"] == pytest.approx(0.0, abs=1e-6)
            assert r["s"] == pytest.approx(1.0, abs=1e-6)
        if r["sx"] is None or r["sx"] == 0:
            assert r["n"] == 0
    whole = zscore_over(df, "x", "z").agg(F.count("z").alias("n")).first()
    assert whole["n"] in (0, len(rows))


def test_team_shares_sum_to_win_rate(spark):
    rng = random.Random(4)
    rows = []
    for team in ("T1", "T2", "T3"):
        for p in range(6):
            rows.append((f"{team}p{p}", f"P {team}{p}", "2001-02", team, rng.randint(1, 82), "20.0",
                         f"{rng.uniform(-1, 12):.2f}"))
    enriched = spark.createDataFrame([(p, n, s, t, g, m, w) for p, n, s, t, g, m, w in rows],
                                     "player_id string, player_name string, season string, team_id string, "
                                     "games_played int, min_per_game string, win_shares string").select(
        "player_id", "player_name", "season", "games_played", F.col("min_per_game").cast("decimal(5,1)").alias(
            "min_per_game"), F.col("win_shares").cast("decimal(6,2)").alias("win_shares"))
    panel = spark.createDataFrame([(p, s, t) for p, _, s, t, *_ in rows], "player_id string, season string, team_key string")
    standings = spark.createDataFrame([("T1", "2001-02", 0.5), ("T2", "2001-02", 0.25), ("T3", "2001-02", 0.75)],
                                      "team_key string, season string, win_pct double").select(
        "team_key", "season", F.col("win_pct").cast("decimal(5,3)").alias("win_pct"))
    shares = S.team_shares(enriched, panel, standings)
    sums = {r["team_key"]: (r["s"], float(r["w"])) for r in
            shares.groupBy("team_key").agg(F.sum("winning_impact_raw").alias("s"), F.first("win_pct").alias("w")).collect()}
    for team, (s, w) in sums.items():
        assert s == pytest.approx(w, abs=1e-9), team


def test_repartitioning_changes_nothing(spark):
    run_a = Run(spark, data_dir("sf0.001"), materialize=False)
    base = sorted(tuple(r) for r in run_a.peak.collect())
    shuffled = sorted(tuple(r) for r in S.peak_scores(run_a.enriched.repartition(7, "player_id")).collect())
    assert len(shuffled) == len(base)
    for a, b in zip(shuffled, base):
        assert a[:4] == b[:4]
        # only the summation order of the season statistics may differ
        assert (a[4] is None and b[4] is None) or a[4] == pytest.approx(b[4], rel=1e-12, abs=1e-12)


def test_panel_shuffles_only_the_columns_that_it_keeps(lazy_run):
    plan = _plan(lazy_run.panel)
    for column in ("pts_pg", "tov_pg", "points", "offensive_rebounds"):
        assert column not in plan, column


def test_scores_carry_only_their_own_metrics(lazy_run):
    assert set(lazy_run.enriched.columns) - set(lazy_run.rated.columns) == {"per", "usg_pct", "vorp"}
    assert (sorted(map(str, lazy_run.rated.collect()))
            == sorted(map(str, lazy_run.enriched.select(*lazy_run.rated.columns).collect())))
