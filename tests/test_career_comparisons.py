"""Nearest careers, the crowd's ranking, history, changes and description audits on made-up careers."""

from __future__ import annotations

import math
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from primeledger.operators import audit, history, neighbours
from primeledger.operators import mixes as M
from primeledger.operators import ranking as T
from primeledger.operators import weight_cells
from primeledger.plans import jobs
from primeledger.plans.pipeline import Run
from tests.support import data_dir

PROFILE = ("player_id string, player_name string, prime_span_start string, prime_span_end string, "
           "prime_season_count long, peak_z double, winning_z double, era_score double, longevity_z double")
MIX = "mix_id string, w_peak double, w_win double, w_era double, w_long double"


def careers(spark, n, seed, places=6):
    rng = random.Random(seed)

    def score():
        return None if rng.random() < 0.15 else round(rng.gauss(1.0, 1.2), places)

    return spark.createDataFrame(
        [(f"c{i:04d}", f"Name {i}", "1999-00", "2003-04", 3, *[score() for _ in range(4)]) for i in range(n)], PROFILE)


def composite(scores, weights):
    used = [(s, w) for s, w in zip(scores, weights) if s is not None and w > 0]
    return sum(s * w for s, w in used) / sum(w for _, w in used) if used else None


def nearest(rows, k):
    out = []
    for a, *own in rows:
        axes = [i for i in range(4) if own[i] is not None]
        others = [(round(math.dist([own[i] for i in axes], [s[i] for i in axes]), 9), b) for b, *s in rows
                  if b != a and all(s[i] is not None for i in axes)]
        out += [(a, r, b, d) for r, (d, b) in enumerate(sorted(others)[:k], 1)] if axes else []
    return sorted(out)


@pytest.mark.parametrize("leaf,places", [(1000, 6), (20, 6), (20, 0)])
def test_similar_careers_equal_comparing_every_pair(spark, monkeypatch, leaf, places):
    monkeypatch.setattr(neighbours, "LEAF", leaf)
    profiles = careers(spark, 500, seed=leaf, places=places)  # without decimals many careers are equal
    rows = [tuple(r) for r in profiles.select("player_id", *T.SCORES).collect()]
    got = sorted((r["player_id"], r["rank"], r["similar_id"], round(r["distance"], 9))
                 for r in neighbours.similar_careers(profiles, 8).collect())
    assert got == nearest(rows, 8)


def test_crowd_ranking_equals_averaging_every_mix(spark):
    profiles = careers(spark, 120, seed=4)
    rng = random.Random(6)
    weights = [(35.0, 30.0, 20.0, 15.0)] * 3 + [(0.0,) * 4, (0.0, 0.0, 0.0, 7.0)]
    weights += [tuple(float(rng.choice([0, 5, 30, 100])) for _ in range(4)) for _ in range(20)]
    mixes = spark.createDataFrame([(f"m{i}", *w) for i, w in enumerate(weights)], MIX)
    rows = {r[0]: r[1:] for r in profiles.select("player_id", *T.SCORES).collect()}
    means, firsts = {}, dict.fromkeys(rows, 0)
    for i, s in rows.items():
        known = [c for c in (composite(s, w) for w in weights) if c is not None]
        if known:
            means[i] = sum(known) / len(known)
    for w in weights:
        placed = [(-composite(s, w), -(s[0] if s[0] is not None else -math.inf), i) for i, s in rows.items()
                  if composite(s, w) is not None]
        if placed:
            firsts[min(placed)[2]] += 1
    got = {r["player_id"]: r for r in M.crowd_ranking(profiles, mixes).collect()}
    assert got.keys() == means.keys()
    assert all(math.isclose(got[i]["crowd_score"], means[i], abs_tol=1e-9) and got[i]["firsts"] == firsts[i] for i in got)
    assert sorted(r["rank"] for r in got.values()) == list(range(1, len(got) + 1))


def test_contenders_do_not_grow_with_the_number_of_careers(spark):
    mixes = spark.createDataFrame([("a", 35.0, 30.0, 20.0, 15.0), ("b", 80.0, 10.0, 5.0, 40.0)], MIX)
    counts = [weight_cells.contenders(careers(spark, n, seed=n).dropna(), M.distinct_mixes(mixes), list(M.WEIGHT_COLS), 20)
              .count() for n in (1000, 8000)]
    assert counts[1] < 2 * counts[0] and min(counts) >= 40


def test_history_repeats_a_career_until_its_next_prime_season(spark):
    rows = spark.createDataFrame(
        [("a", "1990-91", 2.0, 1.0, None), ("a", "1992-93", 4.0, None, None), ("b", "1991-92", 1.5, 0.0, 1.0),
         ("b", "1992-93", 0.5, 9.0, 9.0)],
        "canonical_player_id string, season string, peak_z double, winning_z double, era_score double")
    panel = spark.createDataFrame([("a", "Ann", s) for s in ("1990-91", "1991-92", "1992-93", "1993-94")] +
                                  [("b", "Bo", "1991-92")], "player_id string, player_name string, season string")
    got = {(r["season"], r["player_id"]): r for r in history.rank_history(rows, panel).collect()}
    assert {k: r["prime_season_count"] for k, r in got.items()} == {
        ("1990-91", "a"): 1, ("1991-92", "a"): 1, ("1992-93", "a"): 2, ("1993-94", "a"): 2,
        ("1991-92", "b"): 1, ("1992-93", "b"): 1, ("1993-94", "b"): 1}
    assert [got[s, "a"]["rank"] for s in ("1990-91", "1991-92", "1992-93", "1993-94")] == [1, 1, 1, 1]
    assert math.isclose(got["1991-92", "a"]["composite"], (2.0 * 35 + 1.0 * 30) / 65)


def test_changes_between_two_rebuilds(spark):
    old = [("a", "Ann", "1990-91", "1991-92", 2, 3.0, 1.0, 1.0, 1.0), ("b", "Bo", "1990-91", "1991-92", 2, 2.0, 1.0, 1.0, 1.0),
           ("c", "Cy", "1990-91", "1991-92", 2, 1.0, 1.0, 1.0, 1.0), ("d", "Di", "1990-91", "1991-92", 2, 0.5, 1.0, 1.0, 1.0)]
    new = [old[0], ("b", "Bo", "1990-91", "1991-92", 2, 2.1, 1.0, 1.0, 1.0), old[3],
           ("e", "Eve", "1990-91", "1991-92", 2, 0.1, None, 1.0, 1.0)]
    later, earlier = spark.createDataFrame(new, PROFILE), spark.createDataFrame(old, PROFILE)
    got = {tuple(r) for r in history.career_changes(later, earlier).collect()}
    assert got == {("b", "Bo", "restated", 2, 2, True), ("c", "Cy", "dropped", 3, None, False),
                   ("d", "Di", "moved", 4, 3, False), ("e", "Eve", "new", None, 4, True)}
    assert history.career_changes(later, later).count() == 0


def test_a_run_until_a_time_sees_only_what_had_landed(spark):
    root = data_dir("sf0.001")
    cutoff = datetime(2026, 3, 1, tzinfo=timezone.utc)
    run = Run(spark, root, until=cutoff)
    assert run.inputs.modern_totals.agg(F.max("pulled_at") < F.lit(cutoff)).first()[0]
    assert run.inputs.link_reviews.where(F.col("reviewed_at") >= F.lit(cutoff)).isEmpty()
    assert jobs.career_changes(spark, root, datetime(2030, 1, 1, tzinfo=timezone.utc)).isEmpty()


def test_descriptions_are_checked_against_the_career(spark):
    profiles = spark.createDataFrame(
        [(i, "Ann O'Hara Jr.", "1999-00", "2003-04", 3, 2.345, None, -1.5, 0.25) for i in "abcdef"] +
        [("n", None, "1999-00", "2003-04", 3, 2.345, None, -1.5, 0.25)], PROFILE)
    texts = spark.createDataFrame([  # made up for the test
        ("a", "Ann OHara had 3 seasons from 1999-00 to 2003-04, at 2.35, 1.5 and 0.3."),
        ("b", "She had 5 good seasons and 2.34 points."),
        ("c", "Ann O'Hara " + "word " * 249), ("d", "ann ohara of the RIVER cats."), ("e", "Ann O'Hara " + "word " * 248),
        ("n", "Nobody is named."), ("x", "No such career, 99.")], "player_id string, text string")
    teams = spark.createDataFrame([("River Cats",), ("River",), (" ",), (None,)], "team string")
    got = {(r["player_id"], r["finding"]): r["detail"] for r in audit.audit_descriptions(texts, profiles, teams).collect()}
    assert got == {("b", "unnamed"): "Ann O'Hara Jr.", ("b", "unknown_number"): "5, 2.34", ("c", "too_long"): "251",
                   ("d", "names_team"): "river cats"}


def test_stored_careers_are_ranked_without_the_logs(spark, monkeypatch):
    root = data_dir("sf0.001")
    exported = jobs.export_careers_json(spark, root).collect()
    monkeypatch.setattr(jobs, "Run", None)  # no score can be computed from here on
    weights = (10.0, 0.0, 50.0, 0.0)
    wanted = sorted(((-composite([r[s] for s in T.SCORES], weights), -r["peak_z"], r["player_id"]) for r in exported
                     if composite([r[s] for s in T.SCORES], weights) is not None))
    got = jobs.rerank_stored_careers(spark, root, weights).orderBy("rank").collect()
    assert [r["player_id"] for r in got] == [w[2] for w in wanted]
    assert got[0].asDict().keys() - {"rank", "composite"} == exported[0].asDict().keys()
    assert [r["player_id"] for r in jobs.rerank_stored_careers(spark, root, weights, k=3).orderBy("rank").collect()] == [
        w[2] for w in wanted[:3]]
    assert jobs.rerank_stored_careers(spark, root, (0.0,) * 4).isEmpty()
    assert jobs.rerank_stored_careers(spark, root + "-never-exported").isEmpty()
