"""A hand-checked panel: season scores, careers and the default leaderboard.

The twelve player-seasons below are made up for the test; the expected values
were worked out by hand from the scoring rules (sample deviations, the
500-minute exposure bound, the one-deviation prime threshold).
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from primeledger.operators import careers as C
from primeledger.operators import ranking as T
from primeledger.operators import scoring as S

# player_id, name, season, team, games, min/game, ws_per_48, win_shares, bpm, ts_pct
PANEL = [
    ("a01", "Ana Kovač", "1995-96", "X", 80, "30.0", "0.250", "12.00", "8.00", "0.600"),
    ("b01", "Bo Lee", "1995-96", "X", 70, "20.0", "0.100", "4.00", "0.00", "0.520"),
    ("c01", "Cy Dunn", "1995-96", "Y", 50, "10.0", "0.100", "3.00", "-1.00", "0.500"),
    ("d01", "Di Fox", "1995-96", "Y", 60, "25.0", "0.050", "1.00", "-3.00", "0.480"),
    ("e01", "Ed Gray", "1995-96", "Y", 10, "5.0", "0.400", "1.00", "15.00", "0.900"),
    ("101", "Ana Kovac", "1996-97", "1", 78, "32.0", "0.200", "9.00", "6.00", "0.580"),
    ("102", "Flo Hart", "1996-97", "1", 75, "28.0", "0.150", "6.00", "2.00", "0.550"),
    ("103", "Gil Ito", "1996-97", "2", 66, "22.0", "0.100", "3.00", "-2.00", "0.510"),
    ("104", "Hal Jin", "1996-97", "2", 40, "15.0", None, None, None, None),
    ("102", "Flo Hart", "1997-98", "1", 81, "35.0", "0.240", "14.00", "7.00", "0.610"),
    ("101", "Ana Kovac", "1997-98", "1", 60, "24.0", "0.120", "4.00", "1.00", "0.530"),
    ("103", "Gil Ito", "1997-98", "3", 70, "21.0", "0.090", "2.00", "-1.50", "0.505"),
]

# (peak_z, winning_z, era_score) per (player_id, season)
EXPECTED = {
    ("a01", "1995-96"): (1.443376, 1.713309, 1.483994),
    ("b01", "1995-96"): (-0.288675, -0.059080, -0.413774),
    ("c01", "1995-96"): (-0.288675, -0.236318, -0.762790),
    ("d01", "1995-96"): (-0.866025, -0.708955, -1.237232),
    ("e01", "1995-96"): (None, -0.708955, None),
    ("101", "1996-97"): (1.000000, 0.320256, 1.009552),
    ("102", "1996-97"): (0.000000, -1.120897, 0.172464),
    ("103", "1996-97"): (-1.000000, 0.800641, -0.776420),
    ("104", "1996-97"): (None, None, None),
    ("102", "1997-98"): (1.133893, 0.707107, 1.470364),
    ("101", "1997-98"): (-0.377964, -0.707107, -0.176553),
    ("103", "1997-98"): (-0.755929, None, -0.769605),
}


def _dec(v):
    return None if v is None else D(v)


@pytest.fixture(scope="module")
def frames(spark):
    enriched = spark.createDataFrame(
        [(p, n, s, t if s >= "1996-97" else None, g, _dec(m), None, _dec(ts), None, _dec(ws), _dec(w48), _dec(b), None)
         for p, n, s, t, g, m, w48, ws, b, ts in PANEL],
        "player_id string, player_name string, season string, team_id string, games_played int, "
        "min_per_game decimal(5,1), per decimal(6,2), ts_pct decimal(5,3), usg_pct decimal(5,3), "
        "win_shares decimal(6,2), ws_per_48 decimal(6,3), bpm decimal(6,2), vorp decimal(6,2)")
    panel = spark.createDataFrame([(p, n, s, t, g, _dec(m)) for p, n, s, t, g, m, *_ in PANEL],
                                  "player_id string, player_name string, season string, team_key string, "
                                  "games_played int, min_per_game decimal(5,1)")
    standings = spark.createDataFrame(
        [("X", "1995-96", D("0.750")), ("Y", "1995-96", D("0.250")), ("1", "1996-97", D("0.600")),
         ("2", "1996-97", D("0.400")), ("1", "1997-98", D("0.700"))],
        "team_key string, season string, win_pct decimal(5,3)")
    crosswalk = spark.createDataFrame([("a01", 101, 0.99)], "old_player_id string, modern_player_id long, "
                                                            "match_probability double")
    peak = S.peak_scores(enriched)
    winning = S.winning_scores(S.team_shares(enriched, panel, standings))
    era = S.era_scores(enriched)
    ids = C.identity_map(panel, crosswalk)
    rows = C.season_rows(panel, peak, winning, era, ids)
    careers = C.prime_careers(rows, panel)
    longevity = C.longevity_scores(careers)
    return {"rows": rows, "profiles": C.career_profiles(careers, longevity),
            "mart": C.season_scores_mart(rows, longevity)}


def test_season_scores(frames):
    got = {(r["player_id"], r["season"]): (r["peak_z"], r["winning_z"], r["era_score"])
           for r in frames["rows"].collect()}
    assert len(frames["rows"].collect()) == 12
    for key, want in EXPECTED.items():
        for g, w in zip(got[key], want):
            assert (g is None) == (w is None), key
            if w is not None:
                assert g == pytest.approx(w, abs=1e-6), key


def test_careers_and_leaderboard(frames):
    board = T.leaderboard(frames["profiles"]).collect()
    assert [(r["rank"], r["player_id"], r["player_name"]) for r in board] == [
        (1, "101", "Ana Kovac"), (2, "102", "Flo Hart")]
    ana, flo = board
    assert (ana["peak_z"], ana["winning_z"], ana["era_score"], ana["longevity_z"], ana["composite"]) == pytest.approx(
        (1.221688, 1.016783, 1.246773, 0.707107, 1.088046), abs=1e-6)
    assert (flo["peak_z"], flo["winning_z"], flo["era_score"], flo["longevity_z"], flo["composite"]) == pytest.approx(
        (1.133893, 0.707107, 1.470364, -0.707107, 0.797002), abs=1e-6)
    spans = {r["player_id"]: (r["prime_span_start"], r["prime_span_end"], r["prime_season_count"])
             for r in frames["profiles"].collect()}
    assert spans == {"101": ("1995-96", "1996-97", 2), "102": ("1997-98", "1997-98", 1)}


def test_mart_repeats_longevity_on_every_season(frames):
    mart = {(r["player_id"], r["season"]): r["longevity_z"] for r in frames["mart"].collect()}
    assert mart[("a01", "1995-96")] == pytest.approx(0.707107, abs=1e-6)
    assert mart[("101", "1997-98")] == pytest.approx(0.707107, abs=1e-6)
    assert mart[("104", "1996-97")] is None


def test_scaling_weights_changes_nothing(frames):
    a = [r["player_id"] for r in T.leaderboard(frames["profiles"], (35, 30, 20, 15)).collect()]
    b = [r["player_id"] for r in T.leaderboard(frames["profiles"], (70, 60, 40, 30)).collect()]
    assert a == b
    assert T.leaderboard(frames["profiles"], (0, 0, 0, 0)).count() == 0


def test_mart_from_ids_equals_mart_from_season_rows(spark):
    """An old id with two links keeps a row for each, with that career's longevity score."""
    ids = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "b")], "player_id string, canonical_player_id string")
    scores = spark.createDataFrame([("a", "A", "1995-96", 1.5, 0.5, 0.1), ("b", "B", "1995-96", None, None, None)],
                                   "player_id string, player_name string, season string, peak_z double, "
                                   "winning_z double, era_score double")
    longevity = spark.createDataFrame([("1", 3, 1.0), ("2", 1, -1.0)],
                                      "player_id string, prime_season_count long, longevity_z double")
    got = C.season_scores_mart(scores, longevity, ids).collect()
    assert sorted(map(str, got)) == sorted(map(str, C.season_scores_mart(scores.join(ids, "player_id"), longevity).collect()))
    assert {(r["player_id"], r["longevity_z"]) for r in got} == {("a", 1.0), ("a", -1.0), ("b", None)}
