"""Linkage probabilities, clusters, frequent keys, mix parsing and per-mix ranking against brute force."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from primeledger.operators import frequencies as Q
from primeledger.operators import graph as G
from primeledger.operators import linkage as K
from primeledger.operators import mixes as M
from primeledger.operators import ranking as T
from primeledger.settings import LinkageSettings


def _records(spark, per_key_counts, total=1378):
    """Made-up boundary records: keys with the given multiplicities, padded with unique keys to ``total``."""
    rows = []
    for i, (n_modern, n_old, gap) in enumerate(per_key_counts):
        for j in range(n_modern):
            rows.append(("modern", str(1000 + 10 * i + j), f"Name {i}", 1997 + gap, f"key{i}"))
        for j in range(n_old):
            rows.append(("old", f"old{i}x{j}", f"Name {i}", 1997, f"key{i}"))
    while len(rows) < total:
        rows.append(("old", f"pad{len(rows)}", f"Pad {len(rows)}", 1990, f"pad{len(rows)}"))
    return spark.createDataFrame(rows, "side string, player_id string, player_name string, year int, name_key string")


def test_link_probability_check_values(spark):
    records = _records(spark, [(1, 1, 1), (2, 1, 1), (1, 1, 5), (1, 2, 3)])
    freq = K.name_frequencies(records)
    links = K.link_probabilities(K.candidate_pairs(K.with_frequencies(records, freq))).collect()
    by = {(r["old_player_id"], r["modern_player_id"]): r for r in links}
    assert by[("old0x0", 1000)]["match_probability"] == pytest.approx(0.9996406545477413, rel=1e-12)
    assert by[("old1x0", 1010)]["match_probability"] == pytest.approx(0.9994610786510799, rel=1e-12)
    assert by[("old2x0", 1020)]["match_probability"] == pytest.approx(0.42408546571688754, rel=1e-12)
    assert by[("old2x0", 1020)]["year_level"] == "far"
    assert by[("old3x0", 1030)]["match_probability"] == pytest.approx(0.8135603753651109, rel=1e-12)
    assert len(links) == 1 + 2 + 1 + 2


def test_review_removes_excluded_pairs_once_and_flags_confirmed_names(spark):
    links = spark.createDataFrame(
        [("s1", 1, "Al Po", "Al Po", 1997, 1997, 0.9), ("s2", 2, "Bo Qi", "Bo Qi", 1997, 1997, 0.5),
         ("s3", 3, "al po", "al po", 1997, 1997, 0.7)],
        "old_player_id string, modern_player_id long, name_old string, name_modern string, year_old int, "
        "year_modern int, match_probability double")
    reviews = spark.createDataFrame(
        [(1, "excluded", None, "s2", 2), (2, "excluded", None, "s2", 2), (3, "confirmed", "Al Po", None, None)],
        "review_id long, decision string, name_old string, old_player_id string, modern_player_id long")
    out = {r["old_player_id"]: r["manually_reviewed"] for r in K.career_crosswalk(links, reviews).collect()}
    assert out == {"s1": True, "s3": False}


def _components_brute(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_link_clusters_match_union_find(spark):
    rng = random.Random(3)
    ids = [f"p{i:03d}" for i in range(60)]
    edges = [(rng.choice(ids[:30]), rng.choice(ids[30:])) for _ in range(25)]
    edges += [("p001", "p031"), ("p031", "p002"), ("p002", "p045")]
    panel = spark.createDataFrame([(i,) for i in ids], "player_id string")
    crosswalk = spark.createDataFrame([(a, int(b[1:])) for a, b in edges],
                                      "old_player_id string, modern_player_id long")
    got = {r["player_id"]: (r["cluster_id"], r["cluster_size"]) for r in G.link_clusters(panel, crosswalk).collect()}
    nodes = set(ids) | {a for a, _ in edges} | {str(int(b[1:])) for _, b in edges}
    want = _components_brute(nodes, [(a, str(int(b[1:]))) for a, b in edges])
    assert got == want


def test_frequent_keys_are_exact_and_complete(spark):
    rng = random.Random(5)
    keys = ["hot"] * 400 + ["warm"] * 40 + [f"k{rng.randint(0, 5000)}" for _ in range(3000)]
    rng.shuffle(keys)
    records = spark.createDataFrame([(k,) for k in keys], "name_key string").repartition(7)
    got = {r["name_key"]: r["records_est"] for r in Q.frequent_name_keys(records, min_share=0.01).collect()}
    counts = pd.Series(keys).value_counts()
    want = {k: int(v) for k, v in counts.items() if v >= 0.01 * len(keys)}
    assert got == want


MIX_CASES = [
    ("a", "peak=35&win=30&era=20&long=15", (35, 30, 20, 15)),
    ("b", None, (35, 30, 20, 15)),
    ("c", "", (35, 30, 20, 15)),
    ("d", "?peak=50&win=0&era=25&long=25", (50, 0, 25, 25)),
    ("e", "peak=%35&win=3%30&era=20&long=15", (5, 30, 20, 15)),
    ("f", "peak=&win=abc&era=-5&long=250", (0, 30, 0, 100)),
    ("g", "PEAK=10&peak=40&peak=90&win=1e1&era=0x14&long=+5", (40, 10, 20, 5)),
    ("h", "peak= 12 &win=NaN&era=Infinity&long=2.5", (12, 30, 100, 2.5)),
    ("i", "long=95&era=30&win=5&peak=20&ref=share", (20, 5, 30, 95)),
    ("j", "peak=4%30&win", (40, 0, 20, 15)),
]


def test_parsed_mixes(spark):
    mixes = spark.createDataFrame([(m, q) for m, q, _ in MIX_CASES], "mix_id string, query string")
    got = {r["mix_id"]: (r["w_peak"], r["w_win"], r["w_era"], r["w_long"]) for r in M.parsed_mixes(mixes).collect()}
    for m, _, want in MIX_CASES:
        assert got[m] == tuple(float(w) for w in want), m


def test_mix_anomalies(spark):
    mixes = spark.createDataFrame([(m, q) for m, q, _ in MIX_CASES], "mix_id string, query string")
    got = {(r["mix_id"], r["weight_name"]): (r["issue"], r["raw_value"])
           for r in M.mix_weight_anomalies(mixes).collect()}
    assert got[("b", "peak")] == ("missing", None)
    assert got[("f", "win")] == ("not_a_number", "abc")
    assert got[("f", "era")] == ("clamped", "-5")
    assert got[("f", "long")] == ("clamped", "250")
    assert ("f", "peak") not in got
    assert got[("h", "era")] == ("clamped", "Infinity")
    assert ("a", "peak") not in got


def _profiles(spark, n=400, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        def score():
            return None if rng.random() < 0.12 else round(rng.gauss(1.0, 1.2), rng.choice([1, 6]))
        rows.append((f"c{i:04d}", f"Name {i}", score(), score(), score(), score()))
    rows.append(("tie1", "Tie", 2.0, 2.0, 2.0, 2.0))
    rows.append(("tie0", "Tie", 2.0, 2.0, 2.0, 2.0))
    return spark.createDataFrame(rows, "player_id string, player_name string, peak_z double, winning_z double, "
                                       "era_score double, longevity_z double")


def _brute_force(profiles: pd.DataFrame, mixes: pd.DataFrame, k: int) -> list[tuple]:
    out = []
    for m in mixes.itertuples(index=False):
        ws = (m.w_peak, m.w_win, m.w_era, m.w_long)
        scored = []
        for r in profiles.itertuples(index=False):
            vals = (r.peak_z, r.winning_z, r.era_score, r.longevity_z)
            num = sum(v * w for v, w in zip(vals, ws) if v is not None and not math.isnan(v) and w > 0)
            den = sum(w for v, w in zip(vals, ws) if v is not None and not math.isnan(v) and w > 0)
            if den > 0:
                peak = r.peak_z if r.peak_z is not None and not math.isnan(r.peak_z) else -math.inf
                scored.append((-(num / den), -peak, r.player_id))
        scored.sort()
        for rank, (c, _, pid) in enumerate(scored[:k], start=1):
            out.append((ws, m.mixes, rank, pid))
    return out


def test_leaderboard_by_mix_equals_brute_force(spark):
    profiles = _profiles(spark)
    rng = random.Random(13)
    weights = [(35.0, 30.0, 20.0, 15.0), (0.0, 0.0, 0.0, 0.0), (100.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 5.0)]
    weights += [tuple(float(rng.choice([0, 5, 10, 35, 60, 100])) for _ in range(4)) for _ in range(25)]
    mixes = spark.createDataFrame([(f"m{i}", *w) for i, w in enumerate(weights)] + [("dup", 35.0, 30.0, 20.0, 15.0)],
                                  "mix_id string, w_peak double, w_win double, w_era double, w_long double")
    distinct = M.distinct_mixes(mixes)
    k = 25
    got = sorted(((r["w_peak"], r["w_win"], r["w_era"], r["w_long"]), r["mixes"], r["rank"], r["player_id"])
                 for r in M.leaderboard_by_mix(profiles, distinct, k).collect())
    want = sorted(_brute_force(profiles.toPandas(), distinct.toPandas(), k))
    assert got == want


def test_global_rank_matches_sorting(spark):
    profiles = _profiles(spark, n=300, seed=2).repartition(5)
    ranks = {r["player_id"]: r["rank"] for r in T.default_ranks(profiles).collect()}
    scored = profiles.withColumn("composite", T.composite()).where(F.col("composite").isNotNull())
    ordered = [r["player_id"] for r in scored.orderBy(*T.rank_order()).collect()]
    assert ranks == {pid: i for i, pid in enumerate(ordered, start=1)}


def test_suggestions_and_samples(spark):
    profiles = _profiles(spark, n=50)
    assert T.suggest_opponents(profiles, "c0001", "  ").count() == 0
    got = T.suggest_opponents(profiles, "c0001", "NAME 1").collect()
    assert len(got) == 8 and all("c0001" != r["player_id"] for r in got)
    a = [r["player_id"] for r in T.sample_careers(profiles, 5, seed=9).collect()]
    b = [r["player_id"] for r in T.sample_careers(profiles.repartition(3), 5, seed=9).collect()]
    assert a == b and len(set(a)) == 5
    assert T.sample_careers(profiles, 500, seed=1).count() == profiles.count()


def test_identity_map_counts_a_pair_linked_twice_once(spark):
    from primeledger.operators import careers as C

    panel = spark.createDataFrame([("s1",), ("s2",), ("7",)], "player_id string")
    # made-up crosswalk: s1 linked to 7 under two spellings, s2 linked to two modern ids
    crosswalk = spark.createDataFrame([("s1", 7, "Al Po"), ("s1", 7, "Al  Po"), ("s2", 7, "Bo"), ("s2", 8, "Bo")],
                                      "old_player_id string, modern_player_id long, name_old string")
    got = sorted(tuple(r) for r in C.identity_map(panel, crosswalk).collect())
    assert got == [("7", "7"), ("s1", "7"), ("s2", "7"), ("s2", "8")]


def test_mix_popularity_matches_pandas(spark):
    from primeledger.plans import jobs
    from tests.support import data_dir, diff_results

    root = data_dir("odd")
    got = jobs.mix_popularity(spark, root).toPandas()
    parsed = jobs.parsed_mixes(spark, root).toPandas()
    shared = spark.read.parquet(f"{root}/shared_mixes.parquet").select("mix_id", "shared_at").toPandas()
    merged = parsed.merge(shared, on="mix_id")
    want = (merged.groupby(["w_peak", "w_win", "w_era", "w_long"], as_index=False)
            .agg(mixes=("mix_id", "size"), first_shared_at=("shared_at", "min"), last_shared_at=("shared_at", "max")))
    assert not diff_results(got, want[got.columns.tolist()])
    assert got.mixes.sum() == len(shared)


def test_compare_careers_skips_equal_and_unknown_ids_and_keeps_repeats(spark):
    profiles = _profiles(spark, n=20).withColumn("prime_span_start", F.lit("1990-91")).withColumn(
        "prime_span_end", F.lit("1994-95"))
    pairs = spark.createDataFrame([("c0001", "c0002"), ("c0001", "c0001"), ("c0003", "nobody"), ("c0001", "c0002")],
                                  "id_a string, id_b string")
    rows = T.compare_careers(profiles, pairs).collect()
    assert [(r["id_a"], r["id_b"]) for r in rows] == [("c0001", "c0002"), ("c0001", "c0002")]
    r = rows[0]
    assert r["span_a"] == "1990-91 – 1994-95" and r["name_a"] == "Name 1" and r["name_b"] == "Name 2"
    want = profiles.where("player_id = 'c0001'").select(T.composite().alias("c")).first()["c"]
    assert (r["composite_a"] is None and want is None) or r["composite_a"] == pytest.approx(want)


def test_coverage_total_with_and_without_a_cutoff(spark):
    from primeledger.plans import jobs
    from tests.support import data_dir

    root = data_dir("odd")
    enriched = jobs.Run(spark, root).enriched
    everything = jobs.coverage_total(spark, root, before=None).first()
    old = jobs.coverage_total(spark, root, before="1996-97").first()
    assert everything["total"] == enriched.count()
    assert old["total"] == enriched.where("season < '1996-97'").count()
    assert old["matched"] == enriched.where("season < '1996-97' AND bpm IS NOT NULL").count()
    assert everything["match_rate"] == pytest.approx(everything["matched"] / everything["total"])


def test_sampling_is_roughly_uniform_across_seeds(spark):
    from collections import Counter

    profiles = _profiles(spark, n=10).cache()
    picks = Counter(T.sample_careers(profiles, 1, seed=s).first()["player_id"] for s in range(120))
    assert set(picks) <= {r["player_id"] for r in profiles.collect()}
    # 12 careers (10 drawn plus two ties) at 120 draws: expect about 10 each
    assert len(picks) >= 10 and max(picks.values()) <= 30


def test_estimated_link_parameters_are_distributions(spark):
    records = _records(spark, [(1, 1, 1), (2, 1, 1), (1, 1, 5), (1, 2, 3), (3, 2, 0), (1, 1, 2)], total=400)
    out = K.estimate_link_parameters(K.candidate_pairs(records), K.name_frequencies(records)).collect()
    assert [r["level"] for r in out] == ["close", "near", "far"]
    assert sum(r["m_probability"] for r in out) == pytest.approx(1.0)
    assert sum(r["u_probability"] for r in out) == pytest.approx(1.0)
    assert 0.0 < out[0]["prior"] < 1.0
    assert sum(r["pairs"] for r in out) == K.candidate_pairs(records).count()


def test_link_parameters_are_fitted_to_the_end(spark):
    def fit(counts, **options):
        """Of pairs by (year gap, share of records with the name)."""
        rows = [(2000 + gap, 2000, str(tf)) for (gap, tf), n in counts.items() for _ in range(n)]
        pairs = spark.createDataFrame(rows, "year_modern int, year_old int, name_key string")
        names = spark.createDataFrame([(str(tf), tf) for tf in {tf for _, tf in counts}], "name_key string, tf double")
        return K.estimate_link_parameters(pairs, names, LinkageSettings(name_m=0.095), **options).first()

    slow = {(1, 0.05): 35, (3, 0.05): 44, (30, 0.05): 31, (1, 0.2): 31, (3, 0.2): 21, (30, 0.2): 36}
    whole, stopped = fit(slow), fit(slow, max_iterations=200)
    assert whole["converged"] and whole["iterations"] > 200
    assert not stopped["converged"] and stopped["iterations"] == 200
    assert not fit({(1, 1e-9): 30, (3, 1e-9): 10, (30, 1e-9): 10})["converged"]  # every pair matches


def test_confidence_band_bounds_and_review_order(spark):
    crosswalk = spark.createDataFrame([("a", 1, 0.95), ("b", 2, 0.9499), ("c", 3, 0.80), ("d", 4, 0.7999),
                                       ("e", 5, 0.42), ("f", 6, 0.42)],
                                      "old_player_id string, modern_player_id long, match_probability double")
    bands = K.confidence_bands(crosswalk).first()
    assert (bands["total"], bands["high"], bands["medium"], bands["low"]) == (6, 1, 2, 3)
    queue = [r["old_player_id"] for r in K.review_queue(crosswalk).collect()]
    assert queue == ["e", "f", "d"]


def test_a_long_chain_is_one_component(spark):
    order = list(range(400))
    random.Random(1).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (None, 3)], "src long, dst long")
    stars = {r["node"]: r["component"] for r in G.component_stars(chain).collect()}
    assert stars == {i: 0 for i in range(1, 400)} | {1001: 1000}
