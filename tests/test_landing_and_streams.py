"""Landing laws, stream landing against batch landing, restarts and resumable generation."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from primeledger.operators import landing as L
from primeledger.operators import text as X
from primeledger.plans import jobs
from primeledger.sources.schemas import MODERN_TOTALS
from primeledger.streaming import jobs as stream_jobs
from tests.support import data_dir, diff_results


def _fresh_output(spark):
    spark.conf.set("spark.primeledger.outputDir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def test_landing_ignores_row_order_and_repeats(spark):
    log = spark.read.schema(MODERN_TOTALS).parquet(os.path.join(data_dir("odd"), "modern_totals.parquet"))
    once = L.land_modern_totals(log).toPandas()
    twice = L.land_modern_totals(log.unionByName(log).orderBy(F.rand(3)).repartition(5)).toPandas()
    assert not diff_results(twice, once)


def test_late_rows_of_an_older_pull_never_win(spark):
    rows = [
        (1, "A", "2000-01", 10, 1, 1.0, None, None, None, None, None, None, 7, "2025-11-01 00:00:00"),
        (1, "A2", "2000-01", 10, 2, 1.0, None, None, None, None, None, None, 8, "2025-12-01 00:00:00"),
        (1, "A2b", "2000-01", 11, 2, 1.0, None, None, None, None, None, None, 8, "2025-11-15 00:00:00"),
        (1, "A3", "2000-01", 10, 3, 1.0, None, None, None, None, None, None, 6, "2025-12-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, MODERN_TOTALS.simpleString().replace("pulled_at:timestamp", "pulled_at:string"))
    df = df.withColumn("pulled_at", F.to_timestamp("pulled_at"))
    names = sorted(r["player_name"] for r in L.land_modern_totals(df).collect())
    # pull 8 holds the latest landing time (tied with pull 6, the smaller id), so both of its rows stay
    assert names == ["A2", "A2b"]


def test_stream_landing_equals_batch_and_survives_restart(spark):
    _fresh_output(spark)
    root = data_dir("odd")
    first = stream_jobs.stream_land_modern_totals(spark, root).toPandas()
    again = stream_jobs.stream_land_modern_totals(spark, root).toPandas()
    batch = L.land_modern_totals(spark.read.schema(MODERN_TOTALS).parquet(
        os.path.join(root, "modern_totals.parquet"))).toPandas()
    assert not diff_results(first, batch)
    assert not diff_results(again, batch)


def test_stream_all_logs_match_landed_tables(spark):
    _fresh_output(spark)
    root = data_dir("sf0.001")
    counts = {(r["table_name"], r["season"]): r["rows"] for r in stream_jobs.stream_land_all_logs(spark, root).collect()}
    run_tables = {"old_totals": jobs.land_old_totals, "advanced": jobs.land_advanced,
                  "modern_totals": jobs.land_modern_totals}
    for table, job in run_tables.items():
        want = {(table, r["season"]): r["n"] for r in
                job(spark, root).groupBy("season").agg(F.count(F.lit(1)).alias("n")).collect()}
        assert {k: v for k, v in counts.items() if k[0] == table} == want


def test_restore_old_era_replaces_only_old_seasons(spark):
    _fresh_output(spark)
    root = data_dir("sf0.001")
    full = jobs.land_advanced(spark, root).toPandas()
    before_modern = full[full.season >= "1996-97"]
    report = jobs.restore_old_era(spark, root, seasons=["1990-91"]).collect()
    assert {(r["table_name"], r["season"]) for r in report} == {
        ("old_totals", "1990-91"), ("old_standings", "1990-91"), ("advanced", "1990-91")}
    after = jobs.Storage(spark, root).read_landed("advanced")
    assert not diff_results(after.where("season >= '1996-97'").toPandas(), before_modern)
    assert not diff_results(after.toPandas(), full)


class Flaky:
    """Fails for chosen ids on the first run only (made-up generator for the test)."""

    def __init__(self, marker: str, fail_ids: set[str]):
        self.marker, self.fail_ids = marker, fail_ids

    def __call__(self):
        first_run = not os.path.exists(self.marker)

        def gen(prompt: str, reply_tokens: int) -> str:
            if first_run and any(f"Name: {i}\n" in prompt for i in self.fail_ids):
                raise RuntimeError("model unavailable")
            return "  A steady career.  "
        return gen


def test_failed_generation_resumes(spark):
    _fresh_output(spark)
    root = data_dir("sf0.001")
    profiles = jobs.Run(spark, root).profiles
    names = [r["player_name"] for r in profiles.where("player_name IS NOT NULL").limit(2).collect()]
    marker = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "second-run")
    factory = Flaky(marker, set(names))
    first = jobs.resume_generation(spark, root, generator_factory=factory).toPandas()
    pending_after_first = jobs.X.pending_descriptions(X.build_prompts(profiles),
                                                      jobs.open_description_store(spark, root)).count()
    assert pending_after_first >= 1
    open(marker, "w").close()
    second = jobs.resume_generation(spark, root, generator_factory=factory).toPandas()
    assert len(second) > len(first)
    left = X.pending_descriptions(X.build_prompts(profiles), jobs.open_description_store(spark, root)).count()
    assert left == 0
    third = jobs.resume_generation(spark, root, generator_factory=factory).toPandas()
    assert not diff_results(third, second)
    assert set(second.loc[second.player_id.isin(first.player_id), "text"]) <= set(first.text) | {"A steady career."}


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_stream_mix_leaderboards_equal_batch(spark, folder):
    _fresh_output(spark)
    root = data_dir(folder)
    streamed = stream_jobs.stream_mix_leaderboards(spark, root).toPandas()
    batch = jobs.leaderboard_by_mix(spark, root).toPandas()
    assert not diff_results(streamed[batch.columns.tolist()], batch)


def test_stream_mix_leaderboards_across_batches_and_restart(spark):
    import shutil

    import pandas as pd

    _fresh_output(spark)
    source = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(source):
        if name != "shared_mixes.parquet":
            shutil.copy(os.path.join(source, name), os.path.join(root, name))
    mixes = pd.read_parquet(os.path.join(source, "shared_mixes.parquet"))
    folder = os.path.join(root, "shared_mixes.parquet")
    os.makedirs(folder)
    parts = [mixes.iloc[i::3] for i in range(3)]
    for i, part in enumerate(parts[:2]):
        part.to_parquet(os.path.join(folder, f"part-{i}.parquet"), index=False)
    stream_jobs.stream_mix_leaderboards(spark, root).count()
    parts[2].to_parquet(os.path.join(folder, "part-2.parquet"), index=False)
    streamed = stream_jobs.stream_mix_leaderboards(spark, root).toPandas()
    batch = jobs.leaderboard_by_mix(spark, source).toPandas()
    assert not diff_results(streamed[batch.columns.tolist()], batch)


def test_stream_landing_with_late_rows_across_batches(spark):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    _fresh_output(spark)
    source = data_dir("odd")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = pq.read_table(os.path.join(source, "modern_totals.parquet"))
    folder = os.path.join(root, "modern_totals.parquet")
    os.makedirs(folder)
    # newest rows first, so older pulls arrive late in later batches
    ordered = log.take(pc.sort_indices(log, sort_keys=[("pulled_at", "descending")]))
    n = ordered.num_rows
    chunks = [ordered.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    for i, chunk in enumerate(chunks[:3]):
        pq.write_table(chunk, os.path.join(folder, f"part-{i}.parquet"))
    stream_jobs.stream_land_modern_totals(spark, root).count()
    pq.write_table(chunks[3], os.path.join(folder, "part-3.parquet"))
    streamed = stream_jobs.stream_land_modern_totals(spark, root).toPandas()
    batch = L.land_modern_totals(spark.read.schema(MODERN_TOTALS).parquet(
        os.path.join(source, "modern_totals.parquet"))).toPandas()
    assert not diff_results(streamed, batch)


def test_stream_descriptions_rerun_adds_nothing(spark):
    _fresh_output(spark)
    root = data_dir("sf0.001")
    first = stream_jobs.stream_description_generation(spark, root).toPandas()
    store = jobs.Storage(spark, root).path("streams", "description_store")
    written = spark.read.parquet(store).count()
    second = stream_jobs.stream_description_generation(spark, root).toPandas()
    assert spark.read.parquet(store).count() == written
    assert not diff_results(second, first)
    careers = {r["player_id"] for r in jobs.Run(spark, root).profiles.select("player_id").collect()}
    assert careers <= set(first.player_id)
    assert first.player_id.is_unique


def test_stream_descriptions_tries_failures_again(spark):
    _fresh_output(spark)
    root = data_dir("sf0.001")

    def outage():
        def gen(prompt):
            raise ConnectionError("no model")
        return gen

    careers = {r["player_id"] for r in jobs.Run(spark, root).profiles.select("player_id").collect()}
    before = stream_jobs.stream_description_generation(spark, root, outage).toPandas()
    assert not careers <= set(before.player_id)
    after = stream_jobs.stream_description_generation(spark, root).toPandas()
    assert careers <= set(after.player_id)
    assert after.player_id.is_unique


def test_restore_old_era_rerun_gives_the_same_tables(spark):
    _fresh_output(spark)
    root = data_dir("sf0.001")
    first = jobs.restore_old_era(spark, root).toPandas()
    store = jobs.Storage(spark, root)
    tables = {n: store.read_landed(n).toPandas() for n in ("old_totals", "old_standings", "advanced")}
    again = jobs.restore_old_era(spark, root).toPandas()
    assert not diff_results(again, first)
    for name, before in tables.items():
        assert not diff_results(store.read_landed(name).toPandas(), before), name
    assert set(first.season) == {s for s in tables["old_totals"].season}


def test_primary_team_ties_and_rollup(spark):
    from primeledger.sources.schemas import OLD_STINTS

    # made-up stints: a tie on games, a stint with unknown games, and a one-stint season
    rows = [
        ("s1", "Al", "1990-91", "ZEBRAS", 30, 600, 100, 10, 20, 5, 1, 1, 2, 1, "2025-11-01 00:00:00"),
        ("s1", "Al", "1990-91", "ANTS", 30, 500, 90, 5, None, 4, 1, 0, None, 1, "2025-11-01 00:00:01"),
        ("s1", "Al", "1990-91", "BEES", None, None, 10, 1, 1, 1, 0, 0, 0, 1, "2025-11-01 00:00:02"),
        ("s2", "Bo", "1990-91", "ANTS", 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, "2025-11-01 00:00:03"),
    ]
    df = spark.createDataFrame(rows, OLD_STINTS.simpleString().replace("pulled_at:timestamp", "pulled_at:string"))
    df = df.withColumn("pulled_at", F.to_timestamp("pulled_at"))
    teams = {r["slug"]: (r["stints"], r["team"], r["team_games"], r["tied"]) for r in L.primary_teams(df).collect()}
    assert teams == {"s1": (3, "ANTS", 30, True)}
    totals = {r["slug"]: r for r in L.land_old_totals(df).collect()}
    al, bo = totals["s1"], totals["s2"]
    assert (al["team"], al["games_played"]) == ("ANTS", 60)
    assert al["min_per_game"] == pytest.approx(1100 / 60)
    assert al["reb_per_game"] == pytest.approx((10 + 20 + 1 + 1) / 60)
    assert al["tov_per_game"] == pytest.approx((2 + 0) / 60)
    assert bo["games_played"] == 0 and bo["pts_per_game"] is None
