"""Stops in the middle of a write, and what a later run finds."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from primeledger.plans import jobs
from primeledger.plans.storage import LANDED_SCHEMAS, Storage
from primeledger.sources import writers
from primeledger.sources.schemas import SCHEMAS
from primeledger.streaming.jobs import merge_into_state
from primeledger.streaming.state import SeasonTable
from tests.support import scratch_dir

STANDINGS = "team_id long, season string, wins int, losses int, win_pct double, pull_id long, pulled_at string"


def standings(spark, rows):
    made = spark.createDataFrame([(t, s, w, 1, 0.5, p, f"2026-01-0{p} 00:00:00") for t, s, w, p in rows], STANDINGS)
    return made.withColumn("pulled_at", made.pulled_at.cast("timestamp"))


def test_a_stop_during_the_state_write_loses_nothing(spark, monkeypatch):
    state = SeasonTable(spark, scratch_dir() + "/state", SCHEMAS["modern_standings"])

    def held():
        return sorted((r["team_id"], r["season"], r["wins"]) for r in state.read().collect())

    merge_into_state(state, standings(spark, [(1, "2000-01", 10, 1), (1, "2001-02", 20, 1)]), 0, "modern_standings")
    late = standings(spark, [(1, "2000-01", 11, 2), (2, "2000-01", 5, 2)])
    with monkeypatch.context() as stopped:  # the rows are written, the list of where they are is not
        def stop(*_, **__):
            raise KeyboardInterrupt
        stopped.setattr(spark, "createDataFrame", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_into_state(state, late, 1, "modern_standings")
    assert held() == [(1, "2000-01", 10), (1, "2001-02", 20)]
    for _ in range(2):  # the batch comes again, and once more after it was complete
        merge_into_state(state, late, 1, "modern_standings")
        assert held() == [(1, "2000-01", 11), (1, "2001-02", 20), (2, "2000-01", 5)]


def test_a_season_left_without_rows_is_gone(spark):
    schema = T.StructType([T.StructField("season", T.StringType()), T.StructField("n", T.IntegerType())])
    table = SeasonTable(spark, scratch_dir() + "/table", schema)
    table.replace(0, ["a", "b"], spark.createDataFrame([("a", 1), ("b", 2)], schema))
    table.replace(1, ["a"], spark.createDataFrame([], schema))
    assert [tuple(r) for r in table.read().collect()] == [("b", 2)]
    table.replace(2, ["b"], spark.createDataFrame([], schema))
    assert table.read().isEmpty()


def test_a_reloaded_season_without_valid_rows_is_emptied(spark):
    root = scratch_dir() + "/logs"
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("old_stints", "old_standings", "advanced_stats")}
    for name, rows in empty.items():
        rows.write.parquet(f"{root}/{name}.parquet")
    path = Storage(spark, root).landed("old_standings")
    stored = spark.createDataFrame([("Cats", s, 1, 1, 0.5) for s in ("1980-81", "1999-00")], LANDED_SCHEMAS["old_standings"])
    stored.write.partitionBy("season").parquet(path)
    jobs.restore_old_era(spark, root)
    assert [r["season"] for r in Storage(spark, root).read_landed("old_standings").collect()] == ["1999-00"]


def test_outputs_do_not_depend_on_the_application(spark, monkeypatch):
    class Conf:
        def get(self, name, default=None):
            return default

    class Context:
        def __init__(self, application):
            self.application = application

        def getCheckpointDir(self):
            return f"hdfs:///shared/{self.application}"

    class Session:
        conf = Conf()

        def __init__(self, application):
            self.sparkContext = Context(application)

    roots = {writers.output_root(Session(a), "hdfs:///logs") for a in ("first", "second")}
    assert len(roots) == 1 and roots.pop().startswith("hdfs:///shared/primeledger/")
