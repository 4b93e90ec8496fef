"""Every job that has DuckDB SQL stating its result must agree with it on small and dirty inputs."""

from __future__ import annotations

import pytest

from primeledger.plans import jobs
from primeledger.plans.sql import oracle_queries
from primeledger.streaming import jobs as stream_jobs
from tests.support import data_dir, diff_results, duck

# Jobs whose written order is part of the result.
ORDERED = {"composite_leaderboard", "review_queue", "top_longevity", "best_seasons", "entity_history",
           "career_profiles", "export_careers_json", "career_crosswalk"}

STATEMENTS = oracle_queries()


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, name, folder):
    root = data_dir(folder)
    got = _job(name)(spark, root).toPandas()
    want = duck(root).execute(STATEMENTS[name]).df()
    problems = diff_results(got, want, ordered=name in ORDERED and folder == "sf0.001")
    assert not problems, f"{name} on {folder}:\n" + "\n".join(problems)
