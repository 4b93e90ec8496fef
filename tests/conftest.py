"""Test session: one local Spark session with a checkpoint folder and an output folder of its own."""

from __future__ import annotations

import os

import pytest

from tests.support import scratch_dir


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    work = scratch_dir()
    session = (SparkSession.builder.master("local[*]")
               .appName("primeledger-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.primeledger.outputDir", os.path.join(work, "out"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()
