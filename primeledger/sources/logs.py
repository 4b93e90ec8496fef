"""Readers of the job's inputs: landing logs, reference lists and use logs.

Every input is read with its declared schema, so a changed upstream type fails
loudly instead of silently changing results, and Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primeledger.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of one input table under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named input table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_seed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a headed UTF-8 CSV as a typed table; an empty field is null, a quoted empty one an empty text."""
    empty = "\x00"  # the reader would make both null
    return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
            .option("emptyValue", empty).csv(path).replace(empty, ""))


class Inputs:
    """The input tables of one run, read lazily from one folder.

    With ``until``, log rows that landed and reviews that were made at that time or
    later are left out, so a run sees what was known then. Spark skips them at the scan.
    """

    def __init__(self, spark: SparkSession, root: str, until: datetime | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.until = until

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.root, name)
        known_at = next((c for c in ("pulled_at", "reviewed_at") if c in rows.columns), None)
        if self.until is None or known_at is None:
            return rows
        return rows.where(F.col(known_at) < F.lit(self.until))
