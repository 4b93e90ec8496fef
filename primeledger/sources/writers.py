"""Sinks: whole-table and per-partition replacement, JSON and CSV exports, and where outputs live.

Outputs go under a shared folder read from the session: ``spark.primeledger.outputDir``
when set, otherwise a ``primeledger`` folder inside ``spark.checkpoint.dir``. No
machine-local temporary folder is used, so every executor sees the same files.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from primeledger.functions.numbers import clean_double

OUTPUT_DIR_CONF = "spark.primeledger.outputDir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder that the cluster or the application named, if any.

    Spark makes a new subfolder in it for every application. The folder itself is
    returned, so that a second application finds what the first one stored.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    own = spark.sparkContext.getCheckpointDir()
    return own.rstrip("/").rsplit("/", 1)[0] if own else None


def output_root(spark: SparkSession, inputs: str) -> str:
    """Folder for the outputs of a run over the logs in ``inputs``.

    Runs over different input folders get different subfolders, so they never
    overwrite each other's tables.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        ckpt = checkpoint_dir(spark)
        if not ckpt:
            raise RuntimeError(
                f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder for job outputs")
        base = f"{ckpt.rstrip('/')}/primeledger"
    tag = hashlib.sha1(inputs.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; it is an error to have none."""
    folder = checkpoint_dir(spark)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new folder in the shared checkpoint folder, and continue from the files.

    This cuts the lineage as a checkpoint does, but computes the input only once.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/kept-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, dealt: bool = False) -> int:
    """Replace the Parquet table at ``path`` whole and return its row count.

    With ``partition_by``, rows of a partition are gathered in few tasks, so few files
    are written; Spark splits a partition that is large. ``dealt`` says that earlier steps
    gathered them already.
    """
    if partition_by and not dealt:
        df = df.hint("rebalance", *map(F.col, partition_by))
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def replace_partitions(df: DataFrame, path: str, by: str, stored: list[str]) -> None:
    """Replace the partitions of ``by`` that ``df`` has rows for, and empty those of ``stored`` that it has none for.

    Other partitions keep their files.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
    left = {r[0] for r in df.select(by).distinct().collect()} if stored else set()
    for value in sorted(set(stored) - left):
        df.limit(0).drop(by).write.mode("overwrite").parquet(f"{path}/{by}={value}")


def json_ready(df: DataFrame) -> DataFrame:
    """NaN to null in every float column, so no NaN text reaches a JSON document."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(clean_double(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_json_records(df: DataFrame, path: str) -> None:
    """Write one JSON record per line with explicit nulls, replacing the folder.

    The write stays distributed: each task writes its own part file, and the
    part files in name order keep the order of ``df``.
    """
    (json_ready(df).write.mode("overwrite").option("ignoreNullFields", False)
     .json(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV, replacing the folder; part files in name order keep the row order.

    White space stays as it is; an empty text is quoted, a null is not.
    """
    (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
