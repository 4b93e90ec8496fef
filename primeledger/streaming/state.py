"""A table, stored by season, that a stream changes without ever overwriting its only copy.

Each batch writes the seasons that it touches to a folder of its own. When that folder is
complete, a small list of where every season now lies is written under the batch's
number. Readers follow the last complete list. A stop at any point leaves the list of the
batch before in force, and the replayed batch starts from that one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from primeledger.sources.exports import _exists

PLACES = "season string, folder string"


class SeasonTable:
    """The versions of one table under ``path``; rows have a ``season``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def _lists(self) -> list[int]:
        """Numbers of the batches whose list is complete, in order."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/lists")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        names = [s.getPath().getName() for s in files.listStatus(folder)]
        return sorted(int(n.split("=")[1]) for n in names if _exists(self.spark, f"{self.path}/lists/{n}/_SUCCESS"))

    def places(self, before: int | None = None) -> dict[str, str]:
        """The folder that holds each season, as of the batches before ``before``; bounded by the calendar."""
        known = [n for n in self._lists() if before is None or n < before]
        if not known:
            return {}
        rows = self.spark.read.schema(PLACES).parquet(f"{self.path}/lists/batch={known[-1]}")
        return {r["season"]: r["folder"] for r in rows.collect()}

    def read(self, seasons: list[str] | None = None, before: int | None = None) -> DataFrame:
        """The table's rows, or those of some seasons, as of the batches before ``before``."""
        places = self.places(before)
        folders = sorted({f for s, f in places.items() if seasons is None or s in seasons})
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders).select(*self.schema.fieldNames())

    def replace(self, batch: int, seasons: list[str], rows: DataFrame) -> None:
        """Let ``rows`` be all rows of ``seasons`` from this batch on. Seasons left without rows are gone."""
        places = {s: f for s, f in self.places(batch).items() if s not in seasons}
        data = f"{self.path}/rows/batch={batch}"
        (rows.select(*self.schema.fieldNames()).withColumn("part_season", F.col("season"))
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part_season").parquet(data))
        written = self.spark.read.schema(self.schema).parquet(data).select("season", F.col("_metadata.file_path").alias("file"))
        for r in written.groupBy("season").agg(F.min("file").alias("file")).collect():
            places[r["season"]] = r["file"].rsplit("/", 1)[0]
        new = self.spark.createDataFrame(list(places.items()), PLACES)
        new.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/lists/batch={batch}")
