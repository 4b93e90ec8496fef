"""Read the served documents back as tables.

A served document may be one record per line or a JSON array of records, on one
line or spread over many. Lines are parsed first; files that only parse as a
whole are then read in multi-line mode, so either layout, or a mix of them,
gives the same rows. A missing folder gives an empty table with the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records of a served JSON document folder, in either layout."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    text = spark.read.text(path).select(F.trim("value").alias("v"), F.input_file_name().alias("_file"))
    whole_line = ((F.col("v").startswith("{") & F.col("v").endswith("}")) |
                  (F.col("v").startswith("[") & F.col("v").endswith("]")) | (F.col("v") == ""))
    bad_files = [r["_file"] for r in text.where(~whole_line).select("_file").distinct().collect()]
    lines = spark.read.schema(schema).json(path).withColumn("_file", F.input_file_name())
    good = lines.where(~F.col("_file").isin(bad_files)) if bad_files else lines
    good = good.select(*[f.name for f in schema.fields])
    if not bad_files:
        return good
    whole = spark.read.schema(schema).option("multiLine", True).json(bad_files)
    return good.unionByName(whole)


def read_text_map(spark: SparkSession, path: str, key: str = "player_id", value: str = "text") -> DataFrame:
    """An id -> text document as (key, value) rows: a JSON object of id -> text, or records of both fields.

    A file whose every non-blank line is a record with the key field is read as
    records, line by line, so it can be of any length. Any other file is one JSON
    object mapping ids to texts; only such files are read whole.
    """
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(value, T.StringType())])
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    lines = (spark.read.text(path).select(F.col("_metadata.file_path").alias("_file"), F.trim("value").alias("line"))
             .where(F.length("line") > 0).withColumn("r", F.from_json("line", schema)))
    is_record = (F.col("line").startswith("{") & F.col("line").endswith("}")
                 & F.coalesce(F.col(f"r.{key}").isNotNull(), F.lit(False)) & F.get_json_object("line", f"$.{key}").isNotNull())
    objects = [r[0] for r in lines.where(~F.coalesce(is_record, F.lit(False))).select("_file").distinct().collect()]
    records = (lines.where(~F.col("_file").isin(objects)) if objects else lines).select(f"r.{key}", f"r.{value}")
    if not objects:
        return records
    as_map = F.from_json(F.col("value"), T.MapType(T.StringType(), T.StringType()))
    return records.unionByName(spark.read.text(objects, wholetext=True).select(F.explode(as_map).alias(key, value)))
