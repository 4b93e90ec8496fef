"""Frequent name keys over all panel records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primeledger.functions.names import name_key
from primeledger.functions.seasons import is_old


def panel_records(panel: DataFrame) -> DataFrame:
    """Distinct (side, player_id, player_name) of the panel with their name keys."""
    side = F.when(is_old("season"), F.lit("old")).otherwise(F.lit("modern"))
    return (panel.select(side.alias("side"), "player_id", "player_name").distinct()
            .withColumn("name_key", name_key("player_name")))


def frequent_name_keys(records: DataFrame, min_share: float = 0.0001) -> DataFrame:
    """(name_key, records_est, tf_est) for every key with at least ``min_share`` of all records.

    Counts are exact and combined in each task before the shuffle.
    """
    total = records.select(F.count(F.lit(1))).scalar()
    return (records.groupBy("name_key").agg(F.count(F.lit(1)).alias("records_est"))
            .where(F.col("name_key").isNotNull() & (F.col("records_est") >= F.lit(min_share) * total))
            .select("name_key", "records_est", (F.col("records_est") / total.cast("double")).alias("tf_est")))
