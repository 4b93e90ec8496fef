"""Where a run's written tables live, and reading them back with their declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from primeledger.sources.writers import output_root

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Schemas of the landed (current) tables, in output column order.
LANDED_SCHEMAS: dict[str, T.StructType] = {
    "modern_totals": _struct(("player_id", _L), ("player_name", _S), ("season", _S), ("team_id", _L),
                             ("gp", _I), ("mp_pg", _D), ("pts_pg", _D), ("reb_pg", _D), ("ast_pg", _D),
                             ("stl_pg", _D), ("blk_pg", _D), ("tov_pg", _D)),
    "modern_standings": _struct(("team_id", _L), ("season", _S), ("wins", _I), ("losses", _I), ("win_pct", _D)),
    "old_totals": _struct(("slug", _S), ("name", _S), ("season", _S), ("team", _S), ("games_played", _I),
                          ("min_per_game", _D), ("pts_per_game", _D), ("reb_per_game", _D),
                          ("ast_per_game", _D), ("stl_per_game", _D), ("blk_per_game", _D),
                          ("tov_per_game", _D)),
    "old_standings": _struct(("team", _S), ("season", _S), ("wins", _I), ("losses", _I), ("win_pct", _D)),
    "advanced": _struct(("slug", _S), ("name", _S), ("season", _S), ("team", _S), ("positions", _S),
                        ("age", _I), ("games_played", _I), ("minutes_played", _I),
                        *[(m, _D) for m in (
                            "player_efficiency_rating", "true_shooting_percentage", "usage_percentage",
                            "offensive_win_shares", "defensive_win_shares", "win_shares",
                            "win_shares_per_48_minutes", "offensive_box_plus_minus",
                            "defensive_box_plus_minus", "box_plus_minus", "value_over_replacement_player")]),
}


class Storage:
    """Paths of the written outputs of runs over one input folder."""

    def __init__(self, spark: SparkSession, inputs: str):
        self.spark = spark
        self.root = output_root(spark, inputs)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def landed(self, name: str) -> str:
        return self.path("landed", name)

    def read_landed(self, name: str) -> DataFrame:
        """A landed table, columns in declared order (partitioned tables carry season as a folder)."""
        schema = LANDED_SCHEMAS[name]
        df = self.spark.read.schema(schema).parquet(self.landed(name))
        return df.select(*schema.fieldNames())
