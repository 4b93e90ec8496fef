"""Standardisation helpers: z-scores within a group or over a whole population.

``(x - mean) / sample deviation``, in double precision; null when the deviation
is null (one row) or 0, so a constant group never yields NaN.

Per-group statistics are a partial + final aggregate joined back to the rows.
Groups here are seasons, whose number is fixed by the calendar and does not
grow with the data, so the statistics are broadcast; a window partitioned by
season would cap parallelism at the season count. Whole-population statistics
are scalar subqueries: one aggregate, no join and no single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def z_expr(x: Column, mean: Column, sd: Column) -> Column:
    return F.try_divide(x - mean, F.when(sd != F.lit(0.0), sd))


def zscore_within(df: DataFrame, value: str, by: list[str], out: str, bounded_groups: bool = False) -> DataFrame:
    """Add ``out`` = z of ``value`` within each ``by`` group over its non-null values."""
    x = F.col(value).cast("double")
    stats = df.groupBy(*by).agg(F.avg(x).alias("_mean"), F.stddev_samp(x).alias("_sd"))
    if bounded_groups:
        stats = F.broadcast(stats)
    joined = df.join(stats, on=by, how="left")
    z = joined.withColumn(out, z_expr(x, F.col("_mean"), F.col("_sd")))
    return z.select(*df.columns, out)


def population_stats(df: DataFrame, value: str) -> tuple[Column, Column]:
    """(mean, sample deviation) of ``value`` over all of ``df``, as scalar-subquery columns."""
    x = F.col(value).cast("double")
    return df.select(F.avg(x)).scalar(), df.select(F.stddev_samp(x)).scalar()


def zscore_over(df: DataFrame, value: str, out: str, population: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = z of ``value`` against the whole ``population`` (default: ``df`` itself)."""
    mean, sd = population_stats(population if population is not None else df, value)
    return df.withColumn(out, z_expr(F.col(value).cast("double"), mean, sd))
