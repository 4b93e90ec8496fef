"""Weight cells: for every weight mix, the few careers that can reach its top ranks.

Only the proportions of four weights matter, so a mix is scaled until its largest weight
is 1. The other three then lie in a cube, which a grid cuts into cells; mixes in one cell
weigh scores almost alike. Two facts about a career and a cell need only sums of four terms:

- a composite that the career reaches everywhere in the cell. The k-th highest of
  these is a bar that the k-th best career of every mix in the cell reaches;
- whether the career reaches the bar anywhere in the cell. If not, it is in no
  mix's top k.

Cells are refined on finer and finer grids. Each grid looks only at cells that hold mixes
and at careers that stayed in the coarser cell. In the finest cells little more than k
careers stay, however many there are in all, since hardly any lie between the two limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from primeledger.operators.ranking import SCORES, composite
from primeledger.sources.writers import keep

#: Cuts of the cube's edges, coarse to fine. Powers of two, so that fine cells lie inside coarse ones.
GRIDS = (2, 16)
#: The bar is read from counts of careers by composite, in steps of this size.
STEP = 1 / 64
#: Mixes of a crowded cell are dealt to several tasks, about so many to each.
SHARE = 1000
#: Composites that differ by less may differ by rounding alone.
ROUNDING = 1e-9


def cell_of(weights: list[Column], grid: int) -> Column:
    """The cell of a mix with a positive weight: the grid place of each weight, ``grid`` for the largest one."""
    largest = F.greatest(*weights)
    first = F.array_position(F.array(*[w == largest for w in weights]), F.lit(True))
    return F.array(*[F.when(first == i + 1, F.lit(grid))
                     .otherwise(F.least(F.floor(w / largest * grid), F.lit(grid - 1))).cast("int")
                     for i, w in enumerate(weights)])


PLACES = range(len(SCORES))


def _spread(pairs: DataFrame, grid: int) -> DataFrame:
    """The (cell, career) rows with each score and the ends of its weight in the cell; 0 for an unknown score."""
    columns = []
    for i, name in enumerate(SCORES):
        known, place = F.col(name).isNotNull(), F.coalesce(F.col("cell")[i], F.lit(0))
        columns += [F.coalesce(name, F.lit(0.0)).alias(f"_s{i}"),
                    F.when(known, place / grid).otherwise(F.lit(0.0)).alias(f"_l{i}"),
                    F.when(known, F.least((place + 1) / grid, F.lit(1.0))).otherwise(F.lit(0.0)).alias(f"_h{i}")]
    return pairs.select("*", *columns)


def _excess(bar: Column, pick) -> Column:
    """The sum of weight times (score - bar), each weight at that end of the cell which ``pick`` chooses.

    Some mix of the cell gives the career the bar or more when the greatest sum is not
    negative; every mix does when the least sum is not negative.
    """
    terms = [pick(F.col(f"_l{i}") * (F.col(f"_s{i}") - bar), F.col(f"_h{i}") * (F.col(f"_s{i}") - bar)) for i in PLACES]
    return terms[0] + terms[1] + terms[2] + terms[3]


def _sure_composite(spread: DataFrame) -> DataFrame:
    """(cell, ``sure``): a composite that the career has or exceeds everywhere in the cell.

    It starts from the composite in the middle of the cell. The least excess over a bar
    falls by at least the sum of low ends, and at most the sum of high ends, as the bar
    rises by 1; both give a bar that is safe.
    """
    low = F.col("_l0") + F.col("_l1") + F.col("_l2") + F.col("_l3")
    high = F.col("_h0") + F.col("_h1") + F.col("_h2") + F.col("_h3")
    middle = sum(((F.col(f"_l{i}") + F.col(f"_h{i}")) * F.col(f"_s{i}") for i in PLACES), F.lit(0.0)) / (low + high)
    return (spread.where(low > 0).withColumn("_low", low).withColumn("_high", high).withColumn("_b", middle)
            .withColumn("_b", F.col("_b") + _excess(F.col("_b"), F.least) / F.col("_low"))
            .select("cell", (F.col("_b") + _excess(F.col("_b"), F.least) / F.col("_high")).alias("sure")))


def _contenders(pairs: DataFrame, grid: int, k: int) -> DataFrame:
    """The (cell, career) rows whose career can be in the top ``k`` of a mix in the cell, with the cell's bar."""
    spread = _spread(pairs.drop("bar"), grid)
    steps = (_sure_composite(spread).groupBy("cell", F.floor((F.col("sure") - ROUNDING) / STEP).alias("step"))
             .agg(F.count("*").alias("n")))
    above = F.sum("n").over(Window.partitionBy("cell").orderBy(F.desc("step")))
    bars = (steps.withColumn("above", above).where(F.col("above") >= k)
            .groupBy("cell").agg((F.max("step") * STEP).alias("bar")))
    some = F.col("_h0") + F.col("_h1") + F.col("_h2") + F.col("_h3") > 0
    fits = F.col("bar").isNull() | (_excess(F.col("bar") - ROUNDING, F.greatest) >= 0)
    # a grid has at most 4 * 16 ** 3 cells, so bars are few and the many pairs stay where they are
    return spread.where(some).join(F.broadcast(bars), "cell", "left").where(fits).select("cell", "player_id", *SCORES, "bar")


def contenders(careers: DataFrame, mixes: DataFrame, weights: list[str], k: int) -> DataFrame:
    """Every mix with every career that can be in its top ``k``, and the composite.

    ``mixes`` is one row per distinct mix. Mixes without a positive weight have no rows.
    All rows of a mix are in one task, by ``cell`` and ``share``, so a window over these
    and the weights needs no shuffle.
    """
    columns = [F.col(w) for w in weights]
    placed = mixes.where(F.greatest(*columns) > 0)
    for grid in GRIDS:
        placed = placed.withColumn(f"_cell{grid}", cell_of(columns, grid))
    placed = keep(placed)

    # the first grid has at most 4 * 2 ** 3 cells
    cells = placed.select(F.collect_set(f"_cell{GRIDS[0]}")).scalar()
    pairs = careers.select("player_id", *SCORES).withColumn("cell", F.explode(cells))
    stay = keep(_contenders(pairs, GRIDS[0], k))
    for coarse, fine in zip(GRIDS, GRIDS[1:]):
        inner = placed.select(F.col(f"_cell{coarse}").alias("cell"), F.col(f"_cell{fine}").alias("_inner")).distinct()
        pairs = stay.join(inner, "cell").drop("cell").withColumnRenamed("_inner", "cell")
        stay = keep(_contenders(pairs, fine, k))

    named = placed.withColumnRenamed(f"_cell{GRIDS[-1]}", "cell").drop(*[f"_cell{g}" for g in GRIDS])
    shares = F.broadcast(named.groupBy("cell").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("_shares")))
    named = named.join(shares, "cell").withColumn("share", F.pmod(F.hash(*columns), "_shares")).drop("_shares")
    stay = stay.join(shares, "cell").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)))
    scored = named.join(stay.drop("_shares").hint("merge"), ["cell", "share"]).withColumn("composite", composite(columns))
    reaches = F.col("bar").isNull() | (F.col("composite") >= F.col("bar") - ROUNDING)
    return scored.where(F.col("composite").isNotNull() & reaches).drop("bar")
