"""Nearest careers by their scores, exactly, without comparing every pair.

A career is compared on the scores that it has itself, with the careers that have all of
these. For each set of known scores, the careers are points in a space with one axis per
score. A tree of cuts, fitted on a bounded sample, deals each space into leaves of about
``LEAF`` points. Every point is first compared with its own leaf. The distance of the
last match found there is a radius, and only leaves that it reaches are compared as well.
The sample decides how evenly the leaves are filled, never what is found.

Careers with equal scores are one point, so a crowd of equal careers does not gather in
one task: of their ids only the smallest can be matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from primeledger.operators.ranking import SCORES
from primeledger.sources.shipping import ship_package
from primeledger.sources.writers import keep

#: Points that a leaf should hold, and points on which the cuts are fitted.
LEAF, SAMPLE = 1000, 100_000
#: Places to which distances are rounded; equal distances are ordered by id.
PLACES = 9

FOUND = "asked int, point array<double>, matches array<struct<distance: double, id: string>>"


class Cuts:
    """A balanced tree of cuts through a space; each leaf is numbered by its path."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self.axis = np.zeros(1 << depth, np.int8)
        self.at = np.zeros(1 << depth)
        self._cut(points, 1)

    def _cut(self, points: np.ndarray, node: int) -> None:
        if node >= 1 << self.depth:
            return
        axis = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
        at = float(np.median(points[:, axis])) if len(points) else 0.0
        self.axis[node], self.at[node] = axis, at
        above = points[:, axis] >= at
        self._cut(points[~above], 2 * node)
        self._cut(points[above], 2 * node + 1)

    def leaves(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every leaf that each point reaches within its radius."""
        rows, nodes = np.arange(len(points)), np.ones(len(points), np.int64)
        for _ in range(self.depth):
            x, at, r = points[rows, self.axis[nodes]], self.at[nodes], radius[rows]
            below, above = x - r < at, x + r >= at
            rows, nodes = (np.concatenate([rows[below], rows[above]]),
                           np.concatenate([2 * nodes[below], 2 * nodes[above] + 1]))
        return rows, nodes


def _numbers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of score arrays as a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(SCORES))


def nearest_ids(points: np.ndarray, others: np.ndarray, ids: np.ndarray, most: int) -> list[list[tuple[float, str]]]:
    """For each point the ``most`` nearest (distance, id); ``others`` come in order of their ids."""
    found = []
    for point in points:
        away = np.round(np.sqrt(((others - point) ** 2).sum(axis=1)), PLACES)
        near = np.arange(len(away))
        if len(away) > most:
            near = np.flatnonzero(away <= np.partition(away, most - 1)[most - 1])
        near = near[np.argsort(away[near], kind="stable")][:most]
        found.append(list(zip(away[near].tolist(), ids[near].tolist())))
    return found


def _compare(left: pa.Table, right: pa.Table, most: int) -> pa.Table:
    """Each asked point of a leaf with its nearest ids among the leaf's points."""
    schema = pa.schema([("asked", pa.int32()), ("point", pa.list_(pa.float64())),
                        ("matches", pa.list_(pa.struct([("distance", pa.float64()), ("id", pa.string())])))])
    if not left.num_rows or not right.num_rows:
        return schema.empty_table()
    lists = right["ids"].to_pylist()
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    ids = np.array([i for own in lists for i in own], object)
    order = np.argsort(ids, kind="stable")
    found = nearest_ids(_numbers(left["point"]), _numbers(right["point"])[owner[order]], ids[order], most)
    matches = pa.array([[{"distance": d, "id": i} for d, i in own] for own in found], schema.field("matches").type)
    return pa.table([left["asked"].cast(pa.int32()), left["point"].cast(schema.field("point").type), matches], schema=schema)


def _spaces(careers: DataFrame) -> DataFrame:
    """Each career once for every set of scores that some career is compared on and this one has."""
    known = sum((F.when(F.col(s).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, s in enumerate(SCORES)), F.lit(0))
    placed = careers.select("player_id", *SCORES, known.alias("known")).where("known > 0")
    sets = placed.select(F.collect_set("known")).scalar()  # at most 15

    def axis(i: int, score: str) -> Column:
        return F.when(F.col("asked").bitwiseAND(F.lit(1 << i)) > 0, F.col(score) + F.lit(0.0)).otherwise(F.lit(0.0))

    return (placed.withColumn("asked", F.explode(sets)).where(F.col("known").bitwiseAND(F.col("asked")) == F.col("asked"))
            .select("player_id", "asked", (F.col("known") == F.col("asked")).alias("own"),
                    F.array(*[axis(i, s) for i, s in enumerate(SCORES)]).alias("point")))


def _fit_cuts(points: DataFrame) -> dict[int, Cuts]:
    """The cuts of each space, from a sample of its points."""
    counts = {r["asked"]: r["count"] for r in points.groupBy("asked").count().collect()}
    rows = (points.select("asked", "point").orderBy(F.xxhash64("point"), "asked").limit(SAMPLE).toPandas())
    out = {}
    for asked, n in counts.items():
        own = rows["point"][rows["asked"] == asked]
        sample = np.stack(own.tolist()) if len(own) else np.zeros((0, len(SCORES)))
        depth = max(0, int(np.ceil(np.log2(max(1, min(n / LEAF, len(sample) / 8))))))
        out[asked] = Cuts(sample, depth)
    return out


def _in_leaves(rows: DataFrame, cuts: dict[int, Cuts], schema: str) -> DataFrame:
    """``rows`` once for each leaf that they reach within their ``radius`` (0 without one), except leaf ``done``."""
    def run(batches):
        for batch in batches:
            points, asked = _numbers(batch["point"]), batch["asked"].to_numpy()
            names = batch.schema.names
            radius = batch["radius"].to_numpy() if "radius" in names else np.zeros(len(asked))
            for space in np.unique(asked):
                own = np.flatnonzero(asked == space)
                row, leaf = cuts[int(space)].leaves(points[own], radius[own])
                if "done" in names:
                    new = leaf != batch["done"].to_numpy()[own[row]]
                    row, leaf = row[new], leaf[new]
                taken = batch.take(pa.array(own[row]))
                yield pa.RecordBatch.from_arrays([*[taken[n] for n in names if n not in ("radius", "done")], pa.array(leaf)],
                                                 names=[*[n for n in names if n not in ("radius", "done")], "leaf"])

    return rows.mapInArrow(run, schema)


def similar_careers(profiles: DataFrame, k: int = 8) -> DataFrame:
    """Every career's ``k`` nearest others by Euclidean distance over the scores that it has itself.

    Matches must have all of these scores; there are fewer than ``k`` if fewer do. Equal
    distances go to the smaller id. A career without any score has no rows.
    """
    ship_package()
    spaces = keep(_spaces(profiles))
    first = Window.partitionBy("asked", "point").orderBy("player_id")
    points = keep(spaces.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
                  .groupBy("asked", "point").agg(F.collect_list("player_id").alias("ids")))
    asked = spaces.where("own").select("asked", "point").distinct()
    cuts = _fit_cuts(points)
    leaf = "asked int, point array<double>, leaf long"
    stored = keep(_in_leaves(points, cuts, "asked int, point array<double>, ids array<string>, leaf long"))

    def compare(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("asked", "leaf").cogroup(stored.groupBy("asked", "leaf"))
                .applyInArrow(lambda left, right: _compare(left, right, k + 1), FOUND))

    found = compare(_in_leaves(asked, cuts, leaf))
    if any(c.depth for c in cuts.values()):
        near = keep(found)
        last = F.when(F.size("matches") > k, F.element_at("matches", -1)["distance"] + 10 ** -PLACES)
        # a point that shares its leaf with too few others looks everywhere
        reach = asked.join(near, ["asked", "point"], "left").select(
            "asked", "point", F.coalesce(last, F.lit(float("inf"))).alias("radius"))
        home = _in_leaves(asked, cuts, leaf).select("asked", "point", F.col("leaf").alias("done"))
        found = near.union(compare(_in_leaves(reach.join(home, ["asked", "point"]), cuts, leaf)))
        found = (found.groupBy("asked", "point")
                 .agg(F.slice(F.array_sort(F.flatten(F.collect_list("matches"))), 1, k + 1).alias("matches")))

    others = F.filter("matches", lambda m: m["id"] != F.col("player_id"))
    pairs = (spaces.where("own").join(found, ["asked", "point"])
             .select("player_id", F.posexplode(F.slice(others, 1, k)).alias("place", "match")))
    names = profiles.select(F.col("player_id").alias("similar_id"), F.col("player_name").alias("similar_name"))
    return (pairs.select("player_id", (F.col("place") + 1).alias("rank"), F.col("match.id").alias("similar_id"),
                         F.col("match.distance").alias("distance"))
            .join(names, "similar_id").select("player_id", "rank", "similar_id", "similar_name", "distance"))
