"""Identity clusters: connected components of a graph whose edges are rows.

Every round hangs each node's larger neighbours, and then the node itself, on the
smallest node it knows, until the edges form one star per component. The distance
to the smallest node shrinks by a constant factor, so a chain of n links takes
about log n rounds. Each round is joins and partial aggregates and is written to the
shared checkpoint folder; a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primeledger.sources.writers import keep


def _hang(edges: DataFrame) -> DataFrame:
    """Distinct (node, on) edges that point from the larger to the smaller node."""
    return (edges.select(F.greatest("node", "on").alias("node"), F.least("node", "on").alias("on"))
            .where(F.col("node") != F.col("on")).distinct())


def component_stars(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge, apart from each component's smallest node.

    ``edges`` has ``src`` and ``dst`` of one orderable type; edges with a null are ignored.
    """
    e = keep(_hang(edges.where("src is not null and dst is not null")
                   .select(F.col("src").alias("node"), F.col("dst").alias("on"))))
    state = None
    while True:
        rows = e.agg(F.count("*"), F.sum(F.xxhash64("node", "on").cast("decimal(38,0)"))).first()
        if rows == state:
            return e.select("node", F.col("on").alias("component"))
        state = rows
        both = e.union(e.select("on", "node"))
        near = both.groupBy("node").agg(F.least(F.min("on"), F.col("node")).alias("low"))
        larger = both.where(F.col("on") > F.col("node")).join(near, "node")
        e = _hang(larger.select(F.col("on").alias("node"), F.col("low").alias("on")))
        lowest = e.groupBy("node").agg(F.min("on").alias("low"))
        e = keep(_hang(e.join(lowest, "node").select(F.col("on").alias("node"), F.col("low").alias("on"))
                       .union(lowest)))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with the component named by its smallest node (text order).

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``. A node without
    edges is its own component.
    """
    stars = component_stars(edges)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).where("node is not null")
    return (nodes.select("node").union(ends).distinct().join(stars, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def link_clusters(panel: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every id with its cluster (smallest id of its component) and the cluster's size."""
    nodes = panel.select(F.col("player_id").alias("node"))
    edges = crosswalk.select(F.col("old_player_id").alias("src"),
                             F.col("modern_player_id").cast("string").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, on="component", how="inner")
            .select(F.col("node").alias("player_id"), F.col("component").alias("cluster_id"), "cluster_size"))
