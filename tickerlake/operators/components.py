"""Connected components of an undirected graph by alternating stars.

Each round links every node's larger neighbours, then its smaller ones, to the
smallest node it knows.  This contracts long chains quickly: rounds grow with the
logarithm of a component's size, not with its diameter, and the number of edges
never grows.  Every round is written to the shared checkpoint folder, which cuts
lineage and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import reliable_checkpoint


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id in its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``, in any order
    and any number of times.  Isolated nodes are their own component.
    """
    high, low = F.greatest("src", "dst"), F.least("src", "dst")
    stars = reliable_checkpoint(edges.where(F.col("src") != F.col("dst")).select(high.alias("node"), low.alias("to")).distinct())
    state = _state(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        roots = both.groupBy("node").agg(F.min("to").alias("root"))
        large = both.join(roots, "node").where(F.col("to") > F.col("node")).select(
            F.col("to").alias("node"), F.least("node", "root").alias("to")
        ).distinct()
        large = reliable_checkpoint(large)
        roots = large.groupBy("node").agg(F.min("to").alias("root"))
        small = large.join(roots, "node").where(F.col("to") != F.col("root")).select(F.col("to").alias("node"), F.col("root").alias("to"))
        stars = reliable_checkpoint(small.unionByName(roots.select("node", F.col("root").alias("to"))).distinct())
        before, state = state, _state(stars)
        if state == before:
            break
    return nodes.select("node").distinct().join(stars, "node", "left").select(
        "node", F.coalesce("to", "node").alias("component")
    )


def _state(stars: DataFrame) -> tuple:
    """Number and hash of the edges, which stay the same once every component is one star."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
