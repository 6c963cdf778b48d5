"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.session import checkpointed


def _relink(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of each node to its smallest neighbour, itself included.

    The large star moves the neighbours above the node, the small star those
    below it and the node itself. Minima combine before the shuffle, and the
    join back may be split by adaptive execution, so a hub needs no single task.
    """
    lowest = edges.groupBy("node").agg(F.least(F.min("other"), "node").alias("low"))
    moved = edges.join(lowest, "node")
    if keep_larger:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("node", "other")).alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    `links` has one row per undirected link, of any orderable type; self-links
    and nulls are ignored. Returns (node, component), smallest nodes included.
    Each round is checkpointed and the loop ends when the links stop changing.
    """
    ends = (F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    edges = checkpointed(links.where(F.col(left) != F.col(right)).select(*ends).distinct())
    mark = None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
        large = _relink(both, keep_larger=True)
        below = large.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        edges = checkpointed(_relink(below, keep_larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
