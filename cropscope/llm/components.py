"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropscope.session import reliable_checkpoint


def _least_neighbour(pairs: DataFrame) -> DataFrame:
    """Each row of (node, other) with the least ``other`` of its node."""
    return pairs.join(pairs.groupBy("node").agg(F.min("other").alias("least")), "node")


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: its smallest reachable node id.

    ``links`` has the columns a and b.  Returns (node, component) for the nodes that
    are not the smallest of their component; nodes without a row are their own
    component.  Links of a node to itself and links with a null end count for nothing.

    A distributed union-find: each round hangs the neighbours of every node under the
    smallest one (first the larger neighbours, then the smaller), until every
    component is a star.  Each round is written to the checkpoint folder, so a lost
    executor repeats one round at most.
    """
    pairs = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .distinct()
    )
    pairs = reliable_checkpoint(pairs)
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        hung = (
            _least_neighbour(both)
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
            .distinct()
        )
        least = _least_neighbour(hung)
        pairs = reliable_checkpoint(
            least.where(F.col("other") != F.col("least"))
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(least.select("node", F.col("least").alias("other")))
            .distinct()
        )
        before, state = state, pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select("node", F.col("other").alias("component"))
