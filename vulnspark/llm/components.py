"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.llm.tables import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """Add to each row a, b the least neighbour of a, or a itself if it is less."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its least node) for all nodes with an edge to another.

    ``edges`` has two columns of one orderable type.  Two steps alternate until
    nothing changes: every node hands its least neighbour to its larger
    neighbours, then to its smaller ones.  Each keeps the graph connected while
    it turns into stars around the least nodes, in a number of rounds that
    grows with the logarithm of the graph's size.  Nodes with very many
    neighbours are only ever grouped by partial minima.
    """
    left, right = edges.columns
    ordered = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a != b").distinct()
    state, before = stored(ordered), None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                state.select("b", "b").distinct()
            )
        before = mark
        both = state.union(state.select("b", "a"))
        large = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        spread = _nearest(large)
        small = spread.select(F.col("b").alias("a"), F.col("least").alias("b")).union(spread.select("a", "least"))
        state = stored(small.where("a != b").distinct())
