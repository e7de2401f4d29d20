"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, stored in the shared working folder so that later steps do not compute them again."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpointed) -> DataFrame:
    """node and component, the smallest node it is connected to, for every node of an edge.

    `edges` has columns a and b; edges from a node to itself are ignored.
    Edges are moved to ever smaller neighbours, alternately those above and
    those below each node, until every node hangs on the smallest of its
    component.  Each round aggregates neighbours before it joins, so a node
    with very many edges meets no single task.  `store` keeps each round's
    edges outside the lineage.
    """
    edges = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))
        # Neighbours above a node move to the smallest one around it.
        above = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        above = above.where("a <> b").distinct()
        # A node and its neighbours below it move to the smallest of those.
        low = above.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "node")
        below = above.join(low, F.col("a") == F.col("node"))
        moved = below.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b") \
            .unionByName(low.select(F.col("node").alias("a"), F.col("m").alias("b"))).distinct()
        edges = store(moved)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(roots.select("node", F.col("node").alias("component")))
