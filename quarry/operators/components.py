"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.lineage import materialize


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its least node.

    Alternates two steps until the edges stop changing.  The first links every
    larger neighbour of a node to the least node around it, the second does so
    with the node and its smaller neighbours.  Both keep components whole, and
    the longest path shrinks by a factor each time, so the number of steps
    grows with its logarithm.  A node on many edges is never gathered in one
    place: only its least neighbour is, by an aggregate.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = materialize(spark, edges, "component_edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        # Written first, so that the join shuffles both sides and Spark can split a hub.
        least = materialize(spark, least, "component_least")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = materialize(spark, larger.where("a <> b").distinct(), "component_edges")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        least = materialize(spark, least, "component_least")
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = materialize(spark, smaller.where("a <> b").distinct(), "component_edges")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
