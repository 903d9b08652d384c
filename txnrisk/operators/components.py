"""Connected components of an edge table, by alternating star contractions.

Each round hangs every node on the smallest node it can see, first over its
larger neighbours, then over its smaller ones.  The number of rounds grows with
the logarithm of a component's size, not with its length.  A hub costs one
pre-aggregated minimum and joins that adaptive execution can split, so no task
holds a whole neighbourhood and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import shared_dir


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("low"))


def _contract(edges: DataFrame) -> DataFrame:
    """One round over edges (node, other) with node > other."""
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    low = _smallest_neighbour(both).select("node", F.least("node", "low").alias("low"))
    # Larger neighbours move from the node to the smallest node it sees.
    hung = both.join(low, "node").filter("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    hung = hung.distinct()
    # Smaller neighbours, and the node itself, move to the smallest of them.
    moved = F.when(F.col("other") == F.col("low"), F.col("node")).otherwise(F.col("other"))
    return (
        hung.join(_smallest_neighbour(hung), "node")
        .select(moved.alias("node"), F.col("low").alias("other"))
        .distinct()
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Rows (node, component) for every node that has an edge to another node.

    `component` is the smallest node reachable, and is itself listed.  Direction
    and repetition of edges do not matter; edges with a null end and self-loops
    are ignored.  The edges of every round are checkpointed, so a lost executor
    costs one round at most.
    """
    shared_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    # least and greatest skip nulls, so an edge with a null end has equal ends here.
    current = (
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .filter("node > other")
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = _contract(current).checkpoint()
    roots = current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return current.select("node", F.col("other").alias("component")).union(roots)
