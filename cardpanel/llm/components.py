"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpanel.session import discard, materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give every node that has an edge the smallest node of its component.

    Each round points every node at its smallest neighbour and replaces the
    nodes of all edges by what they point at, so the graph at least halves; the
    smallest node of a component never moves. The rounds' maps are then chained.
    Every round is a written table, so a lost executor repeats one round at most.

    Returns (node, component). Null nodes and loops are ignored; without edges the
    result is empty.
    """
    left = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges, steps = materialize(left.distinct(), "edges"), []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = materialize(both.groupBy(F.col("a").alias("node"))
                           .agg(F.least(F.min("b"), F.first("a")).alias("target")), "component-step")
        steps.append(step)
        to_a = step.select(F.col("node").alias("a"), F.col("target").alias("x"))
        to_b = step.select(F.col("node").alias("b"), F.col("target").alias("y"))
        moved = edges.join(to_a, "a").join(to_b, "b").where("x <> y")
        done, edges = edges, materialize(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                                         .distinct(), "edges")
        discard(done)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0].withColumnRenamed("target", "component")
    for step in steps[1:]:
        later = step.select(F.col("node").alias("component"), "target")
        found = (found.join(later, "component", "left")
                 .select("node", F.coalesce("target", "component").alias("component")))
    return found
