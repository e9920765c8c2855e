"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (one node of its component) for every node of ``edges`` (``a``, ``b``).

    Every node joins its smallest neighbour if that is smaller than itself;
    nodes that joined become one, and the edges between what is left form the
    next, smaller graph.  At least every second node with an edge goes in each
    step, so the number of steps is logarithmic.  Tables are written between
    steps, and a busy node is pre-aggregated or split by the join.
    """
    graph, steps = stored(edges.where("a <> b").select("a", "b").distinct(), "edges"), []
    while not graph.isEmpty():
        both = graph.union(graph.select("b", "a"))
        joined = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")), "joined")
        steps.append(joined)
        # follow chains within a step: a root may itself have joined a smaller one
        graph = stored(
            graph.join(joined.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    if not steps:
        return graph.select(F.col("a").alias("node"), F.col("b").alias("root"))
    out = steps[0]
    for later in steps[1:]:
        out = out.join(later.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"))
    return stored(out, "components")
