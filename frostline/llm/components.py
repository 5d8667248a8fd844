"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from frostline.operators.skew import lookup_join
from frostline.runtime import materialize, scratch_tables


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Reduce edges from a ``high`` id to a smaller ``low`` id to stars rooted at each component's minimum id.

    In each iteration, a vertex's parent is its smallest neighbor. The edge to the parent is redirected to the
    grandparent, and every other edge is replaced by one between the parents of its endpoints, so path lengths halve
    and the edge count never grows. Iterations are checkpointed to shared storage to survive executor loss.
    """
    with scratch_tables() as checkpoint:
        edges = checkpoint(input_edges.select("high", "low").distinct())
        while True:
            parents = checkpoint(
                edges.groupBy("high").agg(F.min("low").alias("parent"))
            )
            joined = lookup_join(edges, parents, ["high"], ["low"])
            joined = lookup_join(
                joined, parents.toDF("low", "parent_of_low"), ["low"], ["high"], "left"
            )
            is_parent_edge, low_parent = col("low") == col("parent"), coalesce(
                "parent_of_low", "low"
            )
            if not joined.filter(~is_parent_edge | isnotnull("parent_of_low")).count():
                return materialize(edges)
            next_edges = joined.select(
                when(is_parent_edge, col("high"))
                .otherwise(greatest("parent", low_parent))
                .alias("high"),
                least("parent", low_parent).alias("low"),
            )
            edges = checkpoint(next_edges.filter(col("high") > col("low")).distinct())
