"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from centwise.operators.skew import skew_aware_join
from centwise.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component; roots are omitted.

    A node's parent is its smallest neighbour. Each iteration shortcuts the parent edge to the
    grandparent and reattaches the node's other edges to the parent (Liu and Tarjan, 2019). Path
    lengths halve each time and the edge count never grows. Every iteration is materialized, so
    losing an executor only reruns that executor's tasks.

    Args:
        edges: pairs of ``node`` and ``lower`` (the smaller endpoint), of any orderable type.
    """
    edges = materialize(edges.select("node", "lower").distinct(), "links")
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("lower").alias("root")), "roots"
        )
        edges = materialize(_shortcut_edges(edges, parents), "links")
        if edges.where("moved").isEmpty():
            return parents


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    lower_parents = parents.select(
        col("node").alias("lower"), col("root").alias("onward")
    )
    edges_with_parents = skew_aware_join(
        skew_aware_join(edges, parents, ["node"]), lower_parents, ["lower"], "left"
    )
    is_parent_edge = col("lower") == col("root")
    src = when(is_parent_edge, col("node")).otherwise(col("root"))
    dst = coalesce("onward", "lower")
    updated_edges = edges_with_parents.select(
        when(src == dst, col("node")).otherwise(greatest(src, dst)).alias("node"),
        least(src, dst).alias("lower"),
        (~is_parent_edge | isnotnull("onward")).alias("moved"),
    )
    return updated_edges.groupBy("node", "lower").agg(F.max("moved").alias("moved"))
