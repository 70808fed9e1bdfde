"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.joins import skew_aware_join
from tipforge.cluster.scratch import discard, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` with an edge to its ``root``, the smallest node in its component.

    ``edges_df`` has two node columns. Each iteration attaches every node to its smallest neighbour,
    moves its other edges to that neighbour and shortcuts to the grandparent (Liu and Tarjan 2019),
    until each component is a star. Paths shrink geometrically, and the edge count never grows.
    """
    edges = _materialize_edges(edges_df, *(edges_df[name] for name in edges_df.columns))
    while True:
        endpoints = edges.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (node, parent)"
        )
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("parent").alias("lowest"), F.count("*").alias("degree")
            )
        )
        if nodes.filter("lowest IS NOT NULL AND degree > 1").isEmpty():
            discard(nodes)
            return edges.toDF("node", "root")
        joined = skew_aware_join(
            edges, nodes, "node", weight="degree", spread="parent"
        ).drop("degree")
        parents = nodes.toDF("parent", "grandparent", "degree")
        next_edges = _materialize_edges(
            skew_aware_join(joined, parents, "parent", weight="degree", spread="node"),
            F.expr("if(parent = lowest, node, lowest)"),
            F.coalesce("grandparent", "parent"),
        )
        discard(edges)
        discard(nodes)
        edges = next_edges


def _materialize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Materialize distinct edges from larger ``node`` to smaller ``parent``, dropping self-loops."""
    edges = df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    return materialize(edges.filter("node != parent").distinct())
