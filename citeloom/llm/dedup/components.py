"""Compute connected components by alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step consists of a min
aggregation, which is combined map-side, and a join, whose skewed keys are split by adaptive query execution.
A node's full adjacency list is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.skew import attach
from citeloom.workspace import materialize_with_count, materialize_with_metrics, release

_EDGES_PER_FILE = 2_000_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Root nodes have no row of their own. Duplicate edges count once; self-loops and edges with a null endpoint
    are ignored.
    """
    endpoints = edge_list.toDF("one", "other")
    edges, num_edges = materialize_with_count(
        endpoints.filter(F.col("one") != F.col("other")).select(
            F.greatest("one", "other").alias("node"),
            F.least("one", "other").alias("root"),
        )
    )
    num_changed = num_edges
    while num_changed:
        next_edges = _small_star(_large_star(edges)).coalesce(
            1 + num_edges // _EDGES_PER_FILE
        )
        previous_edges = edges
        edges, metrics = materialize_with_metrics(
            next_edges, edges=F.count("*"), moved=F.count_if("moved")
        )
        num_edges = metrics["edges"]
        num_changed = metrics["moved"]
        release(previous_edges)
    return edges.select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return attach(edges, min_neighbours, ["root"]).select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    is_min = F.col("root") == F.col("lowest")
    return (
        attach(edges, min_neighbours, ["node"])
        .groupBy(
            F.when(is_min, F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("lowest").alias("root"),
        )
        .agg(F.max(F.col("moved") | ~is_min).alias("moved"))
    )
