"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step aggregates a minimum per node and joins it back, so no task collects all neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.llm.corpus import Stage, join_aggregate


def connected_components(input_edges: DataFrame, stage: Stage) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``input_edges`` has two id columns, in either order. Self-loops and duplicate edges are ignored.
    """
    pairs = input_edges.select(
        F.greatest(*input_edges.columns).alias("node"),
        F.least(*input_edges.columns).alias("root"),
    )
    edges = stage(pairs.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id in its neighbourhood."""
    joined = join_aggregate(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest id among them."""
    child_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_aggregate(edges, _min_neighbours(edges), "node")
    return joined.select(
        child_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("root", "node")).alias("hangs", "id"))
    return (
        endpoints.groupBy("id")
        .agg((F.max("hangs") * F.count("*")).alias("edges"))
        .filter(F.col("edges") > 1)
        .isEmpty()
    )
