"""Collapse each dense cluster of near-identical unit vectors into one node to avoid enumerating its pairs.

Every vector falls into one cell in each of several hyperplane partitions and is assigned to the densest of those
cells, so a cluster split by one partition is kept intact by another. Vectors near the centroid of a dense cell become
one node with a radius, and the rest are retried in the next pass. Any remaining vectors become singleton nodes, so
collapsing affects only the cost of a search, not the pairs it has to find.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitmart.llm.arrays import to_list_array, find_runs
from visitmart.llm.batches import Columns, with_computed_columns, map_chunks
from visitmart.llm.corpus import Stage, join_aggregate
from visitmart.llm.nn_descent import hyperplane_codes, to_matrix

_PARTITIONS = 8
_HYPERPLANES = 24
_PASSES = 4


def collapse_dense_cells(
    vectors: DataFrame, max_radius: float, min_cell_size: int, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes, each identified by its smallest member id, and the mapping from vector to ``node``.

    ``vectors`` has ``vec_id``, ``scope`` and ``unit``. A cell is dense if it has at least ``min_cell_size`` vectors of
    one scope. Each node has a ``scope``, a unit ``vector``, a member count ``size``, and a ``radius`` of at most
    ``max_radius`` that covers all its members.
    """
    results, remaining = [], vectors
    for seed in range(_PASSES):
        assigned = stage(
            remaining.join(
                _assign_densest_cells(remaining, min_cell_size, seed), "vec_id", "left"
            )
        )
        cell_vectors = assigned.filter(F.col("cell").isNotNull())
        if cell_vectors.isEmpty():
            break
        with_distance = stage(
            _with_centroid_distance(
                cell_vectors,
                _estimate_centroids(cell_vectors, 2 * max_radius, min_cell_size),
            )
        )
        results += [
            _to_singleton_nodes(assigned.filter(F.col("cell").isNull())),
            _collapse_cells(with_distance.filter(F.col("gap") <= max_radius)),
        ]
        remaining = with_distance.filter(F.col("gap") > max_radius).select(
            *vectors.columns
        )
        if remaining.count() < min_cell_size:
            break
    nodes, members = (
        reduce(DataFrame.unionByName, dfs)
        for dfs in zip(*results, _to_singleton_nodes(remaining))
    )
    return nodes, members


def _assign_densest_cells(
    vectors: DataFrame, min_cell_size: int, seed: int
) -> DataFrame:
    """Return the densest ``cell`` for each vector that falls in a dense cell, without shuffling the vector data."""

    def compute_codes(unit_vectors: pa.Array) -> Columns:
        codes = hyperplane_codes(unit_vectors, _PARTITIONS, seed) % (1 << _HYPERPLANES)
        return [to_list_array(codes.ravel(), np.full(len(unit_vectors), _PARTITIONS))]

    with_codes = with_computed_columns(
        vectors, compute_codes, "codes array<long>", source=F.col("unit")
    )
    exploded = with_codes.select(
        "vec_id", "scope", F.posexplode("codes").alias("partition", "code")
    )
    candidates = exploded.select(
        "vec_id", F.xxhash64("scope", "partition", "code").alias("cell")
    )
    dense_cells = (
        candidates.groupBy("cell").count().filter(F.col("count") >= min_cell_size)
    )
    densest_cell = F.max_by("cell", F.struct("count", "cell")).alias("cell")
    return (
        join_aggregate(candidates, dense_cells, "cell")
        .groupBy("vec_id")
        .agg(densest_cell)
    )


def _estimate_centroids(
    cell_vectors: DataFrame, radius: float, sample_size: int
) -> DataFrame:
    """Estimate each cell's centroid (``middle``) as the normalised mean of a sample's densest ball of ``radius``."""

    def compute_centroids(batch: pa.RecordBatch) -> Columns:
        starts, counts = find_runs(batch["cell"].to_numpy())
        centroids = []
        for start, count in zip(starts, counts):
            matrix = to_matrix(batch["unit"].slice(start, count))
            # Require a non-negative cosine to the ball's centre so the vectors cannot sum to zero.
            is_neighbour = (matrix @ matrix.T >= max(1 - radius**2 / 2, 0)) | np.eye(
                count, dtype=bool
            )
            vector_sum = matrix[is_neighbour[is_neighbour.sum(axis=1).argmax()]].sum(
                axis=0
            )
            centroids.append(vector_sum / np.linalg.norm(vector_sum))
        return [batch["cell"].take(starts), pa.array(centroids)]

    row_number = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.xxhash64("vec_id"))
    )
    sample = cell_vectors.select("cell", "unit", row_number.alias("place")).filter(
        F.col("place") <= sample_size
    )
    return map_chunks(
        sample, compute_centroids, "cell long, middle array<double>", key="cell"
    )


def _with_centroid_distance(cell_vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    squared_diffs = F.zip_with("unit", "middle", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return join_aggregate(cell_vectors, centroids, "cell").withColumn("gap", distance)


def _collapse_cells(inliers: DataFrame) -> tuple[DataFrame, DataFrame]:
    cells = inliers.groupBy("cell", "scope").agg(
        F.min("vec_id").cast("long").alias("node"),
        F.first("middle").alias("vector"),
        F.max("gap").alias("radius"),
        F.count("*").alias("size"),
    )
    members = join_aggregate(inliers, cells.select("cell", "node"), "cell")
    return cells.drop("cell"), members.select("vec_id", "node", "unit")


def _to_singleton_nodes(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    members = vectors.withColumn("node", F.col("vec_id").cast("long"))
    node_cols = {
        "vector": F.col("unit"),
        "radius": F.lit(0.0),
        "size": F.lit(1).cast("long"),
    }
    return members.withColumns(node_cols).select(
        "node", "scope", *node_cols
    ), members.select("vec_id", "node", "unit")
