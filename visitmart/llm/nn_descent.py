"""Approximate search for all vector pairs within a distance threshold, using NN-descent (Dong et al., 2011).

Every node keeps a list of its nearest known neighbours. The lists are initialised from the leaves of random-hyperplane
trees, and each round compares neighbours of neighbours. Once a round stops finding new pairs, recall is measured
against a brute-force search over a sample of nodes. If it is too low, new trees are built and the descent continues.

Nodes have a ``node`` id, a ``scope``, a ``vector`` and a ``radius``, and are only compared within their scope. A pair
is ``near`` if the distance between its L2-normalised vectors, minus both radii, is within the threshold.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitmart.functions.measures import coalesce_zero
from visitmart.llm.arrays import (
    to_list_array,
    columns_to_numpy,
    counts_to_offsets,
    row_sums,
    find_runs,
)
from visitmart.llm.batches import Columns, with_computed_columns, map_chunks
from visitmart.llm.corpus import Stage
from visitmart.llm.tiles import split_into_tiles

# Upper bound on the float32 rounding error in the distance between two unit vectors.
DISTANCE_TOLERANCE = 2e-3

_EDGE_SCHEMA = "node long, other long, distance float, near boolean"
_AUDIT_TILE_SIDE = 4096
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for the NN-descent search.

    A neighbour list holds ``neighbours`` nodes plus every near one, and is saturated once that many are near. Each
    comparison proposes a node's near neighbours and its ``proposals`` closest candidates. The search stops when a round
    adds at most a ``tolerance`` fraction of the near pairs, provided that recall on the audit sample reaches
    ``min_recall``, both overall and averaged per node. The audit samples about ``audit_share`` of the nodes, or
    ``audit_nodes`` if that is larger.
    """

    neighbours: int = 8
    proposals: int = 2
    trees: int = 12
    leaf_size: int = 256
    tolerance: float = 0.001
    audit_nodes: int = 2000
    min_recall: float = 0.98
    max_rounds: int = 20
    tile_side: int = 512
    audit_share: float = 0.02


def find_near_pairs(
    nodes: DataFrame, max_distance: float, config: NNDescentConfig, stage: Stage
) -> tuple[DataFrame, float | None]:
    """Return the near pairs found (``node``, ``other``, ``distance``), in both directions, and their estimated recall.

    Recall is averaged over the sampled nodes that have a near neighbour. If there are none, recall is None and the
    search continues until new trees also stop finding pairs.
    """
    exact_counts = stage(_sample_exact_neighbour_counts(nodes, max_distance, config))

    def compute_candidate_edges(tiles: DataFrame) -> DataFrame:
        with_vectors = tiles.join(nodes.select("node", "vector", "radius"), "node")
        return map_chunks(
            with_vectors,
            lambda batch: _propose_edges(batch, max_distance, config.proposals),
            _EDGE_SCHEMA,
            key="tile",
        )

    graph = stage(
        _merge_neighbour_lists(
            compute_candidate_edges(stage(_build_leaf_tiles(nodes, config, 0))),
            None,
            config.neighbours,
        )
    )
    stalled, recall = False, None
    for round_number in range(1, config.max_rounds + 1):
        tiles = split_into_tiles(
            stage(_build_neighbour_buckets(graph, config.neighbours, round_number)),
            ["node"],
            config.tile_side,
        )
        if stalled:
            tiles = tiles.unionByName(
                stage(_build_leaf_tiles(nodes, config, round_number))
            )
        graph = stage(
            _merge_neighbour_lists(
                compute_candidate_edges(tiles), graph, config.neighbours
            )
        )
        near_edges = graph.filter("near")
        n_pairs, n_new_pairs = near_edges.agg(F.count("*"), F.count_if("fresh")).first()
        added_trees = stalled
        stalled = n_new_pairs <= config.tolerance * n_pairs
        if stalled or round_number == config.max_rounds:
            recall, pair_recall = _compute_recall(near_edges, exact_counts)
            if stalled and (
                added_trees
                if recall is None
                else min(recall, pair_recall) >= config.min_recall
            ):
                break
    else:
        _log.warning(
            "The neighbour graph did not settle in %d rounds; its recall is %s",
            config.max_rounds,
            recall,
        )
    return graph.filter("near").select("node", "other", "distance"), recall


def quantise_nodes(nodes: DataFrame) -> DataFrame:
    """Quantise the nodes' unit vectors to int8, since every round shuffles each vector many times.

    Each radius grows by its vector's quantisation error, so no pair is lost.
    """

    def quantise_vectors(vectors: pa.Array) -> Columns:
        values = vectors.flatten().to_numpy()
        lengths = vectors.value_lengths().to_numpy()
        quantised = np.rint(127 * normalise_max_abs(values, lengths))
        errors = np.sqrt(
            row_sums((normalise_l2(quantised, lengths) - values) ** 2, lengths)
        )
        return [to_list_array(quantised.astype(np.int8), lengths), errors]

    quantised_nodes = with_computed_columns(
        nodes,
        quantise_vectors,
        "vector array<tinyint>, moved double",
        source=F.col("vector"),
    )
    return quantised_nodes.withColumn("radius", F.col("radius") + F.col("moved")).drop(
        "moved"
    )


def normalise_max_abs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Scale each vector in a flattened array so that its maximum absolute value is 1."""
    return values / np.repeat(
        np.maximum.reduceat(np.abs(values), counts_to_offsets(lengths)[:-1]), lengths
    )


def normalise_l2(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Scale each vector in a flattened array to unit L2 norm."""
    return values / np.repeat(np.sqrt(row_sums(values**2, lengths)), lengths)


def iter_matrices_by_length(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group ``vectors`` by length and yield each group's row indices and matrix."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, to_matrix(vectors.take(rows))


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def hyperplane_codes(vectors: pa.Array, n_codes: int, seed: int) -> np.ndarray:
    """Return ``n_codes`` LSH codes per vector, each made of the sign bits of 32 random projections."""
    codes = np.zeros((len(vectors), n_codes), np.int64)
    for rows, matrix in iter_matrices_by_length(vectors):
        planes = np.random.default_rng(seed).standard_normal(
            (matrix.shape[1], 32 * n_codes), np.float32
        )
        codes[rows] = np.packbits(matrix @ planes > 0, axis=1).view(">u4")
    return codes


def _build_leaf_tiles(
    nodes: DataFrame, config: NNDescentConfig, seed: int
) -> DataFrame:
    """Sort each tree's nodes by code and tile consecutive ones, so tile size stays bounded in dense regions."""

    def compute_codes(vectors: pa.Array) -> Columns:
        return [
            to_list_array(
                hyperplane_codes(vectors, config.trees, seed).ravel(),
                np.full(len(vectors), config.trees),
            )
        ]

    with_codes = with_computed_columns(
        nodes.select("node", "scope", "vector"),
        compute_codes,
        "codes array<long>",
        source=F.col("vector"),
    )
    sort_keys = ["scope", "tree", "code", F.xxhash64("node", "tree", F.lit(seed))]
    exploded = with_codes.select(
        "node", "scope", F.posexplode("codes").alias("tree", "code")
    )
    ordered = exploded.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered = ordered.withColumn("place", F.monotonically_increasing_id())
    tile_id = F.xxhash64(
        "scope", "tree", F.col("place") - F.col("place") % config.leaf_size
    )
    return numbered.select(
        tile_id.alias("tile"),
        F.lit(True).alias("probes"),
        F.lit(True).alias("indexed"),
        "node",
    )


def _build_neighbour_buckets(graph: DataFrame, k: int, round_number: int) -> DataFrame:
    """Build the candidate buckets for comparing neighbours of neighbours (the local join).

    Each node's bucket holds its nearest forward and reverse neighbours, and a pair is compared only if at least one of
    the two is new to the node. That would be cubic for long lists, so saturated nodes are grouped by a per-round
    MinHash of their neighbourhood, and each group is compared once against the union of its members' full lists.
    """
    forward = _top_k_neighbours(graph, "node", "other", k)
    reverse = _top_k_neighbours(forward, "other", "node", k)
    local_entries = forward.select("node", "other", "fresh").union(
        reverse.select("other", "node", "fresh")
    )

    min_hash = F.least(
        F.xxhash64("node", F.lit(round_number)),
        F.xxhash64("other", F.lit(round_number)),
    )
    node_stats = (
        graph.filter("near")
        .groupBy("node")
        .agg(F.count("*").alias("pairs"), F.min(min_hash).alias("circle"))
    )
    saturated = node_stats.filter(F.col("pairs") >= k)
    saturated_probes = saturated.select("circle", "node", F.lit(True))
    saturated_neighbours = graph.join(saturated, "node").select(
        "circle", "other", F.lit(False)
    )

    entries = (
        local_entries.union(saturated_probes)
        .union(saturated_neighbours)
        .toDF("bucket", "node", "probes")
    )
    return entries.groupBy("bucket", "node").agg(
        F.bool_or("probes").alias("probes"), F.lit(True).alias("indexed")
    )


def _merge_neighbour_lists(
    candidates: DataFrame, graph: DataFrame | None, k: int
) -> DataFrame:
    """Merge candidate edges into the graph, keeping near pairs in both directions plus each node's ``k`` next nearest."""
    forward = F.struct("node", "other")
    reverse = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    directions = F.when(F.col("near"), F.array(forward, reverse)).otherwise(
        F.array(forward)
    )
    edges = candidates.select(
        F.inline(directions), "distance", "near", F.lit(True).alias("fresh")
    )
    if graph is not None:
        edges = edges.unionByName(graph.withColumn("fresh", F.lit(False)))
    deduplicated = edges.groupBy("node", "other").agg(
        F.min("distance").alias("distance"),
        F.bool_or("near").alias("near"),
        F.bool_and("fresh").alias("fresh"),
    )
    return deduplicated.filter("near").unionByName(
        _top_k_neighbours(deduplicated.filter("NOT near"), "node", "other", k)
    )


def _top_k_neighbours(
    edges: DataFrame, node_col: str, neighbour_col: str, k: int
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(node_col).orderBy("distance", neighbour_col)
    )
    return edges.withColumn("place", rank).filter(F.col("place") <= k).drop("place")


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    matrix = to_matrix(vectors).astype(np.float32)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (left @ right.T), 0))


def _propose_edges(
    batch: pa.RecordBatch, max_distance: float, n_proposals: int
) -> Columns:
    tile_ids, node_ids, radii, is_probe, is_indexed = columns_to_numpy(
        batch, "tile", "node", "radius", "probes", "indexed"
    )
    vectors = batch["vector"]
    edges = [(node_ids[:0], node_ids[:0], np.empty(0, np.float32), np.empty(0, bool))]
    for start, count in zip(*find_runs(tile_ids)):
        rows = np.flatnonzero(is_probe[start : start + count])
        columns = np.flatnonzero(is_indexed[start : start + count])
        if not len(rows) or not len(columns):
            continue
        matrix = _to_unit_matrix(vectors.slice(start, count))
        distances = _distances(matrix[rows], matrix[columns])
        rows, columns = rows + start, columns + start
        not_self = rows[:, None] != columns
        distances[~not_self] = np.inf
        is_near = (
            distances
            <= max_distance + DISTANCE_TOLERANCE + radii[rows, None] + radii[columns]
        )
        kth = min(n_proposals, len(columns)) - 1
        row, column = np.nonzero(
            not_self
            & (is_near | (distances <= np.partition(distances, kth)[:, kth, None]))
        )
        edges.append(
            (
                node_ids[rows[row]],
                node_ids[columns[column]],
                distances[row, column],
                is_near[row, column],
            )
        )
    return [np.concatenate(parts) for parts in zip(*edges)]


def _sample_exact_neighbour_counts(
    nodes: DataFrame, max_distance: float, config: NNDescentConfig
) -> DataFrame:
    """Count near neighbours (``partners``) by brute force for a hash-based sample of nodes, omitting those with none."""
    n_nodes = max(nodes.count(), 1)
    sample_size = max(config.audit_nodes, math.ceil(config.audit_share * n_nodes))
    is_sampled = F.pmod(F.xxhash64("node", "scope"), F.lit(n_nodes)) < sample_size
    entries = nodes.select(
        F.col("scope").alias("bucket"),
        is_sampled.alias("probes"),
        F.lit(True).alias("indexed"),
        "node",
        "vector",
        "radius",
    )

    def count_near_neighbours(batch: pa.RecordBatch) -> Columns:
        tile_ids, node_ids, radii, is_probe, is_indexed = columns_to_numpy(
            batch, "tile", "node", "radius", "probes", "indexed"
        )
        counts = np.zeros(len(tile_ids), np.int64)
        for start, size in zip(*find_runs(tile_ids)):
            matrix = _to_unit_matrix(batch["vector"].slice(start, size))
            probe_rows, columns = (
                start + np.flatnonzero(mask[start : start + size])
                for mask in (is_probe, is_indexed)
            )
            for rows in np.array_split(probe_rows, len(probe_rows) // 256 + 1):
                distances = _distances(matrix[rows - start], matrix[columns - start])
                is_near = (
                    distances
                    <= max_distance
                    + DISTANCE_TOLERANCE
                    + radii[rows, None]
                    + radii[columns]
                )
                counts[rows] = np.count_nonzero(
                    is_near & (rows[:, None] != columns), axis=1
                )
        return [node_ids[counts > 0], counts[counts > 0]]

    partial_counts = map_chunks(
        split_into_tiles(entries, ["node"], _AUDIT_TILE_SIDE),
        count_near_neighbours,
        "node long, partners long",
        key="tile",
    )
    return partial_counts.groupBy("node").agg(F.sum("partners").alias("partners"))


def _compute_recall(
    near_edges: DataFrame, exact_counts: DataFrame
) -> tuple[float | None, float | None]:
    """Return the mean per-node recall and the overall pair recall on the audit sample."""
    counts = exact_counts.join(near_edges.groupBy("node").count(), "node", "left")
    n_found = F.least(coalesce_zero(F.col("count")), "partners")
    return tuple(
        counts.agg(
            F.avg(n_found / F.col("partners")), F.sum(n_found) / F.sum("partners")
        ).first()
    )
