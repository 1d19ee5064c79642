"""Near-duplicate detection for embeddings: connected components of an NN-descent graph with a cosine threshold.

Large groups of duplicates would dominate the graph with their pairs, so each dense cluster of vectors is collapsed
into a single node with a radius. The triangle inequality resolves most node pairs for all their members at once, and
the members of the remaining pairs are compared exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.functions.measures import coalesce_zero
from visitmart.llm.arrays import to_list_array, columns_to_numpy, find_runs
from visitmart.llm.batches import Columns, with_computed_columns, map_chunks
from visitmart.llm.components import connected_components
from visitmart.llm.corpus import join_aggregate, deduplicate_by_id, staged, workspace
from visitmart.llm.crowds import collapse_dense_cells
from visitmart.llm.nn_descent import (
    DISTANCE_TOLERANCE,
    NNDescentConfig,
    quantise_nodes,
    to_matrix,
    find_near_pairs,
    normalise_l2,
    normalise_max_abs,
)
from visitmart.llm.tiles import split_into_tiles


def link_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    descent: NNDescentConfig = NNDescentConfig(),
    crowd: int = 64,
) -> DataFrame:
    """Link ``embedding`` vectors that share a ``label`` and have a cosine similarity of at least ``min_cosine``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component), ``kept`` (whether the row has
    that id) and the search's ``audited_recall`` (null if the audit found no pairs). Similarity is computed in double
    precision; the threshold is inclusive and no link falls below it. Pairs within a cluster of at least ``crowd``
    vectors are counted rather than enumerated.

    A vector has no links if it is null, empty or zero, contains a null or non-finite value, or has a null label.
    Vectors of different dimensions are never linked. Rows with a null id are dropped, and the greatest row is kept for
    each duplicate id. Other columns are ignored, and empty input gives empty output.
    """
    typed = embeddings.select(
        "vec_id", F.col("embedding").cast("array<double>"), "label"
    )
    deduplicated = deduplicate_by_id(typed, "vec_id", "embedding", "label")
    max_distance = math.sqrt(2 - 2 * min_cosine)
    with workspace(embeddings.sparkSession) as stage:
        # A radius just under half the distance threshold guarantees that all members of a node link to each other.
        nodes, members = collapse_dense_cells(
            stage(_to_unit_vectors(deduplicated)), 0.499 * max_distance, crowd, stage
        )
        nodes = stage(quantise_nodes(nodes))
        candidates, recall = find_near_pairs(nodes, max_distance, descent, stage)
        sizes = nodes.select("node", "size", "radius")
        is_certain = (
            F.col("distance") + F.col("radius") + F.col("other_radius")
            <= max_distance - DISTANCE_TOLERANCE
        )
        pairs = candidates.join(sizes, "node").join(
            sizes.toDF("other", "other_size", "other_radius"), "other"
        )
        pairs = stage(
            pairs.select(
                "node", "other", "size", "other_size", is_certain.alias("sure")
            )
        )
        borderline_pairs = pairs.filter(
            "NOT sure AND (size > other_size OR size = other_size AND node < other)"
        )
        verified_links = stage(
            _count_member_links(
                borderline_pairs, members, min_cosine, descent.tile_side
            )
        )

        edges = (
            pairs.filter("sure")
            .select("node", "other")
            .union(verified_links.select("node", "other"))
        )
        node_link_counts = (
            pairs.filter("sure").groupBy("node").agg(F.sum("other_size").alias("whole"))
        )
        member_link_counts = verified_links.groupBy("vec_id").agg(
            F.sum("links").alias("single")
        )
        node_stats = sizes.join(node_link_counts, "node", "left").join(
            connected_components(edges, stage), "node", "left"
        )
        member_stats = join_aggregate(members, node_stats, "node").join(
            member_link_counts, "vec_id", "left"
        )
        component_id = F.coalesce("root", "node", "vec_id").cast("long")
        return staged(
            deduplicated.select("vec_id")
            .join(member_stats, "vec_id", "left")
            .select(
                "vec_id",
                (
                    coalesce_zero(F.col("size") - 1)
                    + coalesce_zero(F.col("whole"))
                    + coalesce_zero(F.col("single"))
                ).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
                F.lit(recall).cast("double").alias("audited_recall"),
            )
        )


def _to_unit_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the valid vectors, L2-normalised, with a ``scope`` blocking key hashed from label and dimension."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_rows = embeddings.filter(
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    with_scope = valid_rows.withColumn(
        "scope", F.xxhash64("label", F.array_size("embedding"))
    )
    normalised = with_computed_columns(
        with_scope, _normalise, "unit array<double>", source=F.col("embedding")
    )
    return normalised.select("vec_id", "scope", "unit")


def _normalise(vectors: pa.Array) -> Columns:
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    # Apply max-abs scaling first so that squaring extreme values does not overflow or underflow.
    return [
        to_list_array(
            normalise_l2(normalise_max_abs(values, lengths), lengths), lengths
        )
    ]


def _count_member_links(
    pairs: DataFrame, members: DataFrame, min_cosine: float, tile_side: int
) -> DataFrame:
    """Count each member's ``links`` to the opposite node's members, for node pairs near the distance threshold.

    ``node`` is the larger node of each pair. Its members are compared against all paired nodes together rather than
    once per pair, and their output rows have ``other`` set to their own node.
    """
    sides = pairs.select("node", "other").union(
        pairs.select("node").distinct().withColumn("other", F.col("node"))
    )
    entries = sides.join(
        members.withColumnRenamed("node", "other"), "other"
    ).withColumns(
        {
            "bucket": F.col("node"),
            "probes": F.col("node") != F.col("other"),
            "indexed": F.col("node") == F.col("other"),
        }
    )

    def count_links(batch: pa.RecordBatch) -> Columns:
        tile_ids, probes = columns_to_numpy(batch, "tile", "probes")
        link_counts = np.zeros(len(tile_ids), np.int64)
        for start, count in zip(*find_runs(tile_ids)):
            matrix = to_matrix(batch["unit"].slice(start, count))
            is_probe = probes[start : start + count]
            is_linked = matrix[is_probe] @ matrix[~is_probe].T >= min_cosine
            tile_link_counts = link_counts[start : start + count]
            tile_link_counts[is_probe], tile_link_counts[~is_probe] = is_linked.sum(
                axis=1
            ), is_linked.sum(axis=0)
        return [batch["node"], batch["other"], batch["vec_id"], link_counts]

    schema = "node long, other long, vec_id long, links long"
    return map_chunks(
        split_into_tiles(entries, ["vec_id"], tile_side),
        count_links,
        schema,
        key="tile",
    ).filter(F.col("links") > 0)
