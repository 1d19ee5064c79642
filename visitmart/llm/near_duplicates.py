"""Group near-duplicate documents using LSH banding on DartMinHash signatures of their word shingles.

Exact duplicates are collapsed first. Each member of an LSH bucket is then compared with the bucket's pivot, the member
with the most bucket collisions, so a large group of near duplicates costs one comparison per document. If a bucket
still has several groups, members outside the largest are compared with all others in tiles, and an exact bound filters
out dissimilar pairs. Buckets inflated by boilerplate are first pruned of documents with too much unique text to match
any other. Every candidate pair is verified against the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    columns_to_numpy,
    factorize,
    mix64,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
    find_runs,
)
from visitmart.llm.batches import (
    Columns,
    with_computed_columns,
    map_chunks,
    text_column,
)
from visitmart.llm.components import connected_components
from visitmart.llm.corpus import (
    Stage,
    join_aggregate,
    deduplicate_by_id,
    staged,
    workspace,
)
from visitmart.llm.dart_minhash import WeightedSets, compute_signatures
from visitmart.llm.texts import Texts, hash_windows
from visitmart.llm.tiles import CROWDED_TILES, split_into_tiles

_PAIR_SCHEMA = "doc_id long, other_id long"
_SIMILARITY_TOLERANCE = 1e-12
# Exceeds the floating-point error of a weight fraction, regardless of summation order.
_SHARE_TOLERANCE = 1e-7


def sublinear(counts: np.ndarray) -> np.ndarray:
    """Apply sublinear term-frequency scaling, so repeated shingles weigh more without dominating the text."""
    return 1 + np.log(counts)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection by weighted Jaccard similarity of lowercased word shingles.

    ``weighting`` maps shingle counts to positive weights. With the default bands, the false negative rate for a pair
    at ``threshold`` is about 1 in 10,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighting: Callable[[np.ndarray], np.ndarray] = sublinear
    bands: int = 25
    band_rows: int = 5

    def shingles(self, texts: pa.Array) -> WeightedSets:
        words, n_words = Texts.of(pc.utf8_lower(texts)).words()
        widths = np.minimum(n_words, self.shingle_words)
        counts = np.where(n_words > 0, n_words - widths + 1, 0)
        doc_indices = counts_to_row_indices(counts)
        hashes = hash_windows(
            words,
            concat_ranges(counts_to_offsets(n_words)[:-1], counts),
            widths[doc_indices],
        )
        ids = factorize(hashes + mix64(doc_indices))
        frequencies = np.bincount(ids)
        representatives = np.empty(len(frequencies), np.int64)
        representatives[ids] = np.arange(len(ids))
        return WeightedSets(
            len(texts),
            doc_indices[representatives],
            hashes[representatives],
            self.weighting(frequencies).astype(float),
        )

    def sketch(self, texts: pa.Array) -> Columns:
        """Return each text's distinct shingle count, weighted-set fingerprint and LSH band keys."""
        sets = self.shingles(texts)
        sizes = np.bincount(sets.owners, minlength=sets.count)
        fingerprints = row_sums(
            mix64(sets.elements + sets.weights.view(np.uint64)), sizes
        )
        band_keys = (
            compute_signatures(sets, self.bands * self.band_rows)
            .reshape(-1, self.band_rows)
            .sum(axis=1)
        )
        return [
            sizes,
            fingerprints.view(np.int64),
            to_list_array(band_keys.view(np.int64), np.full(sets.count, self.bands)),
        ]

    def outline(self, texts: pa.Array) -> Columns:
        """Return each text's total and minimum shingle weight, and a parity bitmap of at least 8 bits per shingle.

        The Hamming distance of two bitmaps is a lower bound on the number of differing shingles (Sandes et al., 2020).
        """
        sets = self.shingles(texts)
        min_weights = np.full(sets.count, np.inf)
        np.minimum.at(min_weights, sets.owners, sets.weights)
        widths = 1 << np.frexp(np.bincount(sets.owners, minlength=sets.count) // 8)[1]
        hashes = mix64(sets.elements)
        bitmaps = np.zeros(widths.sum(), np.uint64)
        positions = (
            counts_to_offsets(widths)[sets.owners]
            + hashes.view(np.int64) % widths[sets.owners]
        )
        np.bitwise_xor.at(bitmaps, positions, np.uint64(1) << (hashes >> 58))
        return [
            sets.totals(),
            min_weights,
            to_binary_array(bitmaps.view(np.uint8), 8 * widths),
        ]

    def similarities(self, texts: pa.Array, other_texts: pa.Array) -> np.ndarray:
        """Compute the exact row-wise weighted Jaccard similarity of ``texts`` and ``other_texts``."""
        left = self.shingles(texts)
        right = self.shingles(other_texts)
        ids = factorize(
            np.concatenate(
                [side.elements + mix64(side.owners) for side in (left, right)]
            )
        )
        left_indices = ids[len(left.owners) :]
        is_shared = left_indices < len(left.owners)
        min_weights = np.minimum(
            left.weights[left_indices[is_shared]], right.weights[is_shared]
        )
        intersection = np.bincount(right.owners[is_shared], min_weights, right.count)
        return intersection / (left.totals() + right.totals() - intersection)


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig(), tile_side: int = 512
) -> DataFrame:
    """Return each ``doc_id``, its ``group_id`` (the smallest id in its connected component) and a ``kept`` flag.

    A document is kept if its id is the group id. A text shorter than one shingle is treated as a single shingle, and
    long texts are not truncated. Null and empty texts match nothing and are kept. Rows with a null id are dropped, and
    duplicate ids resolve to the greatest text. Other columns are ignored, and an empty input produces no rows.
    """
    texts = deduplicate_by_id(docs.select("doc_id", text_column()), "doc_id", "text")
    with workspace(docs.sparkSession) as stage:
        sketch_schema = "shingles long, fingerprint long, keys array<long>"
        sketches = stage(
            with_computed_columns(texts, config.sketch, sketch_schema, 1 << 18).drop(
                "text"
            )
        )
        exact_duplicates = stage(
            _find_exact_duplicates(sketches.filter(F.col("shingles") > 0))
        )
        originals = sketches.filter(F.col("shingles") > 0).join(
            exact_duplicates, "doc_id", "left_anti"
        )
        components = _cluster_candidates(
            originals, texts, config, tile_side, stage
        ).toDF("original", "root")

        with_original = sketches.join(exact_duplicates, "doc_id", "left").withColumn(
            "original", F.coalesce("original", "doc_id")
        )
        group_id = F.coalesce("root", "original").alias("group_id")
        groups = staged(
            with_original.join(components, "original", "left").select(
                "doc_id", group_id
            )
        )
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each group, unchanged. See ``group_near_duplicates`` for edge cases."""
    unique_docs = deduplicate_by_id(docs, "doc_id", "text")
    return unique_docs.join(
        group_near_duplicates(unique_docs, config).filter("NOT kept").select("doc_id"),
        "doc_id",
        "left_anti",
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate to its ``original``, the smallest id with the same weighted shingles."""
    keyed = sketches.select("doc_id", "fingerprint", F.col("keys")[0].alias("key"))
    originals = keyed.groupBy("fingerprint", "key").agg(
        F.min("doc_id").alias("original")
    )
    joined = join_aggregate(keyed, originals, ["fingerprint", "key"])
    return joined.filter(F.col("doc_id") != F.col("original")).select(
        "doc_id", "original"
    )


def _cluster_candidates(
    sketches: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    tile_side: int,
    stage: Stage,
) -> DataFrame:
    """Compute the connected components of the verified matches between documents that share an LSH bucket."""
    entries = sketches.select("doc_id", F.explode("keys").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = stage(join_aggregate(entries, bucket_sizes, "bucket"))
    collision_counts = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    pivot = F.max_by("doc_id", F.struct("company", F.bitwise_not("doc_id"))).alias(
        "pivot"
    )
    members = stage(
        join_aggregate(
            members,
            members.join(collision_counts, "doc_id").groupBy("bucket").agg(pivot),
            "bucket",
        )
    )
    candidate_texts = stage(
        texts.join(
            members.select("doc_id").distinct().hint("shuffle_hash"),
            "doc_id",
            "left_semi",
        )
    )

    non_pivots = members.filter(F.col("doc_id") != F.col("pivot"))
    pivot_pairs = non_pivots.select(
        "doc_id", F.col("pivot").alias("other_id")
    ).distinct()
    components = connected_components(
        _verify_pairs(pivot_pairs, candidate_texts, config), stage
    )

    cross_group_pairs = find_cross_group_candidates(
        non_pivots, components, candidate_texts, config, tile_side, stage
    )
    cross_group_edges = stage(_verify_pairs(cross_group_pairs, candidate_texts, config))
    return (
        components
        if cross_group_edges.isEmpty()
        else connected_components(components.union(cross_group_edges), stage)
    )


def find_cross_group_candidates(
    non_pivots: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    tile_side: int,
    stage: Stage,
) -> DataFrame:
    """Return pairs of documents from different groups that share a bucket and pass the bitmap filter."""
    grouped = non_pivots.join(components.toDF("doc_id", "root"), "doc_id", "left")
    grouped = grouped.select(
        "bucket", "doc_id", F.coalesce("root", "doc_id").alias("root")
    )
    group_sizes = grouped.groupBy("bucket", "root").count().groupBy("bucket")
    n_outside_largest = (F.sum("count") - F.max("count")).alias("outsiders")
    largest_groups = group_sizes.agg(
        F.max_by("root", F.struct("count", "root")).alias("largest"), n_outside_largest
    )
    mixed_buckets = join_aggregate(
        grouped, largest_groups.filter(F.col("outsiders") > 0), "bucket"
    )
    flag_cols = {
        "asks": F.col("root") != F.col("largest"),
        "crowded": F.col("outsiders") > CROWDED_TILES * tile_side,
    }
    entries = stage(mixed_buckets.withColumns(flag_cols).drop("largest", "outsiders"))
    if not (large_buckets := entries.filter("crowded")).isEmpty():
        entries = entries.filter("NOT crowded").unionByName(
            _prune_large_buckets(large_buckets, texts, config, stage)
        )
    entries = entries.withColumns({"probes": F.col("asks"), "indexed": F.lit(True)})

    bitmaps = with_computed_columns(
        texts, config.outline, "weight double, lightest double, parities binary"
    ).drop("text")
    tiles = split_into_tiles(entries, ["doc_id"], tile_side).join(bitmaps, "doc_id")
    return map_chunks(
        tiles,
        lambda batch: _find_candidate_pairs(batch, config.threshold),
        _PAIR_SCHEMA,
        key="tile",
    ).distinct()


def _prune_large_buckets(
    large_buckets: DataFrame, texts: DataFrame, config: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Drop entries of large buckets that cannot match. Every matching pair keeps at least one probe (``asks``).

    A pair can reach similarity ``t`` only if both share at least a fraction ``t`` of their weight with other groups,
    and one shares at least ``2t / (1 + t)``. Entries that meet the stricter bound become the bucket's probes if they
    are fewer than the entries outside its largest group.
    """
    shared_fraction = F.col("share") + _SHARE_TOLERANCE
    threshold = config.threshold
    members = stage(
        texts.join(large_buckets.select("doc_id", "root").distinct(), "doc_id")
    )
    eligible = stage(
        _shared_weight_fractions(members, config).filter(shared_fraction >= threshold)
    )
    entries = stage(
        large_buckets.join(eligible, "doc_id").withColumn(
            "plain", shared_fraction >= 2 * threshold / (1 + threshold)
        )
    )
    probe_strategies = entries.groupBy("bucket").agg(
        (F.count_if("plain") < F.count_if("asks")).alias("few_plain")
    )
    is_probe = F.when(F.col("few_plain"), F.col("plain")).otherwise(F.col("asks"))
    return stage(
        join_aggregate(entries, probe_strategies, "bucket")
        .withColumn("asks", is_probe)
        .select(*large_buckets.columns)
    )


def _shared_weight_fractions(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute ``share``, the fraction of each document's weight in shingles that also occur under another ``root``."""

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        sets = config.shingles(batch["text"])
        ids, roots = columns_to_numpy(batch, "doc_id", "root")
        return [
            ids[sets.owners],
            roots[sets.owners],
            sets.elements.view(np.int64),
            sets.weights,
        ]

    shingles = map_chunks(
        members,
        explode_shingles,
        "doc_id long, root long, shingle long, weight double",
        1 << 18,
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("root") != F.max("root")).alias("common"))
        .filter("common")
    )
    shared_fraction = F.sum(
        F.when(F.col("common"), F.col("weight")).otherwise(0)
    ) / F.sum("weight")
    return (
        join_aggregate(shingles, shared_shingles, "shingle", "left")
        .groupBy("doc_id")
        .agg(shared_fraction.alias("share"))
    )


def _find_candidate_pairs(batch: pa.RecordBatch, threshold: float) -> Columns:
    tile, probes, indexed = columns_to_numpy(batch, "tile", "probes", "indexed")
    ids, roots, is_bucket_probe, weights, min_weights = columns_to_numpy(
        batch, "doc_id", "root", "asks", "weight", "lightest"
    )
    distance_budget = weights * (
        (1 - threshold) / (1 + threshold) + _SIMILARITY_TOLERANCE
    )
    pairs = []
    for start, count in zip(*find_runs(tile)):
        rows = np.arange(start, start + count)
        bitmaps = [
            np.frombuffer(bits, np.uint64)
            for bits in batch["parities"].slice(start, count).to_pylist()
        ]
        width = min(map(len, bitmaps))
        folded_bitmaps = np.stack(
            [np.bitwise_xor.reduce(bits.reshape(-1, width)) for bits in bitmaps]
        )
        for probe in rows[probes[rows]]:
            candidates = rows[
                indexed[rows]
                & np.where(
                    is_bucket_probe[rows],
                    roots[rows] < roots[probe],
                    roots[rows] != roots[probe],
                )
            ]
            hamming_distances = np.bitwise_count(
                folded_bitmaps[candidates - start] ^ folded_bitmaps[probe - start]
            ).sum(axis=1)
            within_bound = (
                hamming_distances
                * np.minimum(min_weights[candidates], min_weights[probe])
                <= distance_budget[candidates] + distance_budget[probe]
            )
            pairs += [
                (ids[probe], other_id) for other_id in ids[candidates[within_bound]]
            ]
    return list(np.array(pairs, np.int64).reshape(-1, 2).T)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def filter_similar_pairs(batch: pa.RecordBatch) -> Columns:
        is_similar = (
            config.similarities(batch["text"], batch["other_text"])
            >= config.threshold - _SIMILARITY_TOLERANCE
        )
        return [
            batch["doc_id"].filter(is_similar),
            batch["other_id"].filter(is_similar),
        ]

    with_texts = pairs.join(texts, "doc_id").join(
        texts.toDF("other_id", "other_text"), "other_id"
    )
    return map_chunks(with_texts, filter_similar_pairs, _PAIR_SCHEMA)
