"""Corpus-wide line deduplication, by exact match or within a small edit distance.

Near duplicates are found as in Pass-Join (Li et al., 2011). Each line is indexed under ``max_edits + 1`` disjoint
segments, so ``max_edits`` edits leave at least one intact. Each line probes the indexes for its own and slightly
shorter lengths with the few substrings that could match that segment. Lines in oversized buckets are re-segmented at
the positions where they differ. Only lines that share a bucket with another line are fetched and verified.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.llm.arrays import columns_to_numpy, mix64, counts_to_offsets
from visitmart.llm.batches import Columns, map_chunks, temp_column_name
from visitmart.llm.corpus import (
    Stage,
    join_aggregate,
    deduplicate_by_id,
    staged,
    workspace,
)
from visitmart.llm.edit_distance import within_edit_distance
from visitmart.llm.line_templates import split_buckets
from visitmart.llm.tiles import CROWDED_TILES, iter_tile_pairs, split_into_tiles

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
# Lengths that round down to the same multiple of this share an index, so most lines probe only one.
LENGTH_STEP = 8


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 24, tile_side: int = 512
) -> DataFrame:
    """Return ``doc_id``, zero-based ``line_no`` and an ``exact`` flag for every line that duplicates an earlier one.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. Blank lines are ignored.
    Two lines of at least ``min_chars`` code points are also duplicates if they are within ``max_edits`` edits;
    shorter lines must match exactly. Lines are compared against the input, so the earlier line may itself be a
    duplicate. IDs must be unique; ``drop_duplicate_lines`` ensures this.
    """
    if min_chars - min_chars % LENGTH_STEP <= max_edits:
        raise ValueError(
            f"min_chars of {min_chars} is too small for {max_edits + 1} segments"
        )
    spark, line = docs.sparkSession, F.col("line")
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    non_blank_lines = lines.filter(line.rlike(WORD_CHARACTER)).withColumn(
        "length", F.length(line)
    )
    keys = F.when(
        F.col("length") >= min_chars, _segment_keys(line, F.col("length"), max_edits)
    )
    fingerprint = [F.xxhash64(line).alias("hash"), F.hash(line).alias("check")]

    with workspace(spark) as stage:
        with workspace(spark) as stage_temp:
            hashed_lines = stage_temp(
                non_blank_lines.select(
                    "doc_id", "line_no", *fingerprint, keys.alias("keys")
                )
            )
            first_occurrence = F.min(F.struct("doc_id", "line_no", "keys")).alias(
                "first"
            )
            distinct_lines = stage_temp(
                hashed_lines.groupBy("hash", "check").agg(
                    first_occurrence, F.count("*").alias("uses")
                )
            )
            exact_duplicates = stage(
                _find_exact_duplicates(hashed_lines, distinct_lines)
            )
            entries = distinct_lines.select(
                "first.doc_id",
                "first.line_no",
                F.posexplode("first.keys").alias("at", "bucket"),
            )
            entries = (
                entries.dropna(subset="bucket")
                .withColumn("indexed", F.col("at") <= max_edits)
                .drop("at")
            )
            candidates = _build_candidate_buckets(
                entries, docs, max_edits, CROWDED_TILES * tile_side, stage_temp
            )
            tiles = stage(
                split_into_tiles(
                    candidates.withColumn("probes", F.lit(True)),
                    ["doc_id", "line_no"],
                    tile_side,
                )
            )
        near_duplicates = _find_near_duplicates(tiles, docs, max_edits)
        return staged(
            exact_duplicates.withColumn("exact", F.lit(True)).union(
                near_duplicates.withColumn("exact", F.lit(False))
            )
        )


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 24,
    counts: bool = True,
    keep_empty: bool = True,
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines``, keeping the first occurrence of each.

    With ``counts``, add ``n_lines``, ``n_exact`` and ``n_near``, overwriting any existing columns with these names.
    Null text stays null and has zero lines; text that loses all its lines becomes empty. Null and blank documents are
    kept only with ``keep_empty``. Long texts and lines are not truncated. Rows with a null ID are dropped, and rows
    that share an ID are deduplicated to the one with the greatest text. Other columns are unchanged. Empty input gives
    empty output.
    """
    unique_docs = deduplicate_by_id(
        docs.withColumn("text", F.col("text").cast("string")), "doc_id", "text"
    )
    duplicates_col = temp_column_name()
    lines_col = temp_column_name()
    summary = F.struct(
        F.collect_list("line_no").alias("numbers"), F.count_if("exact").alias("exact")
    )
    duplicates_by_doc = (
        find_duplicate_lines(unique_docs, max_edits, min_chars)
        .groupBy("doc_id")
        .agg(summary.alias(duplicates_col))
    )
    joined = unique_docs.join(
        duplicates_by_doc.hint("shuffle_hash"), "doc_id", "left"
    ).withColumn(lines_col, F.split("text", "\n"))

    duplicate_line_nos = F.col(duplicates_col)["numbers"]
    n_exact = F.col(duplicates_col)["exact"]
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines_col) - 1), duplicate_line_nos
    )
    deduplicated_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col(lines_col)[line_no]), "\n"
    )
    column_updates = {
        "text": F.when(duplicate_line_nos.isNull(), F.col("text")).otherwise(
            deduplicated_text
        )
    }
    if counts:
        metrics = {
            "n_lines": F.array_size(lines_col),
            "n_exact": n_exact,
            "n_near": F.array_size(duplicate_line_nos) - n_exact,
        }
        column_updates |= {
            name: F.coalesce(metric, F.lit(0)).cast("long")
            for name, metric in metrics.items()
        }
    cleaned = joined.withColumns(column_updates).drop(duplicates_col, lines_col)
    return (
        cleaned if keep_empty else cleaned.filter(F.col("text").rlike(WORD_CHARACTER))
    )


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Build a line's index keys followed by its additional probe keys; keys for out-of-range length indexes are null.

    Some segment ``i`` is intact with at most ``i`` edits before it and ``max_edits - i`` after it. Segments are
    therefore anchored to the nearer end of the line, and probes shift by at most the edits allowed on that side.
    """
    rounded_length = length - length % LENGTH_STEP

    def hash_segment(index_length: Column, segment: int, shift: int) -> Column:
        width = F.floor(index_length / (max_edits + 1)).cast("int")
        start = (
            segment * width
            if 2 * segment <= max_edits
            else length - (max_edits + 1 - segment) * width
        )
        return F.xxhash64(
            index_length, F.lit(segment), F.substring(line, start + shift + 1, width)
        )

    index_keys, probe_keys = [], []
    for step in range(math.ceil(max_edits / LENGTH_STEP) + 1):
        index_length = rounded_length - step * LENGTH_STEP
        in_range = index_length + LENGTH_STEP > length - max_edits
        for segment in range(max_edits + 1):
            max_shift = min(segment, max_edits - segment)
            for shift in range(-max_shift, max_shift + 1):
                (probe_keys if step or shift else index_keys).append(
                    F.when(in_range, hash_segment(index_length, segment, shift))
                )
    return F.array(*index_keys, *probe_keys)


def _find_exact_duplicates(
    hashed_lines: DataFrame, distinct_lines: DataFrame
) -> DataFrame:
    duplicate_groups = distinct_lines.filter(F.col("uses") > 1).select(
        "hash",
        "check",
        F.col("first.doc_id").alias("first_id"),
        F.col("first.line_no").alias("first_no"),
    )
    is_duplicate = (F.col("doc_id") != F.col("first_id")) | (
        F.col("line_no") != F.col("first_no")
    )
    return (
        hashed_lines.join(duplicate_groups.hint("shuffle_hash"), ["hash", "check"])
        .filter(is_duplicate)
        .select("doc_id", "line_no")
    )


def _build_candidate_buckets(
    entries: DataFrame,
    docs: DataFrame,
    max_edits: int,
    max_bucket_size: int,
    stage: Stage,
) -> DataFrame:
    """Drop singleton buckets and split buckets with more than ``max_bucket_size`` entries."""
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    candidates = stage(join_aggregate(entries, bucket_sizes, "bucket"))
    small, oversized = (
        candidates.filter(condition).drop("size")
        for condition in (
            F.col("size") <= max_bucket_size,
            F.col("size") > max_bucket_size,
        )
    )
    if oversized.isEmpty():
        return small
    oversized_by_doc = stage(_group_by_document(oversized))
    lines = stage(_with_lines(oversized_by_doc, docs))
    return small.unionByName(stage(split_buckets(lines, max_edits)))


def _group_by_document(entries: DataFrame) -> DataFrame:
    return entries.groupBy("doc_id").agg(
        F.collect_list(F.struct(*entries.drop("doc_id").columns)).alias("entries")
    )


def _with_lines(entries_by_doc: DataFrame, docs: DataFrame) -> DataFrame:
    """Explode each document's ``entries`` and add their ``line``, splitting each text only once."""
    joined = docs.select("doc_id", "text").join(entries_by_doc, "doc_id")
    split_docs = joined.select(
        "doc_id", "entries", F.split("text", "\n").alias("lines")
    )
    exploded = split_docs.select("doc_id", "lines", F.inline("entries")).withColumn(
        "line", F.get("lines", "line_no")
    )
    return exploded.drop("lines")


def _find_near_duplicates(
    tiles: DataFrame, docs: DataFrame, max_edits: int
) -> DataFrame:
    lines = _with_lines(_group_by_document(tiles).hint("shuffle_hash"), docs)
    return map_chunks(
        lines,
        lambda batch: _verify_candidates(batch, max_edits),
        "doc_id long, line_no int",
        key="tile",
    ).distinct()


def _verify_candidates(batch: pa.RecordBatch, max_edits: int) -> Columns:
    """Return lines within ``max_edits`` of an earlier line in the same tile, stopping at each line's first match."""
    doc_ids, line_nos = columns_to_numpy(batch, "doc_id", "line_no")
    lines = batch["line"].to_pylist()
    parities = _bigram_parities(lines)
    is_duplicate = np.zeros(len(lines), bool)
    for left, right in iter_tile_pairs(batch):
        is_candidate = (
            np.bitwise_count(parities[left] ^ parities[right]) <= 4 * max_edits
        ) & (left != right)
        left = left[is_candidate]
        right = right[is_candidate]
        order = np.select(
            [doc_ids[left] > doc_ids[right], doc_ids[left] < doc_ids[right]],
            [1, -1],
            line_nos[left] - line_nos[right],
        )
        later, earlier = np.where(order > 0, [left, right], [right, left])
        needs_check = (order != 0) & ~is_duplicate[later]
        for row, earlier_row in zip(
            later[needs_check].tolist(), earlier[needs_check].tolist()
        ):
            is_duplicate[row] = is_duplicate[row] or within_edit_distance(
                lines[row], lines[earlier_row], max_edits
            )
    return [doc_ids[is_duplicate], line_nos[is_duplicate]]


def _bigram_parities(lines: list[str]) -> np.ndarray:
    """Compute a 64-bit parity signature of each line's hashed character bigrams. One edit flips at most four bits."""
    code_points = np.frombuffer(
        "\n".join(["", *lines, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    bits = np.uint64(1) << (mix64(code_points[:-1] << 32 | code_points[1:]) >> 58)
    return np.bitwise_xor.reduceat(
        bits, counts_to_offsets([len(line) + 1 for line in lines])[:-1]
    )
