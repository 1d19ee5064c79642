"""Exact substring deduplication across a corpus, using suffix arrays (Lee et al., 2022).

A corpus-wide suffix array cannot be built partition by partition, but it is not needed. Texts are split into fragments
such that equal windows have equal anchors. Fragments with a unique anchor cannot be duplicates. The rest are shuffled
by anchor, and each task builds the Burrows-Wheeler transform and LCP array of its collection column by column.

Skewed anchors are salted to split their fragments across tasks. The first occurrences within each split are then
reprocessed, this time anchored on the full window content, until no group is split.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.llm import fragments
from visitmart.llm.arrays import to_binary_array, to_list_array, counts_to_row_indices
from visitmart.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    to_record_batch,
    cluster_by_key,
    map_chunks,
    iter_chunks,
)
from visitmart.llm.collection_bwt import build_bwt
from visitmart.llm.corpus import join_aggregate, deduplicate_by_id, staged, workspace
from visitmart.llm.spool import Spool
from visitmart.llm.texts import Texts
from visitmart.session import get_shared_folder
from visitmart.sources import files

_PIECE_WINDOWS = 1 << 16
_PILE_BYTES = 3 << 17
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, max_group: int = 4096
) -> DataFrame:
    """Remove every window of ``length`` UTF-8 bytes that also occurs earlier, ordered by ``doc_id`` and then position.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``, and the ``kept`` bytes, which may end
    mid-character. Windows never cross documents, may overlap, and are matched against the original input. No task gets
    much more than ``max_group`` fragments per anchor; this affects performance but not the result.

    Null texts are treated as empty, and very long texts are searched in full, one segment at a time. Rows with a null
    id are dropped, and duplicate ids resolve to the greatest text. Other columns are ignored, and empty input gives
    empty output.
    """
    if length < fragments.SYMBOL_BYTES:
        raise ValueError(f"length must be at least {fragments.SYMBOL_BYTES}")
    content = (
        F.coalesce(F.col("text").cast("string"), F.lit(""))
        .cast("binary")
        .alias("bytes")
    )
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), content), "doc_id", "bytes"
    )
    duplicate_spans = F.collect_list(
        F.struct(
            F.col("base").alias("start"), (F.col("windows") + length - 1).alias("size")
        )
    )
    spans_by_doc = (
        _find_repeated_windows(texts, length, max_group)
        .groupBy("doc_id")
        .agg(duplicate_spans.alias("covered"))
    )
    return map_chunks(
        texts.join(spans_by_doc.hint("shuffle_hash"), "doc_id", "left"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _find_repeated_windows(texts: DataFrame, length: int, max_group: int) -> DataFrame:
    """Return runs of windows that also occur earlier, as ``doc_id``, start offset ``base`` and number of ``windows``."""
    spark = texts.sparkSession
    n_bytes = F.octet_length("bytes")
    segment_starts = F.explode(
        F.sequence(F.lit(0), n_bytes - length, F.lit(_PIECE_WINDOWS))
    )
    segment_bytes = F.substring(
        "bytes", F.col("base") + 1, F.lit(_PIECE_WINDOWS + length - 1)
    )
    segments = (
        texts.filter(n_bytes >= length)
        .withColumn("base", segment_starts)
        .withColumn("bytes", segment_bytes)
    )
    runs = map_chunks(
        segments,
        lambda slab: fragments.build_anchored_runs(slab, length),
        fragments.RUN_SCHEMA,
        1 << 18,
    )

    duplicates = []
    while not duplicates or not segments.isEmpty():
        with workspace(spark) as stage:
            with workspace(spark) as stage_temp:
                candidate_runs = stage(
                    _group_candidate_runs(stage_temp(runs), max_group)
                )
            window_results = _classify_fragment_windows(
                stage(_extract_fragments(candidate_runs, segments, length)), length
            )
        duplicates.append(window_results.filter("repeated"))
        segments = window_results.filter("NOT repeated").select(
            "doc_id", "base", "bytes"
        )
        runs = map_chunks(
            segments,
            lambda slab: fragments.build_single_window_runs(slab, length),
            fragments.RUN_SCHEMA,
            1 << 16,
        )
    return reduce(DataFrame.union, duplicates).select("doc_id", "base", "windows")


def _group_candidate_runs(runs: DataFrame, max_group: int) -> DataFrame:
    """Keep the runs whose anchor occurs more than once, salted into groups of at most roughly ``max_group``."""
    repeated_anchors = (
        runs.groupBy("anchor").agg(F.count("*").alias("uses")).filter(F.col("uses") > 1)
    )
    n_splits = F.ceil(F.col("uses") / max_group)
    salted_key = F.xxhash64(
        "anchor",
        F.pmod(F.xxhash64("doc_id", F.col("base") + F.col("offset")), n_splits),
    )
    joined = join_aggregate(runs, repeated_anchors, "anchor")
    return joined.withColumns({"group": salted_key, "split": n_splits > 1}).drop(
        "anchor", "uses"
    )


def _extract_fragments(runs: DataFrame, segments: DataFrame, length: int) -> DataFrame:
    content = F.substring(
        "bytes", F.col("offset") + 1, F.col("windows") + length - 1
    ).alias("bytes")
    joined = segments.join(runs.hint("shuffle_hash"), ["doc_id", "base"])
    return joined.select(
        "group",
        "split",
        "doc_id",
        (F.col("base") + F.col("offset")).alias("base"),
        "lead",
        content,
    )


def _classify_fragment_windows(fragments_df: DataFrame, length: int) -> DataFrame:
    """Classify all fragment windows, building one BWT per task from chunks that never split a group."""
    spark = fragments_df.sparkSession
    schema = ddl_to_arrow_schema(fragments.WINDOW_RESULT_SCHEMA)

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with Spool(iter_chunks(batches, _PILE_BYTES, "group"), spill_folder) as chunks:
            bwt_blocks = build_bwt(map(fragments.pile_text, chunks), spill_folder)
            for bwt_block, chunk in zip(bwt_blocks, chunks, strict=True):
                yield to_record_batch(
                    fragments.classify_windows(chunk, bwt_block, length), schema
                )

    with files.temporary_folder(
        spark, get_shared_folder(spark), "columns"
    ) as spill_folder:
        return staged(
            cluster_by_key(fragments_df, "group").mapInArrow(
                classify_partition, fragments.WINDOW_RESULT_SCHEMA
            )
        )


def _remove_spans(slab: pa.RecordBatch) -> Columns:
    texts = Texts.of(slab["bytes"])
    duplicate_spans = slab["covered"].flatten()
    rows = counts_to_row_indices(
        slab["covered"].value_lengths().fill_null(0).to_numpy()
    )
    starts = texts.bounds[rows] + duplicate_spans.field("start").to_numpy()
    coverage = np.zeros(len(texts.data), np.int32)
    np.add.at(coverage, starts, np.int32(1))
    np.add.at(coverage, starts + duplicate_spans.field("size").to_numpy(), np.int32(-1))
    is_removed = np.cumsum(coverage, out=coverage) > 0

    boundaries = np.flatnonzero(np.diff(is_removed, prepend=False))
    rows = texts.owners(boundaries[::2])
    starts = boundaries[::2] - texts.bounds[rows]
    ends = boundaries[1::2] - texts.bounds[rows]
    spans = to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        texts.count_positions(boundaries[::2]),
    )
    n_removed = np.bincount(rows, ends - starts, slab.num_rows).astype(np.int64)
    is_removed[texts.bounds[1:] - 1] = True
    return [
        slab["doc_id"],
        texts.lengths,
        n_removed,
        spans,
        to_binary_array(texts.data[~is_removed], texts.lengths - n_removed),
    ]
