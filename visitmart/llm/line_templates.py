"""Re-segment templated lines, such as log messages and bylines, to reduce bucket skew.

Equal-width segments of such lines are mostly boilerplate, so the lines all hash to one bucket and would be compared
pairwise. However, any ``max_edits + 1`` disjoint segments find every pair within ``max_edits`` edits. An oversized
bucket therefore gets its own segment boundaries for each line length, chosen to spread the variable content evenly
across segments. Boundaries affect only the cost of the search, not its results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitmart.llm.arrays import find_runs
from visitmart.llm.batches import Columns, map_chunks
from visitmart.llm.corpus import join_aggregate

# Number of lines sampled per bucket and length to estimate which positions vary.
_SAMPLE_SIZE = 32


def split_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split buckets so each line still shares one with every indexed line within ``max_edits`` that is not longer.

    ``entries`` and the result have ``doc_id``, ``line_no``, ``bucket`` and ``indexed``; ``entries`` also has ``line``.
    """
    length_diff = F.col("surplus")
    boundaries = F.col("cuts")
    entries_by_length = entries.withColumn(
        "surplus", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    ).withColumns(
        {
            "layout": F.xxhash64("bucket", F.length("line") - length_diff),
            "indexed": F.col("indexed") & (length_diff == 0),
        }
    )
    probes = []
    for segment in range(max_edits + 1):
        # Some segment is intact with ``segment`` edits before it and the remaining edits after, which bounds its shift.
        for shift in range(-segment, segment + 1):
            segment_text = F.substring(
                "line",
                boundaries[segment] + shift + 1,
                boundaries[segment + 1] - boundaries[segment],
            )
            bucket = F.xxhash64("layout", F.lit(segment), segment_text).alias("bucket")
            indexed = (F.col("indexed") & F.lit(shift == 0)).alias("indexed")
            probes.append(
                F.when(
                    F.abs(length_diff - shift) <= max_edits - segment,
                    F.struct(bucket, indexed),
                )
            )
    with_layouts = join_aggregate(
        entries_by_length,
        _compute_segment_layouts(entries_by_length.filter("indexed"), max_edits + 1),
        "layout",
    )
    return with_layouts.select(
        "doc_id", "line_no", F.inline(F.array_compact(F.array(*probes)))
    )


def _compute_segment_layouts(lines: DataFrame, num_segments: int) -> DataFrame:
    """Compute the segment boundaries (``cuts``) of each ``layout``, from 0 to its line length."""

    def compute_boundaries(batch: pa.RecordBatch) -> Columns:
        starts, counts = find_runs(batch["layout"].to_numpy())
        groups = (
            batch["line"].slice(start, count).to_pylist()
            for start, count in zip(starts, counts)
        )
        return [
            batch["layout"].take(starts),
            pa.array([_entropy_balanced_cuts(group, num_segments) for group in groups]),
        ]

    sample_rank = F.row_number().over(
        Window.partitionBy("layout").orderBy(F.xxhash64("line"))
    )
    sampled_lines = lines.select("layout", "line", sample_rank.alias("place")).filter(
        F.col("place") <= _SAMPLE_SIZE
    )
    return map_chunks(
        sampled_lines, compute_boundaries, "layout long, cuts array<int>", key="layout"
    )


def _entropy_balanced_cuts(lines: list[str], num_segments: int) -> list[int]:
    """Return boundaries that split equal-length lines into segments of roughly equal entropy.

    The entropy of a position is estimated as the log of the number of distinct characters at that position.
    """
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").reshape(
        len(lines), -1
    )
    entropy = np.log1p(
        np.count_nonzero(np.diff(np.sort(code_points, axis=0), axis=0), axis=0)
    )
    inner_boundaries = (entropy.cumsum() - entropy / 2).searchsorted(
        entropy.sum() * np.arange(1, num_segments) / num_segments
    )
    return [0, *inner_boundaries.tolist(), len(entropy)]
