"""Mix sources to target weights, interleaved so that any contiguous range of the output approximates those weights.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into blocks
with a fixed word count. Slot ``i`` of the schedule is assigned to the source whose cumulative weight interval contains
the ``i``-th van der Corput point, and a source's ``k``-th slot gets its ``k``-th block.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitmart.functions.measures import coalesce_zero
from visitmart.llm.batches import temp_column_name
from visitmart.llm.corpus import deduplicate_by_id, staged
from visitmart.llm.text_statistics import with_word_count

_POINTS_PER_CELL = 256


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of sources.

    - ``documents``: ``doc_id``, ``source`` and ``size`` in words, with the ``source_size`` and the source's ``target``.
    - ``segments``: each row places ``words`` words of ``doc_id``, starting at ``first_word``, at word offset
      ``position`` of block ``slot``, for that source's ``epoch``. Slots define the training order and may have gaps.
    """

    documents: DataFrame
    segments: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with each one's sampled word count (``taken``, including repeats) and ``first_slot``."""
        usage = self.segments.groupBy("doc_id").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.documents.join(usage, "doc_id", "left").fillna({"taken": 0})

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` unchanged, once per time it is sampled. Partial copies round half up."""
        copies_col = temp_column_name()
        copy_counts = self.taken().select(
            "doc_id",
            F.round(F.try_divide("taken", "size")).cast("int").alias(copies_col),
        )
        sampled = deduplicate_by_id(docs, "doc_id", "text", "source").join(
            copy_counts.filter(F.col(copies_col) > 0), "doc_id"
        )
        return sampled.withColumn(
            copies_col, F.explode(F.sequence(F.lit(1), copies_col))
        ).drop(copies_col)


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Build an expression that maps each source to its weight, defaulting to 0 for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(source), weight)
        for source, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Build an expression that assigns ``weights`` round-robin to the sources, ordered by name with null last."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_no") % len(weights)
    ]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, allocated to the sources by ``weight``.

    ``weight`` is an expression over ``source``, ``source_no`` and ``source_size``. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed by weight. Every source meets its target to
    the nearest word, and the result depends on ``seed`` but not on how the input is partitioned.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled; long texts span
    multiple blocks. Rows with a null id are dropped and the rest are deduplicated by id. Shuffle ties are broken by id.
    Other columns are ignored, and an empty input produces an empty mix.
    """
    unique_docs = deduplicate_by_id(
        docs.select("doc_id", F.col("source").cast("string"), "text"),
        "doc_id",
        "text",
        "source",
    )
    doc_sizes = staged(with_word_count(unique_docs).drop("text"))
    sources = staged(
        _allocate_targets(doc_sizes, weight, share, max_epochs).withColumnRenamed(
            "source", "name"
        )
    )
    documents = doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))
    blocks = _split_into_blocks(documents, doc_sizes.count(), block_words, seed)
    segments = blocks.join(
        _schedule_blocks(sources, block_words), ["source_no", "block"]
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        segments.select(
            "slot", "position", "source", "epoch", "doc_id", "first_word", "words"
        ),
    )


def _allocate_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Allocate word targets by water-filling: every source gets the same words per unit weight, up to its cap."""
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    )
    weighted = numbered.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )

    cap = max_epochs * F.col("source_size")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source_no"
    )
    preceding_caps = F.sum(cap).over(saturation_window) - cap
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(saturation_window)
        + F.col("weight")
    )
    # Words per unit weight if only the preceding sources were capped. It rises while they actually are, then falls.
    level = F.try_divide(
        share * F.sum("source_size").over(global_window) - preceding_caps,
        remaining_weight,
    )
    with_level = weighted.withColumn("level", F.when(F.col("weight") > 0, level))
    target = F.least(
        cap.cast("double"),
        F.col("weight") * coalesce_zero(F.max("level").over(global_window)),
    )
    return with_level.withColumn("target", target).withColumn(
        "quota", F.round("target").cast("long")
    )


def _split_into_blocks(
    documents: DataFrame, n_docs: int, block_words: int, seed: int
) -> DataFrame:
    """Return the document segments in each block of each source's word stream, reshuffling documents every epoch."""
    epochs = F.sequence(
        F.lit(0), _integer_divide(F.col("quota") - 1, F.col("source_size"))
    )
    doc_epochs = documents.filter(
        (F.col("size") > 0) & (F.col("quota") > 0)
    ).withColumn("epoch", F.explode(epochs))
    sort_key = F.xxhash64("doc_id", "epoch", F.lit(seed))
    bucketed = doc_epochs.withColumn(
        "part", F.pmod(sort_key, F.lit(math.isqrt(n_docs) + 1))
    )
    with_offsets = _with_prefix_sum(
        bucketed, ["source_no", "epoch"], [sort_key, F.col("doc_id")], F.col("size")
    )

    start = F.col("epoch") * F.col("source_size") + F.col("before")
    end = F.least(start + F.col("size"), "quota")
    spanned_blocks = F.sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest(start, block_start)
    segment_cols = {
        "position": segment_start - block_start,
        "first_word": segment_start - start,
        "words": F.least(end, block_start + block_words) - segment_start,
    }
    return (
        with_offsets.filter(start < F.col("quota"))
        .withColumn("block", F.explode(spanned_blocks))
        .withColumns(segment_cols)
    )


def _schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``slot`` to each block of each source.

    The first ``2 ** bits`` van der Corput points, scaled by ``2 ** bits``, form a bit-reversal permutation. Each
    integer occurs once, so a source weighted by its number of blocks gets exactly that many slots.
    """
    n_blocks = _integer_divide(F.col("quota") + block_words - 1, block_words)
    end = F.sum(n_blocks).over(Window.orderBy("source_no"))
    intervals = sources.filter(n_blocks > 0).select(
        "source_no", (end - n_blocks).alias("low"), (end - 1).alias("high")
    )
    cells = F.sequence(
        _integer_divide(F.col("low"), _POINTS_PER_CELL),
        _integer_divide(F.col("high"), _POINTS_PER_CELL),
    )

    bits = max(
        sources.agg(coalesce_zero(F.sum(n_blocks))).first()[0] - 1, 1
    ).bit_length()
    point = sum(
        F.shiftleft(F.getbit("slot", F.lit(bit)).cast("long"), bits - 1 - bit)
        for bit in range(bits)
    )
    points = (
        sources.sparkSession.range(1 << bits).toDF("slot").withColumn("point", point)
    )
    slots = (
        points.withColumn("cell", _integer_divide(F.col("point"), _POINTS_PER_CELL))
        .join(intervals.withColumn("cell", F.explode(cells)), "cell")
        .filter(F.col("point").between(F.col("low"), F.col("high")))
        .select("source_no", "slot", F.shiftright("slot", bits // 2).alias("part"))
    )
    ranked = _with_prefix_sum(slots, ["source_no"], [F.col("slot")], F.lit(1))
    return ranked.select("source_no", F.col("before").alias("block"), "slot")


def _with_prefix_sum(
    df: DataFrame, group_cols: list[str], order_cols: list[Column], value: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per group, ordered by ``part`` and then ``order_cols``.

    One window runs within each part and another over the per-part totals, so no window partition holds a whole group.
    """
    totals = df.groupBy(*group_cols, "part").agg(F.sum(value).alias("total"))
    part_offset = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("part")
    ) - F.col("total")
    offset_in_part = (
        F.sum(value).over(Window.partitionBy(*group_cols, "part").orderBy(*order_cols))
        - value
    )
    joined = df.join(
        totals.select(*group_cols, "part", part_offset.alias("before")),
        [*group_cols, "part"],
    )
    return joined.withColumn("before", F.col("before") + offset_in_part)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
