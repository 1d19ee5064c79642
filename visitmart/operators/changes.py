"""Merge incoming rows with existing data using a union and a single aggregation, which avoids skewed joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.functions.keys import all_of, is_in_null_safe
from visitmart.operators.joins import broadcast_if_small, collect_if_small

MAX_LISTED_PLACES = 2_000
MAX_BROADCAST_KEYS = 2_000_000


def prune_by_layout(
    existing: DataFrame, rows: DataFrame, layout_cols: Sequence[str]
) -> DataFrame:
    """Filter ``existing`` to the ``layout_cols`` values in ``rows``. Matching is null-safe and may keep extra rows.

    ``layout_cols`` are the partition or sort columns of the existing files. Their values are pushed down to the
    scan as filters, or applied with a semi join if there are too many to collect.
    """
    layout_values = rows.select(*layout_cols).distinct()
    collected = collect_if_small(layout_values, MAX_LISTED_PLACES)
    if collected is not None:
        return existing.filter(
            all_of(
                is_in_null_safe(name, {row[name] for row in collected})
                for name in layout_cols
            )
        )
    hashes = broadcast_if_small(
        layout_values.select(F.xxhash64(*layout_cols).alias("place_hash"))
    )
    return existing.join(
        hashes, F.xxhash64(*layout_cols) == F.col("place_hash"), "left_semi"
    )


def prefilter_by_keys(
    existing: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    layout_cols: Sequence[str],
) -> DataFrame:
    """Filter ``existing``, before any shuffle, to the candidates that may match ``rows`` on ``keys``.

    Applies ``prune_by_layout``, then a broadcast semi join on the key hashes (eight bytes each). If the batch is
    too large to broadcast, only layout pruning is applied.
    """
    pruned = prune_by_layout(existing, rows, layout_cols)
    if rows.count() > MAX_BROADCAST_KEYS:
        return pruned
    hashes = F.broadcast(rows.select(F.xxhash64(*keys).alias("key_hash")))
    return pruned.join(hashes, F.xxhash64(*keys) == F.col("key_hash"), "left_semi")


def find_new_keys(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``rows`` that are not in ``existing``, with the minimum of every other column.

    Key comparison is null-safe. A single aggregation replaces a distinct and an anti join: it shuffles
    once, and duplicate keys are combined map-side.
    """
    min_values = [F.min(name).alias(name) for name in rows.columns if name not in keys]
    existing_keys = existing.select(*keys, F.lit(True).alias("seen"))
    return (
        rows.withColumn("seen", F.lit(False))
        .unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.bool_or("seen").alias("seen"), *min_values)
        .filter(~F.col("seen"))
        .drop("seen")
    )


def merge_aggregates(
    existing: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Merge ``delta`` with ``existing`` by key, taking the maximum of the ``maxima`` columns and summing the rest."""
    aggs = [
        (F.max if name in maxima else F.sum)(name).alias(name)
        for name in delta.columns
        if name not in keys
    ]
    return existing.select(*delta.columns).union(delta).groupBy(*keys).agg(*aggs)
