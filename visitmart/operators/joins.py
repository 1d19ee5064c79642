"""Helpers for joins where one side is usually small. Each checks its size and falls back above a threshold.

The planner cannot estimate that a large census aggregates to about fifty states. Without these helpers, it
would shuffle every arrival record by state code before learning the actual size.
"""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from visitmart.functions.measures import coalesce_zero

MAX_IN_LIST_VALUES = 1_000
MAX_BROADCAST_BYTES = 16 << 20
BLOCK_ROWS = 10_000


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``limit``. Fetches at most ``limit + 1`` rows."""
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def filter_by_membership(
    df: DataFrame, allowed_values: DataFrame, limit: int = MAX_IN_LIST_VALUES
) -> DataFrame:
    """Keep rows matching ``allowed_values``, whose single column names the column to filter. Nulls never match.

    Up to ``limit`` values become an IN filter that is pushed down to the scan. Longer lists use a semi join.
    """
    (column,) = allowed_values.columns
    distinct_values = allowed_values.dropna().distinct()
    collected_rows = collect_if_small(distinct_values, limit)
    if collected_rows is None:
        return df.join(distinct_values, column, "left_semi")
    return df.filter(F.col(column).isin(sorted(value for (value,) in collected_rows)))


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the lookup table is at most ``max_bytes`` as JSON, else return it unchanged."""
    (size_bytes,) = lookup.agg(
        coalesce_zero(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()
    return F.broadcast(lookup) if size_bytes <= max_bytes else lookup


def attach_array_column(
    df: DataFrame, items: DataFrame, column_name: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Attach ``items`` to every row as an array of structs, or null if ``items`` is empty.

    More than ``block_rows`` items are hashed into blocks of about that size. Each row is then repeated
    once per block, so that no task has to hold the whole list.
    """
    num_blocks = max(1, math.ceil(items.count() / block_rows))
    item_arrays = items.groupBy(
        F.pmod(F.hash(*items.columns), F.lit(num_blocks)).alias("block")
    ).agg(F.collect_list(F.struct(*items.columns)).alias(column_name))
    replicated = df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    return replicated.join(item_arrays, "block", "left").drop("block")
