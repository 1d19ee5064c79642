"""Split buckets of any size into tiles small enough for a single task to search.

Each bucket entry is flagged as ``probes``, ``indexed``, or both. Every probe is paired with every indexed entry of its
bucket in exactly one tile, so bucket sizes need no cap. Pairs are materialized only inside tasks, in small batches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.llm.arrays import columns_to_numpy
from visitmart.llm.corpus import join_aggregate

# The tile count is quadratic in bucket size. Above this many tiles per side, pruning or splitting first is cheaper.
CROWDED_TILES = 4


def split_into_tiles(
    entries: DataFrame, id_columns: list[str], tile_size: int
) -> DataFrame:
    """Replace ``bucket`` with a ``tile`` of up to roughly ``tile_size`` probes and ``tile_size`` indexed entries.

    Entries of larger buckets are replicated to every tile that needs them. Buckets that yield no pairs are dropped.
    """
    grids = entries.groupBy("bucket").agg(
        F.count("*").alias("entries"),
        F.ceil(F.count_if("probes") / tile_size).alias("height"),
        F.ceil(F.count_if("indexed") / tile_size).alias("width"),
    )
    height = F.col("height")
    width = F.col("width")
    cell = F.col("cell")
    grids_with_pairs = grids.filter((F.col("entries") > 1) & (height > 0) & (width > 0))
    row = F.pmod(F.xxhash64(*id_columns), height)
    column = F.pmod(F.xxhash64(*id_columns), width)
    row_cells = F.when(
        F.col("probes"), F.sequence(row * width, (row + 1) * width - 1)
    ).otherwise(F.array())
    column_cells = F.when(
        F.col("indexed"), F.sequence(column, height * width - 1, width)
    ).otherwise(F.array())
    entries_with_grid = join_aggregate(entries, grids_with_pairs, "bucket")
    return entries_with_grid.withColumn(
        "cell", F.explode(F.array_union(row_cells, column_cells))
    ).select(
        F.xxhash64("bucket", cell).alias("tile"),
        (F.col("probes") & (cell - cell % width == row * width)).alias("probes"),
        (F.col("indexed") & (cell % width == column)).alias("indexed"),
        *(
            name
            for name in entries.columns
            if name not in ("bucket", "probes", "indexed")
        ),
    )


def iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of (probe, indexed entry) pairs. ``batch`` must hold complete tiles in ascending order.

    Iteration ``k`` pairs every probe with the ``k``-th indexed entry of its tile, which may be the probe itself.
    """
    tile, probes, indexed = columns_to_numpy(batch, "tile", "probes", "indexed")
    probes, indexed = np.flatnonzero(probes), np.flatnonzero(indexed)
    cursor, end = (
        np.searchsorted(tile[indexed], tile[probes], side) for side in ("left", "right")
    )
    while (active := cursor < end).any():
        probes, cursor, end = probes[active], cursor[active], end[active]
        yield probes, indexed[cursor]
        cursor += 1
