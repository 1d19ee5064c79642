"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element's hash seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane. A dart hits a
weighted set if it lies below the weight of its element. Every dart maps to one signature coordinate, which keeps the
hit with the minimum rank. The probability that two sets agree in a coordinate then equals their weighted Jaccard
similarity. Only low-ranked darts can be the minimum, so a signature of ``k`` coordinates costs about ``k log k`` darts
plus one per element, rather than ``k`` per element.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from visitmart.llm.arrays import mix64, counts_to_row_indices, concat_ranges

# CDF of the Poisson distribution with mean 1, scaled to the 64-bit hash range.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(14)]) * 2.0**64
).astype(np.uint64)
# Number of bits of a dart's hash used for its weight. The remaining bits determine its rank.
_WEIGHT_BITS = 24


class WeightedSets(NamedTuple):
    """The distinct 64-bit elements of ``count`` sets, each with its set index (``owners``) and a positive weight."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owners, self.weights, self.count)


def compute_signatures(sets: WeightedSets, n_hashes: int) -> np.ndarray:
    """Return ``n_hashes`` hashes per set, independent of the other sets. An empty set's signature is meaningless."""
    min_ranks = np.full((sets.count, n_hashes), np.inf)
    rank_limits = n_hashes * (math.log(n_hashes) + 2) / sets.totals()[sets.owners]
    pending = np.arange(len(sets.owners))
    while len(pending):
        for items, darts, ranks in _iter_dart_hits(sets, rank_limits, pending):
            coordinates = (mix64(darts) % n_hashes).astype(np.int64)
            np.minimum.at(
                min_ranks.ravel(), sets.owners[items] * n_hashes + coordinates, ranks
            )
        pending = np.flatnonzero(np.isinf(min_ranks).any(axis=1)[sets.owners])
        rank_limits *= 2
    return mix64(min_ranks.view(np.uint64))


def _iter_dart_hits(
    sets: WeightedSets, rank_limits: np.ndarray, items: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the darts that hit ``items`` below their rank limits, from regions that double in weight and in rank."""
    for weight_level in itertools.count():
        active_items = items = items[sets.weights[items] > 2**weight_level - 1]
        if not len(items):
            return
        for rank_level in itertools.count():
            active_items = active_items[rank_limits[active_items] > 2**rank_level - 1]
            if not len(active_items):
                break
            yield _dart_hits_in_region(
                sets, rank_limits, active_items, weight_level, rank_level
            )


def _dart_hits_in_region(
    sets: WeightedSets,
    rank_limits: np.ndarray,
    items: np.ndarray,
    weight_level: int,
    rank_level: int,
) -> tuple[np.ndarray, ...]:
    """Return each hit's item, hash and rank in a grid of unit-area cells, seeding only cells within the limits."""
    cell_height = 2.0 ** (rank_level - weight_level)
    start_rank = 2**rank_level - 1
    widths = np.minimum(
        (sets.weights[items] - (2**weight_level - 1)) * cell_height, 2**rank_level
    )
    heights = np.minimum(
        (rank_limits[items] - start_rank) / cell_height, 2**weight_level
    )
    column_counts = np.ceil(widths).astype(np.int64)
    cell_counts = column_counts * np.ceil(heights).astype(np.int64)

    cell_to_item = counts_to_row_indices(cell_counts)
    row, column = np.divmod(concat_ranges(0, cell_counts), column_counts[cell_to_item])
    region_hashes = mix64(sets.elements[items] + (weight_level << 8 | rank_level))
    seeds = mix64(region_hashes[cell_to_item] + (row << 32 | column).view(np.uint64))

    dart_counts = _POISSON_CDF.searchsorted(seeds)
    dart_to_cell = counts_to_row_indices(dart_counts)
    darts = mix64(seeds[dart_to_cell] + concat_ranges(1, dart_counts).view(np.uint64))
    x = column[dart_to_cell] + (darts & (1 << _WEIGHT_BITS) - 1) * 2.0**-_WEIGHT_BITS
    y = row[dart_to_cell] + (darts >> _WEIGHT_BITS) * 2.0 ** (_WEIGHT_BITS - 64)
    dart_to_item = cell_to_item[dart_to_cell]
    hits = np.flatnonzero((x < widths[dart_to_item]) & (y < heights[dart_to_item]))
    return items[dart_to_item[hits]], darts[hits], start_rank + cell_height * y[hits]
