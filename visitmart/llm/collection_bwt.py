"""Column-wise construction of the Burrows-Wheeler transform (BWT), suffix array and LCP array of a string collection.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Working from right to left, each iteration extends
every string's suffix by one symbol and inserts it at the row given by the last-to-first (LF) mapping. A large
collection is passed as independent partitions (``Pile``). Each iteration streams them in order from one file to the
next, keeping only one in memory.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from visitmart.llm.spool import Spool

MARKER = 0


class Pile(NamedTuple):
    """A partition of strings of positive symbols, with the suffixes inserted so far in sorted order.

    ``text`` has a ``MARKER`` before and after every string. For each suffix, ``suffixes`` holds its position in the
    text, ``bwt`` the preceding symbol, and ``lcp`` the length of its longest common prefix with the previous row. Ties
    are broken by string order. ``newest`` holds the row of the longest suffix of each unfinished string.
    """

    text: np.ndarray
    suffixes: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray
    newest: np.ndarray

    @classmethod
    def start(cls, text: np.ndarray) -> "Pile":
        """Initialise with the empty suffixes, using the narrowest dtypes to keep files small and enable radix sort."""
        text = text.astype(np.min_scalar_type(text.max()))
        markers = np.flatnonzero(text == MARKER)
        ends = markers[1:].astype(np.min_scalar_type(len(text)))
        lcp = np.zeros(len(ends), np.min_scalar_type(np.diff(markers).max()))
        return cls(
            text, ends, text[ends - 1], lcp, np.flatnonzero(text[ends - 1] != MARKER)
        )

    def with_next_column(self) -> "Pile":
        """Insert the next longer suffix of every unfinished string."""
        if not len(self.newest):
            return self
        n_strings = np.count_nonzero(self.text == MARKER) - 1
        # The k-th non-empty suffix is a BWT symbol followed by the suffix in row ``source_rows[k]``.
        source_rows = self.bwt.argsort(kind="stable")[n_strings - len(self.newest) :]
        is_newest = np.zeros(len(self.bwt), bool)
        is_newest[self.newest] = True
        new_idx = np.flatnonzero(is_newest.take(source_rows))
        new_rows = n_strings + new_idx
        positions = self.suffixes[source_rows[new_idx]] - 1
        is_existing = np.ones(n_strings + len(source_rows), bool)
        is_existing[new_rows] = False

        def merge(existing: np.ndarray, inserted: np.ndarray | int) -> np.ndarray:
            column = np.empty(len(is_existing), existing.dtype)
            column[is_existing], column[new_rows] = existing, inserted
            return column

        lcp = merge(self.lcp, 0)
        changed_idx = np.concatenate(
            [
                new_idx[new_idx > 0],
                new_idx[np.diff(new_idx, append=len(source_rows)) > 1] + 1,
            ]
        )
        prev_rows = source_rows[changed_idx - 1]
        curr_rows = source_rows[changed_idx]
        matches = np.flatnonzero(self.bwt[prev_rows] == self.bwt[curr_rows])
        lcp[n_strings + changed_idx[matches]] = 1 + _range_minima(
            self.lcp, prev_rows[matches] + 1, curr_rows[matches] + 1
        )
        symbols = self.text[positions - 1]
        return Pile(
            self.text,
            merge(self.suffixes, positions),
            merge(self.bwt, symbols),
            lcp,
            new_rows[symbols != MARKER],
        )


def build_bwt(texts: Iterable[np.ndarray], spill_dir: str) -> Iterator[Pile]:
    """Return the completed ``Pile`` for each text, in order, spilling each iteration to a file in ``spill_dir``."""
    has_unfinished = True

    def run_iteration(piles: Iterable[Pile]) -> Iterator[pa.RecordBatch]:
        nonlocal has_unfinished
        has_unfinished = False
        for pile in piles:
            pile = pile.with_next_column()
            has_unfinished |= len(pile.newest) > 0
            yield pa.record_batch(
                [pa.ListArray.from_arrays([0, len(array)], array) for array in pile],
                list(Pile._fields),
            )

    piles = map(Pile.start, texts)
    while has_unfinished:
        piles = _read_and_close(Spool(run_iteration(piles), spill_dir))
    return piles


def _read_and_close(spool: Spool) -> Iterator[Pile]:
    with spool:
        for batch in spool:
            yield Pile(*(column.values.to_numpy() for column in batch.columns))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]``, using a sparse table of power-of-two ranges."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        count = len(values) - (1 << level) + 1
        np.minimum(
            table[level - 1, :count],
            table[level - 1, half : half + count],
            out=table[level, :count],
        )
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])
