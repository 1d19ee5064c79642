"""A batch of texts stored in one byte array, for vectorized tokenization and hashing."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visitmart.llm.arrays import get_string_buffers, hash_spans, mix64


class Texts(NamedTuple):
    """Concatenated texts, each terminated by a line feed. Text ``i`` starts at offset ``bounds[i]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        return cls(
            *get_string_buffers(
                pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
            )
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes, excluding the trailing line feed."""
        return np.diff(self.bounds) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def count_positions(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions in each text. ``positions`` must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return self.count_positions(np.flatnonzero(mask))

    def translated(self, table: np.ndarray) -> "Texts":
        """Return the texts with every byte mapped through the lookup ``table``."""
        return self._replace(data=table.take(self.data))

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and byte length of every whitespace-delimited word."""
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        return boundaries[::2], boundaries[1::2] - boundaries[::2]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every word and the word count of each text."""
        starts, lengths = self.word_spans()
        return hash_spans(self.data, starts, lengths), self.count_positions(starts)


def make_translation_table(keep: Callable[[str], bool]) -> np.ndarray:
    """Build a byte lookup table that maps ASCII characters rejected by ``keep`` to spaces."""
    return np.array(
        [code if code > 0x7F or keep(chr(code)) else 0x20 for code in range(256)],
        np.uint8,
    )


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute an order-sensitive hash of the n-gram of ``widths`` words at each index in ``starts``."""
    hashes = word_hashes[starts]
    for offset in range(1, np.max(widths, initial=0)):
        hashes = np.where(
            offset < widths,
            mix64(hashes) + word_hashes.take(starts + offset, mode="clip"),
            hashes,
        )
    return hashes
