"""Per-document text statistics used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from visitmart.llm.arrays import (
    factorize,
    hash_spans,
    mix64,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
)
from visitmart.llm.batches import Columns, with_computed_columns
from visitmart.llm.texts import Texts, hash_windows

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

_STATISTICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_distinct_words long, n_capitals long, n_punctuation long"
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add counts over each full text, overwriting columns with the same names. All are 0 for null or empty texts.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (the number of code points in words);
    - ``n_symbols``, ``n_capitals`` and ``n_punctuation``: characters in ``SYMBOLS``, A to Z and ASCII punctuation;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those among them that duplicate an earlier line;
    - ``n_repeat_words``: words in an 8-gram that occurs more than once in the text, including its first occurrence.
    """
    return with_computed_columns(docs, _compute_statistics, _STATISTICS_SCHEMA)


def with_word_count(docs: DataFrame) -> DataFrame:
    """Add the word count as ``size``. Null texts get 0."""

    def count_words(strings: pa.Array) -> Columns:
        texts = Texts.of(strings)
        return [texts.count_positions(texts.word_spans()[0])]

    return with_computed_columns(docs, count_words, "size long")


def _compute_statistics(strings: pa.Array) -> Columns:
    texts = Texts.of(strings)
    starts, lengths = texts.word_spans()
    n_words = texts.count_positions(starts)
    # Salt each hash with its row index so that words never match across texts in the batch.
    word_hashes = hash_spans(texts.data, starts, lengths) + mix64(
        counts_to_row_indices(n_words)
    )
    n_whitespace = texts.lengths - row_sums(lengths, n_words)
    line_hashes, n_lines = _hash_nonblank_lines(texts, starts)

    def count_characters(characters: str) -> np.ndarray:
        return texts.count_bytes(
            np.isin(np.arange(256), list(characters.encode())).take(texts.data)
        )

    return [
        n_words,
        pc.utf8_length(strings).to_numpy() - n_whitespace,
        count_characters(SYMBOLS),
        n_lines - row_sums(_is_first_occurrence(line_hashes), n_lines),
        row_sums(_in_repeated_window(word_hashes, n_words), n_words),
        n_lines,
        row_sums(_is_first_occurrence(word_hashes), n_words),
        count_characters(string.ascii_uppercase),
        count_characters(string.punctuation),
    ]


def _hash_nonblank_lines(
    texts: Texts, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(texts.data == ord("\n"))
    lengths = np.diff(ends, prepend=-1) - 1
    is_nonblank = np.diff(np.searchsorted(word_starts, ends), prepend=0) > 0
    starts = (ends - lengths)[is_nonblank]
    return hash_spans(texts.data, starts, lengths[is_nonblank]) + mix64(
        texts.owners(starts)
    ), texts.count_positions(starts)


def _is_first_occurrence(values: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(factorize(values)), prepend=-1) > 0


def _in_repeated_window(word_hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    starts = concat_ranges(
        counts_to_offsets(n_words)[:-1], np.maximum(n_words - REPEAT_WINDOW + 1, 0)
    )
    window_ids = factorize(hash_windows(word_hashes, starts, REPEAT_WINDOW))
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered
