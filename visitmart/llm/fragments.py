"""Split texts into fragments that co-locate identical byte windows, then find the duplicates with a suffix array.

A window's anchor is its minimizer, the leftmost substring with the lowest hash (Roberts et al., 2004), so identical
windows have the same anchor at the same offset. A fragment is a run of windows that share an anchor. Its bytes are
packed into 8-byte symbols aligned to the anchor, which reduces the number of BWT columns and keeps the suffix array
sparse.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from visitmart.llm.arrays import (
    LOW_BYTE_MASKS,
    to_binary_array,
    get_string_buffers,
    columns_to_numpy,
    factorize,
    hash_spans,
    counts_to_offsets,
    sliding_integers,
    counts_to_row_indices,
    concat_ranges,
    find_runs,
)
from visitmart.llm.batches import Columns
from visitmart.llm.collection_bwt import MARKER, Pile
from visitmart.llm.texts import Texts

SYMBOL_BYTES = 8
RUN_SCHEMA = "anchor long, doc_id long, base int, offset int, windows int, lead byte"
WINDOW_RESULT_SCHEMA = (
    "doc_id long, base int, windows int, repeated boolean, bytes binary"
)


def build_anchored_runs(chunks: pa.RecordBatch, window_size: int) -> Columns:
    """Return each text chunk's runs of windows sharing an anchor. ``lead`` padding bytes align a symbol to it."""
    texts = Texts.of(chunks["bytes"])
    hashes = _mix_bits(sliding_integers(texts.data, "<u4"))
    anchor_size = 4
    while 2 * anchor_size <= window_size // 3:
        hashes = _mix_bits(hashes[:-anchor_size] * 31 + hashes[anchor_size:])
        anchor_size = 2 * anchor_size
    n_candidates = window_size - anchor_size + 1
    min_hashes, span = hashes, 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step

    is_run_start = np.zeros(len(min_hashes), bool)
    is_run_start[1:] = (min_hashes[1:] < min_hashes[:-1]) | (
        hashes[: len(min_hashes) - 1] == min_hashes[:-1]
    )
    is_run_start[texts.bounds[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    chunk_idx = texts.owners(starts)
    counts = np.minimum(
        np.diff(starts, append=len(min_hashes)),
        texts.bounds[chunk_idx + 1] - window_size - starts,
    )
    starts = starts[counts > 0]
    chunk_idx = chunk_idx[counts > 0]
    counts = counts[counts > 0]
    anchor_offsets = sliding_window_view(hashes, n_candidates)[starts].argmin(axis=1)
    anchors = hash_spans(
        texts.data, starts + anchor_offsets, np.full(len(starts), anchor_size)
    )
    return _build_run_columns(
        chunks,
        anchors,
        chunk_idx,
        starts - texts.bounds[chunk_idx],
        counts,
        -anchor_offsets % SYMBOL_BYTES,
    )


def build_single_window_runs(chunks: pa.RecordBatch, window_size: int) -> Columns:
    """Return one run per window, using the hash of the whole window as its anchor."""
    data, bounds = get_string_buffers(chunks["bytes"])
    counts = np.diff(bounds) - window_size + 1
    chunk_idx = counts_to_row_indices(counts)
    offsets = concat_ranges(0, counts)
    anchors = hash_spans(
        data, bounds[chunk_idx] + offsets, np.full(len(chunk_idx), window_size)
    )
    return _build_run_columns(
        chunks,
        anchors,
        chunk_idx,
        offsets,
        np.ones_like(chunk_idx),
        np.zeros_like(chunk_idx),
    )


def pile_text(fragments: pa.RecordBatch) -> np.ndarray:
    """Encode the fragments as marker-delimited strings of symbol ranks."""
    symbols, markers = _pack_symbols(fragments)
    symbol_ids = factorize(symbols)
    alphabet = np.empty(symbol_ids.max() + 1, np.uint64)
    alphabet[symbol_ids] = symbols
    ranks = np.empty(len(alphabet), np.int64)
    ranks[alphabet.argsort()] = np.arange(1, len(alphabet) + 1)
    text = ranks[symbol_ids]
    text[markers] = MARKER
    return text


def classify_windows(
    fragments: pa.RecordBatch, pile: Pile, window_size: int
) -> Columns:
    """Return runs of windows that occur earlier in ``pile``, plus unresolved runs of split groups with their bytes."""
    doc_ids, bases, is_split = columns_to_numpy(fragments, "doc_id", "base", "split")
    data, bounds = get_string_buffers(fragments["bytes"])
    window_counts = np.diff(bounds) - window_size + 1
    is_repeated = _repeated_window_mask(fragments, pile, window_counts, window_size)
    fragment_idx = counts_to_row_indices(window_counts)

    starts, counts = find_runs(fragment_idx, is_repeated)
    output_mask = is_repeated[starts] | is_split[fragment_idx[starts]]
    starts = starts[output_mask]
    counts = counts[output_mask]
    fragment_idx = fragment_idx[starts]
    is_repeated = is_repeated[starts]
    offsets = starts - counts_to_offsets(window_counts)[fragment_idx]
    sizes = np.where(is_repeated, 0, counts + window_size - 1)
    unresolved_bytes = to_binary_array(
        data[concat_ranges(bounds[fragment_idx] + offsets, sizes)], sizes
    )
    return [
        doc_ids[fragment_idx],
        bases[fragment_idx] + offsets,
        counts,
        is_repeated,
        unresolved_bytes,
    ]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values * np.uint32(0x9E3779B1)
    mixed ^= mixed >> 15
    return mixed


def _build_run_columns(
    chunks: pa.RecordBatch,
    anchors: np.ndarray,
    chunk_idx: np.ndarray,
    *position_cols: np.ndarray
) -> Columns:
    return [
        anchors.view(np.int64),
        chunks["doc_id"].take(chunk_idx),
        chunks["base"].take(chunk_idx),
        *position_cols,
    ]


def _pack_symbols(fragments: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-padded big-endian symbols of all fragments and the positions of the markers between them."""
    data, bounds = get_string_buffers(fragments["bytes"])
    sizes = np.diff(bounds)
    left_padding = fragments["lead"].to_numpy()
    markers = counts_to_offsets(
        (left_padding + sizes + SYMBOL_BYTES - 1) // SYMBOL_BYTES + 1
    )
    starts = (markers[:-1] + 1) * SYMBOL_BYTES + left_padding
    padded = np.zeros((markers[-1] + 1) * SYMBOL_BYTES, np.uint8)
    segment_lengths = np.diff(
        np.column_stack([starts, starts + sizes]).ravel(), prepend=0, append=len(padded)
    )
    padded[np.repeat(np.arange(len(segment_lengths)) % 2 == 1, segment_lengths)] = data
    return padded.view(">u8").astype(np.uint64), markers


def _repeated_window_mask(
    fragments: pa.RecordBatch, pile: Pile, window_counts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask over the windows of all fragments, marking those that duplicate an earlier window.

    A window starts up to seven bytes before a suffix. Two windows are equal if their suffixes lie in the same LCP
    interval with a long enough common prefix, and the symbols preceding those suffixes end in the same bytes.
    """
    doc_ids, bases, left_padding = columns_to_numpy(fragments, "doc_id", "base", "lead")
    symbols, markers = _pack_symbols(fragments)
    positions = pile.suffixes.astype(np.int64)
    lcp_symbols = pile.lcp.astype(np.int64)
    diff_bits = (
        symbols[np.roll(positions, 1) + lcp_symbols] ^ symbols[positions + lcp_symbols]
    )
    lcp_bytes = SYMBOL_BYTES * (lcp_symbols + 1) - LOW_BYTE_MASKS.searchsorted(
        diff_bits
    )

    fragment_idx = counts_to_row_indices(np.diff(markers))[positions - 1]
    offsets = (positions - markers[fragment_idx] - 1) * SYMBOL_BYTES - left_padding[
        fragment_idx
    ]
    rows = np.flatnonzero(
        (offsets >= 0) & (offsets < window_counts[fragment_idx] + SYMBOL_BYTES - 1)
    )
    lcp_bytes = np.minimum.reduceat(
        lcp_bytes[: rows[-1] + 1], np.concatenate([[0], rows[:-1] + 1])
    )
    fragment_idx = fragment_idx[rows]
    offsets = offsets[rows]
    prev_symbols = symbols[positions[rows] - 1]
    sort_keys = (np.unique(doc_ids, return_inverse=True)[1] << 32 | bases)[
        fragment_idx
    ] + offsets
    window_idx = counts_to_offsets(window_counts)[fragment_idx] + offsets
    limits = window_counts[fragment_idx]

    is_repeated = np.zeros(window_counts.sum(), bool)
    for shift in range(SYMBOL_BYTES):
        intervals = np.cumsum(lcp_bytes < window_size - shift)
        valid_idx = np.flatnonzero((offsets >= shift) & (offsets - shift < limits))
        group_ids = factorize(
            intervals[valid_idx] << 32
            | factorize(prev_symbols[valid_idx] & LOW_BYTE_MASKS[shift])
        )
        min_sort_keys = np.full(len(valid_idx), np.iinfo(np.int64).max)
        np.minimum.at(min_sort_keys, group_ids, sort_keys[valid_idx])
        is_repeated[window_idx[valid_idx] - shift] = (
            sort_keys[valid_idx] > min_sort_keys[group_ids]
        )
    return is_repeated
