"""Language identification with one Bloom filter of n-grams per language, stored bit-sliced.

Each slot of the table holds one bit per language, so the AND of an n-gram's slots is a bitmask of all languages that
contain it. A text is assigned the language that matches most of its n-grams, after correcting for each filter's false
positive rate. Without that correction, predictions would be biased toward the most saturated filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitmart.llm.arrays import (
    LOW_BYTE_MASKS,
    columns_to_numpy,
    mix64,
    counts_to_offsets,
    sliding_integers,
    counts_to_row_indices,
    concat_ranges,
)
from visitmart.llm.batches import (
    Columns,
    with_computed_columns,
    map_chunks,
    text_column,
    temp_column_name,
)
from visitmart.llm.corpus import workspace
from visitmart.llm.texts import Texts, make_translation_table

UNDETERMINED = "und"
NUM_HASHES = 3

_LETTERS_ONLY = make_translation_table(str.isalpha)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bloom filters, most frequent language first. Bit ``i % 8`` of ``planes[i // 8]`` belongs to ``languages[i]``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        mask_histograms = np.zeros((len(self.planes), len(texts) * 256))
        totals = np.zeros(len(texts))
        for ngrams, counts in _extract_ngrams(texts, self.orders):
            slots, row_offsets = _bloom_slots(
                ngrams, self.planes.shape[1]
            ), 256 * counts_to_row_indices(counts)
            totals += counts
            for plane, histogram in zip(self.planes, mask_histograms):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                histogram += np.bincount(row_offsets + masks, minlength=len(histogram))
        hits = np.hstack(
            [
                histogram.reshape(-1, 256) @ _BITS_OF_BYTE
                for histogram in mask_histograms
            ]
        )[:, : len(self.languages)]
        excess_hit_rates = (
            hits / np.maximum(totals, 1)[:, None] - self.false_positive_rates
        )
        return np.clip(
            excess_hit_rates / np.maximum(1 - self.false_positive_rates, 1e-9), 0, 1
        )

    def predict(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return [np.full(len(texts), UNDETERMINED), np.zeros(len(texts))]
        find_letter = regex.compile(r"\p{L}").search
        has_letter = np.array(
            [find_letter(text) is not None for text in texts.to_pylist()]
        )
        scores = self.shares(texts)
        predictions = pa.array(self.languages).take(scores.argmax(axis=1))
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            scores.max(axis=1) * has_letter,
        ]


def fit_language_filters(
    docs: DataFrame,
    orders: tuple[int, ...] = (3, 4),
    slot_bits: int = 20,
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.2,
) -> LanguageBloomFilters:
    """Build the filters from the ``text`` of all documents whose ``lang`` is not null.

    ``orders`` gives the n-gram lengths in bytes, at most eight. Text is lowercased and stripped of ASCII digits and
    punctuation. An n-gram is added to a language's filter if its frequency in that language is at least ``min_rate``,
    which bounds the filter's saturation. That frequency must also be at least ``min_relative_rate`` times its highest
    frequency in any language, to exclude n-grams that come from foreign quotations.
    Only the filter table is collected to the driver: ``2 ** slot_bits`` bits per language, regardless of corpus size.
    """
    labelled = docs.select(F.col("lang").cast("string"), text_column()).dropna(
        subset="lang"
    )
    schema = "lang string, gram long, uses long"
    partial_counts = map_chunks(
        labelled, lambda batch: _count_ngrams(batch, orders), schema, 4 << 20
    )
    with workspace(docs.sparkSession) as stage:
        counts = stage(
            partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        )
        totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
        ranked_languages = stage(
            totals.withColumn(
                "number",
                F.row_number().over(Window.orderBy(F.desc("total"), "lang")) - 1,
            )
        )
        languages = tuple(
            row.lang
            for row in sorted(ranked_languages.collect(), key=lambda row: row.number)
        )

        rate = F.col("uses") / F.col("total")
        with_top_rate = counts.join(ranked_languages, "lang").withColumn(
            "top_rate", F.max(rate).over(Window.partitionBy("gram"))
        )
        selected_ngrams = with_top_rate.filter(
            (rate >= min_rate) & (rate >= min_relative_rate * F.col("top_rate"))
        )
        planes = _build_bit_planes(
            selected_ngrams.select("number", "gram"), len(languages), 1 << slot_bits
        )
    fill_ratios = [
        np.mean(planes[lang_id // 8] >> lang_id % 8 & 1)
        for lang_id in range(len(languages))
    ]
    return LanguageBloomFilters(
        languages, orders, planes, np.array(fill_ratios) ** NUM_HASHES
    )


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams found in the predicted language.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the filters have no languages.
    Ties go to the more frequent language. Only ``text`` is read, so duplicate rows get the same result and nulls in
    other columns have no effect. Empty input gives empty output. Existing columns with these names are overwritten.
    """
    return with_computed_columns(
        docs, filters.predict, "lang_pred string, score double", 1 << 17
    )


def filter_identified_documents(
    docs: DataFrame, filters: LanguageBloomFilters, min_score: float = 0.3
) -> DataFrame:
    """Return, unchanged, the rows whose predicted language is not ``und`` and scores at least ``min_score``."""
    lang_col = temp_column_name()
    score_col = temp_column_name()
    predictions = with_computed_columns(
        docs, filters.predict, f"{lang_col} string, {score_col} double", 1 << 17
    )
    return predictions.filter(
        (F.col(lang_col) != UNDETERMINED) & (F.col(score_col) >= min_score)
    ).drop(lang_col, score_col)


def _extract_ngrams(
    strings: pa.Array, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield integer-encoded n-grams and per-text counts for each order. Words are delimited by a single space."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(strings).cast(pa.string()), " "
    )
    texts = Texts.of(padded).translated(_LETTERS_ONLY)
    is_extra_space = (texts.data == 0x20) & (np.roll(texts.data, 1) == 0x20)
    is_extra_space[texts.bounds[:-1]] = False
    lengths = np.diff(texts.bounds) - texts.count_bytes(is_extra_space)
    byte_windows = sliding_integers(texts.data[~is_extra_space], "<u8")
    for order in orders:
        counts = np.maximum(lengths - order + 1, 0)
        in_bounds = np.ones(len(byte_windows), bool)
        in_bounds[
            concat_ranges(counts_to_offsets(lengths)[:-1] + counts, lengths - counts)
        ] = False
        yield byte_windows[in_bounds] & LOW_BYTE_MASKS[order], counts


def _count_ngrams(batch: pa.RecordBatch, orders: tuple[int, ...]) -> Columns:
    parts = []
    for language in batch["lang"].unique():
        for ngrams, _ in _extract_ngrams(
            batch["text"].filter(pc.equal(batch["lang"], language)), orders
        ):
            ngram_counts = pc.value_counts(ngrams.view(np.int64))
            parts.append(
                [pa.repeat(language, len(ngram_counts)), *ngram_counts.flatten()]
            )
    return [pa.concat_arrays(column) for column in zip(*parts)]


def _bloom_slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    """Compute the Bloom filter slots of each n-gram using double hashing."""
    hashes = mix64(ngrams)
    start = hashes.astype(np.uint32)
    step = (hashes >> 32).astype(np.uint32) | 1
    return [(start + probe * step) & (num_slots - 1) for probe in range(NUM_HASHES)]


def _build_bit_planes(
    selected_ngrams: DataFrame, num_languages: int, num_slots: int
) -> np.ndarray:
    def compute_slot_masks(batch: pa.RecordBatch) -> Columns:
        lang_ids, ngrams = columns_to_numpy(batch, "number", "gram")
        return [
            np.tile(lang_ids // 8, NUM_HASHES),
            np.concatenate(_bloom_slots(ngrams, num_slots)),
            np.tile(1 << lang_ids % 8, NUM_HASHES),
        ]

    slot_masks = map_chunks(
        selected_ngrams, compute_slot_masks, "plane int, slot long, mask int"
    )
    table = (
        slot_masks.groupBy("plane", "slot")
        .agg(F.bit_or("mask").alias("mask"))
        .toArrow()
    )
    plane, slot, mask = columns_to_numpy(table, "plane", "slot", "mask")
    planes = np.zeros(((num_languages + 7) // 8, num_slots), np.uint8)
    planes[plane, slot] = mask
    return planes
