"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link (McCullagh, 1980).

A text's score is the sum of the weights of its hashed features. Ordered thresholds divide the score range into grades:
``P(grade > g) = sigmoid(score - threshold[g])``. All grades share the weights, so rare grades benefit from the
examples of common ones.
"""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.llm.arrays import (
    LOW_BYTE_MASKS,
    to_list_array,
    hash_spans,
    mix64,
    sliding_integers,
    counts_to_row_indices,
    row_sums,
)
from visitmart.llm.batches import Columns, with_computed_columns
from visitmart.llm.corpus import sample_labelled_documents, workspace
from visitmart.llm.texts import Texts, make_translation_table

_WORDS_ONLY = make_translation_table(str.isalnum)
# Word prefixes are features too, because a word shares them with its inflections and compounds.
_STEM_BYTES = (4, 5, 6, 7)
# Character classes whose rates are used as style features. Each punctuation mark is its own class.
_CHAR_CLASSES = [string.ascii_uppercase, string.digits, "\n", *string.punctuation]
_CHAR_CLASS_BY_BYTE = np.array(
    [
        sum(
            class_id * (chr(code) in chars)
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
        )
        for code in range(256)
    ]
)
# A per-word rate produces one binary feature for each of these thresholds that it reaches.
_RATE_THRESHOLDS = 2.0 ** np.arange(-4, 2)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: feature hashes (below ``size``), their weights, sorted grades and the thresholds between them."""

    size: int
    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        rows, features = _extract_features(texts, self.size)
        feature_indices = pd.Index(self.features).get_indexer(features)
        rows, feature_indices = _deduplicate_features(
            rows[feature_indices >= 0], feature_indices[feature_indices >= 0], self.size
        )
        scores = np.bincount(rows, self.weights[feature_indices], len(texts))
        return np.diff(_sigmoid(self.thresholds - scores[:, None]), prepend=0, append=1)


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 1024,
    feature_bits: int = 31,
    l1_penalty: float = 1.0,
    n_steps: int = 300,
) -> OrdinalModel:
    """Fit on at most ``max_examples`` rated documents. ``ratings`` has ``doc_id`` and a numeric ``label``.

    Features are a text's words, word prefixes and thresholded style metrics such as the rate of capitals. They are
    hashed to ``feature_bits`` bits (at most 31); with few bits, very long texts suffer from hash collisions. Spark
    selects the ``max_features`` most correlated with the grade and only those are collected, so training cost and model
    size are bounded regardless of text length. ``l1_penalty`` weights the L1 norm against the log-likelihood. A model
    trained on a single grade always predicts it, and one trained on no ratings predicts nulls.
    """
    n_buckets = 1 << feature_bits

    def extract_feature_lists(texts: pa.Array) -> Columns:
        text_indices, features = _deduplicate_features(
            *_extract_features(texts, n_buckets), n_buckets
        )
        return [
            to_list_array(
                features[text_indices.argsort(kind="stable")],
                np.bincount(text_indices, minlength=len(texts)),
            )
        ]

    with workspace(docs.sparkSession) as stage:
        sample = sample_labelled_documents(docs, ratings, max_examples)
        examples = stage(
            with_computed_columns(
                sample, extract_feature_lists, "features array<int>"
            ).drop("text")
        )
        selected = _select_features(examples, max_features)
        filtered_features = F.filter(
            "features", lambda feature: feature.isin(selected.tolist())
        ).alias("features")
        table = (
            examples.select("doc_id", "label", filtered_features)
            .toArrow()
            .sort_by("doc_id")
        )

    grades, levels = np.unique(table["label"].to_numpy(), return_inverse=True)
    weights = np.zeros(len(selected))
    thresholds = np.empty(0)
    if len(grades) > 1:
        feature_lists = table["features"].combine_chunks()
        rows = counts_to_row_indices(feature_lists.value_lengths().to_numpy())
        columns = selected.searchsorted(feature_lists.flatten().to_numpy())
        weights, thresholds = _maximise_likelihood(
            rows, columns, len(selected), levels, l1_penalty, n_steps
        )
    return OrdinalModel(
        n_buckets,
        selected[weights != 0],
        weights[weights != 0],
        grades.astype(float),
        thresholds,
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, the ``tail_probability`` of ``min_grade`` or higher, and the resulting ``kept`` flag.

    Null and empty texts have no features and are graded with a score of 0. Each row is scored independently on its full
    text, so duplicate rows get the same result, null ids are allowed and empty input gives empty output. Rows at or
    above ``min_probability`` are kept, as are all rows if the model was trained on no ratings. Existing columns with
    the same names are overwritten.
    """

    def predict_grades(texts: pa.Array) -> Columns:
        if not len(model.grades):
            return [pa.nulls(len(texts)), pa.nulls(len(texts))]
        probs = model.probabilities(texts)
        return [
            (probs * model.grades).sum(axis=1),
            probs[:, model.grades >= min_grade].sum(axis=1).clip(0, 1),
        ]

    graded = with_computed_columns(
        docs, predict_grades, "expected_grade double, tail_probability double"
    )
    return graded.withColumn(
        "kept", F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True))
    )


def _extract_features(
    strings: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence, including duplicates."""
    normalised = Texts.of(pc.utf8_lower(strings)).translated(_WORDS_ONLY)
    starts, lengths = normalised.word_spans()
    word_hashes = hash_spans(normalised.data, starts, lengths)
    n_words = normalised.count_positions(starts)
    word_rows = counts_to_row_indices(n_words)
    prefixes = sliding_integers(normalised.data, "<u8")[starts]
    stem_hashes = [
        mix64(prefixes[lengths >= width] & LOW_BYTE_MASKS[width])
        for width in _STEM_BYTES
    ]
    stem_rows = [word_rows[lengths >= width] for width in _STEM_BYTES]
    is_adjacent_repeat = np.zeros(len(word_hashes), bool)
    is_adjacent_repeat[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        word_rows[1:] == word_rows[:-1]
    )
    style_rows, style_ids = _extract_style_features(
        strings, n_words, row_sums(is_adjacent_repeat, n_words)
    )

    feature_hashes = (
        np.concatenate([word_hashes, *stem_hashes, mix64(style_ids)]) & n_buckets - 1
    ).view(np.int64)
    return np.concatenate([word_rows, *stem_rows, style_rows]), feature_hashes


def _deduplicate_features(
    rows: np.ndarray, features: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(pd.unique(rows * n_buckets + features), n_buckets)


def _extract_style_features(
    strings: pa.Array, n_words: np.ndarray, n_adjacent_repeats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature id of each rate threshold reached by a character class or adjacent word repeats."""
    texts = Texts.of(strings)
    n_classes = len(_CHAR_CLASSES) + 1
    class_ids = _CHAR_CLASS_BY_BYTE.astype(np.uint8).take(texts.data)
    class_ids[texts.bounds[1:] - 1] = 0
    positions = np.flatnonzero(class_ids)
    counts = np.bincount(
        texts.owners(positions) * n_classes + class_ids[positions],
        minlength=len(strings) * n_classes,
    ).reshape(-1, n_classes)
    counts[:, 0] = n_adjacent_repeats
    meets_threshold = (
        counts[:, :, None] >= np.maximum(n_words, 1)[:, None, None] * _RATE_THRESHOLDS
    )
    return np.nonzero(meets_threshold.reshape(len(strings), -1))


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Return the features whose presence correlates most with the grade, in ascending hash order."""
    n_examples, mean_label = examples.agg(F.count("*"), F.avg("label")).first()
    by_feature = examples.select(
        "label", F.explode("features").alias("feature")
    ).groupBy("feature")
    feature_stats = by_feature.agg(
        F.count("*").alias("uses"), F.sum("label").alias("grades")
    )
    doc_freq = F.col("uses")
    correlation_score = F.abs(F.col("grades") - doc_freq * mean_label) / F.sqrt(
        doc_freq * (n_examples - doc_freq)
    )
    top_features = (
        feature_stats.where((doc_freq > 1) & (doc_freq < n_examples))
        .orderBy(correlation_score.desc(), "feature")
        .limit(max_features)
    )
    return np.array(sorted(row.feature for row in top_features.collect()), np.int64)


def _maximise_likelihood(
    rows: np.ndarray,
    columns: np.ndarray,
    n_features: int,
    levels: np.ndarray,
    l1_penalty: float,
    n_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by Adam with soft thresholding. Thresholds are parameterised as a first value and log gaps to stay ordered."""
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    parameters = np.concatenate(
        [
            np.zeros(n_features),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    weights = parameters[:n_features]
    spacing = parameters[n_features:]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)

    for step in range(1, n_steps + 1):
        score_grad, spacing_grad = _gradients(
            np.bincount(rows, weights[columns], len(levels)), levels, spacing
        )
        gradient = np.concatenate(
            [np.bincount(columns, score_grad[rows], n_features), spacing_grad]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        step_size = (
            0.3
            * (1 - (step - 1) / n_steps)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        parameters -= step_size * first_moment
        weights[:] = np.sign(weights) * np.maximum(
            np.abs(weights) - l1_penalty * step_size[:n_features], 0
        )
    return weights, _spacing_to_thresholds(spacing)


def _gradients(
    scores: np.ndarray, levels: np.ndarray, spacing: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to each example's score and the threshold spacing."""
    cutpoints = np.concatenate([[-np.inf], _spacing_to_thresholds(spacing), [np.inf]])
    prob_below = _sigmoid(cutpoints[levels] - scores)
    prob_above = _sigmoid(scores - cutpoints[levels + 1])
    gap_term = 1 / np.expm1(np.diff(cutpoints))[levels]
    cutpoint_grad = np.bincount(
        levels, prob_below + gap_term, len(cutpoints)
    ) - np.bincount(levels + 1, prob_above + gap_term, len(cutpoints))
    shift_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1]
    return prob_above - prob_below, shift_grad * np.concatenate(
        [[1], np.exp(spacing[1:])]
    )


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([spacing[:1], np.exp(spacing[1:])]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
