"""Test unigram scores against reference counts, and check the full model's normalization and held-out scores."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    prose,
    with_conflicting_columns,
    split_words,
)
from visitmart.llm.arrays import row_sums
from visitmart.llm.language_model import (
    _tokenize,
    score_documents,
    train_language_model,
)
from visitmart.llm.maxent import (
    BIGRAM,
    BRANCHING_FACTOR,
    SKIP_BIGRAM,
    TRIGRAM,
    ClassTree,
    MaxEnt,
    _row_totals,
    build_context_windows,
)
from visitmart.llm.word_blocks import concat_tiles


def tokenize(text):
    return [
        *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        None,
    ]


def chained(seed):
    """Generate Markov chain text in which most words are determined by one of the previous two."""
    rng, word_ids = random.Random(seed), [0, 0]
    for _ in range(100):
        word_ids.append(
            rng.choice(
                [7 * word_ids[-1] + 1, 11 * word_ids[-2] + 3, rng.randrange(300)]
            )
            % 300
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


def fit_unpartitioned(model):
    """Fit all of the model's weights without partitioning them into blocks."""
    tiles = model.parcels.orderBy("turn").toArrow().to_pylist()
    rounds = (
        [concat_tiles(round_tiles)]
        for _, round_tiles in groupby(tiles, lambda tile: tile["turn"])
    )
    return model.maxent.fitted(rounds, model.prior)


def stack_factors(maxent):
    return np.vstack(
        [layer.factors[1:][layer.rows.argsort()] for layer in (maxent, maxent.base)]
    )


def log_gains(maxent, tokens, counts):
    return maxent.log_gains(
        build_context_windows(maxent.tree.leaves(tokens), counts, maxent.depth)
    )


def untrained(vocab_size, features=(BIGRAM, TRIGRAM), base=None):
    word_ids = np.arange(1, vocab_size + 1)
    return MaxEnt.untrained(
        ClassTree.of(word_ids, vocab_size / word_ids, 1), features, None, base
    )


def random_windows(vocab_size, n_tokens, seed=0):
    return build_context_windows(
        np.random.default_rng(seed).integers(
            vocab_size + 1, size=n_tokens, dtype=np.int32
        ),
        [n_tokens],
        2,
    )


def reference_gains(tree, layers, rounds, eval_windows, prior):
    """Fit reference weights token by token and return the log gains of ``eval_windows``."""
    factors, features = defaultdict(lambda: np.ones(BRANCHING_FACTOR)), []

    def iter_decisions(windows):
        for *level, is_top_level in tree.choices(windows[0]):
            for i, node, child in zip(*level):
                active_features = (
                    feature
                    for feature in features
                    if is_top_level or feature.within_classes
                )
                keys = [
                    (feature, node, *windows[feature.distances, i])
                    for feature in active_features
                ]
                unnormalized = math.prod(
                    (factors[key] for key in keys), start=tree.shares[node]
                )
                yield i, keys, child, unnormalized / unnormalized.sum(), tree.shares[
                    node, child
                ]

    for layer in layers:
        features += layer
        observed, expected = (
            defaultdict(lambda: np.full(BRANCHING_FACTOR, prior)) for _ in range(2)
        )
        for chunks in filter(None, rounds):
            for _, keys, child, probs, _ in iter_decisions(np.hstack(chunks)):
                for key in (key for key in keys if key[0] in layer):
                    observed[key][child] += 1
                    expected[key] += probs
            for key, counts in observed.items():
                factors[key] *= (counts / expected[key]) ** key[0].step
                expected[key] = counts.copy()
    gains = np.zeros(eval_windows.shape[1])
    for i, _, child, probs, base_prob in iter_decisions(eval_windows):
        gains[i] += math.log10(probs[child] / base_prob)
    return gains


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_corpus(spark, list(map(chained, range(600))), parts=8), max_words=250
    )


@pytest.mark.parametrize("max_common", [1 << 20, 40])
def test_base_scores_match_reference_unigram_model(spark, max_common):
    train_texts = [*EDGE_CASE_TEXTS, "Tie TIE É"]
    texts = [*EDGE_CASE_TEXTS, prose(5), "tIE é unseen"]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    model = train_language_model(
        make_corpus(spark, train_texts), rounds=2, row_bits=10, max_common=max_common
    )
    assert (model.total, model.distinct) == (counts.total(), len(counts)) and len(
        model.common
    ) <= max_common

    docs = with_conflicting_columns(make_corpus(spark, texts), "score", "row", "token")
    scores = collect_by_id(
        score_documents(docs, model), "n_tokens", "n_known", "base_score", "score"
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, (n_tokens, n_known, base, score) in scores.items():
        tokens = tokenize(texts[doc_id])
        assert (n_tokens, n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert base == pytest.approx(
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        )
        assert -math.inf < score < 0


def test_next_token_probabilities_sum_to_one(model):
    tokens = np.append(model.common.index, 12345)
    unigram_probs = np.append(model.common + 1, 1) / (model.total + model.distinct + 1)
    trigrams = np.column_stack(
        [np.full(len(tokens), tokens[3]), np.full(len(tokens), tokens[9]), tokens]
    )
    gains = log_gains(
        fit_unpartitioned(model), trigrams.ravel(), np.full(len(tokens), 3)
    )[2::3]
    assert (unigram_probs * 10**gains).sum() == pytest.approx(1, abs=1e-5)


def test_model_beats_unigram_baseline_on_held_out_but_not_reversed_text(spark, model):
    texts = [chained(1000), " ".join(reversed(chained(1000).split()))]
    scores = collect_by_id(
        score_documents(make_corpus(spark, texts), model), "base_score", "score"
    )
    assert scores[0][1] > 0.75 * scores[0][0] and scores[1][1] < scores[1][0]


def test_model_is_independent_of_partition_count(spark, model):
    single_partition_model = train_language_model(
        make_corpus(spark, list(map(chained, range(600))), parts=1), max_words=250
    )
    assert np.allclose(
        stack_factors(fit_unpartitioned(single_partition_model)),
        stack_factors(fit_unpartitioned(model)),
        rtol=1e-3,
    )


def test_block_partitioned_scores_match_unpartitioned_model(spark, model):
    train_docs = make_corpus(spark, list(map(chained, range(600))))
    texts = [chained(3), chained(1000), "w1 unseen w8", ""]
    partitioned_model = train_language_model(
        train_docs, max_words=250, block_tokens=3000
    )
    tokens, counts = _tokenize(pa.array(texts))
    expected = row_sums(log_gains(fit_unpartitioned(model), tokens, counts), counts)
    scores = collect_by_id(
        score_documents(make_corpus(spark, texts), partitioned_model),
        "score",
        "base_score",
    )
    assert partitioned_model.blocks > 20
    assert [scores[i][0] - scores[i][1] for i in range(len(texts))] == pytest.approx(
        expected, abs=1e-3
    )


def test_rarest_words_in_large_vocabulary_have_separate_weights(spark):
    frequent_texts = [
        " ".join(f"w{i}" for i in range(start, start + 100))
        for start in range(0, 70_000, 100)
    ]
    train_texts = frequent_texts * 6 + ["w0 first second w1"] * 5
    model = train_language_model(make_corpus(spark, train_texts))
    scores = collect_by_id(
        score_documents(
            make_corpus(spark, ["w0 first second w1", "w0 second first w1"]), model
        ),
        "score",
    )
    assert scores[0] > scores[1] + 1
    assert len(model.maxent.tree.words) == 70_003

    contexts = {
        pair for text in train_texts for pair in pairwise(["", "", *text.split()])
    }
    trigram_model = train_language_model(
        make_corpus(spark, train_texts), features=(TRIGRAM,)
    )
    assert len(fit_unpartitioned(trigram_model).rows) == len(contexts)


def test_scores_rows_with_duplicate_or_null_ids(spark, model):
    scores = (
        score_documents(
            make_corpus(spark, ["w1 w8 other"] * 3, doc_id=[1, 1, None]), model
        )
        .drop("doc_id")
        .collect()
    )
    assert len(scores) == 3 and len(set(scores)) == 1


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    scores = score_documents(
        make_corpus(spark, ["a b"]),
        train_language_model(make_corpus(spark, []), rounds=1),
    )
    assert collect_by_id(scores, "n_tokens", "n_known", "base_score", "score") == {
        0: (3, 0, 0, 0)
    }


@pytest.mark.parametrize("words", [5, 300])
def test_weights_match_token_by_token_reference(words):
    rounds = [
        np.hsplit(random_windows(words, 600, seed % 2), 6) for seed in range(3)
    ] + [[]]
    eval_windows = np.hstack([*rounds[0], random_windows(words, 200, seed=9)])
    skip_bigram_model = untrained(words, (SKIP_BIGRAM,)).fitted(rounds, 2.0)
    maxent = untrained(words, base=skip_bigram_model).fitted(rounds, 2.0)
    expected = reference_gains(
        maxent.tree, [[SKIP_BIGRAM], [BIGRAM, TRIGRAM]], rounds, eval_windows, 2.0
    )
    assert maxent.log_gains(eval_windows) == pytest.approx(expected, abs=1e-5)


def test_softmax_is_not_recomputed_for_duplicate_contexts():
    def count_softmax_rows(windows):
        with patch(
            "visitmart.llm.maxent._row_totals", wraps=_row_totals
        ) as row_totals_spy:
            untrained(300).fitted([[windows]], 2.0).log_gains(windows)
        return sum(len(call.args[0]) for call in row_totals_spy.call_args_list)

    windows = random_windows(300, 500)
    assert count_softmax_rows(np.tile(windows, 20)) == count_softmax_rows(windows) > 0


def test_fitting_cost_scales_linearly_with_block_size():
    def count_hashed_keys(n_chunks):
        with patch("pandas.factorize", wraps=pd.factorize) as factorize_spy:
            untrained(20_000).fitted(
                [np.hsplit(random_windows(20_000, 100 * n_chunks), n_chunks)], 2.0
            )
        return sum(len(call.args[0]) for call in factorize_spy.call_args_list)

    assert count_hashed_keys(200) < 15 * count_hashed_keys(20)
