"""Tests comparing MinHash signatures with weighted Jaccard similarity, and groups with an all-pairs reference."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    replace_random_words,
    prose,
    reference_connected_components,
    with_conflicting_columns,
    split_words,
)
from visitmart.llm.corpus import staged
from visitmart.llm.dart_minhash import WeightedSets, compute_signatures
from visitmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    find_cross_group_candidates,
)


def expected_links(texts):
    sets = []
    for words in (split_words((text or "").lower()) for text in texts):
        shingle_counts = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        )
        sets.append(
            Counter(
                {
                    shingle: 1 + math.log(count)
                    for shingle, count in shingle_counts.items()
                }
            )
        )
    pairs = itertools.combinations(
        [doc_id for doc_id, weights in enumerate(sets) if weights], 2
    )
    return [
        (a, b)
        for a, b in pairs
        if (sets[a] & sets[b]).total() >= (0.8 - 1e-12) * (sets[a] | sets[b]).total()
    ]


def brute_force_groups(texts):
    return reference_connected_components(range(len(texts)), expected_links(texts))


def to_weighted_sets(weights):
    set_ids, elements = np.nonzero(weights)
    return WeightedSets(
        len(weights),
        set_ids,
        elements.astype(np.uint64) << 20,
        weights[set_ids, elements],
    )


@pytest.mark.parametrize("scale", [1e-4, 1, 1e4])
def test_signature_match_rate_approximates_weighted_jaccard_similarity(scale):
    rng = np.random.default_rng(0)
    weights = rng.exponential(scale, (2, 60)) * (rng.random((2, 60)) < 0.8) * [[1], [2]]
    sig_a, sig_b = compute_signatures(to_weighted_sets(weights), 4000)
    assert np.mean(sig_a == sig_b) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.025
    )
    assert (compute_signatures(to_weighted_sets(weights[1:]), 4000)[0] == sig_b).all()


@pytest.mark.parametrize("tile_side", [512, 4])
def test_groups_match_brute_force(spark, tile_side):
    edit_chain = list(
        itertools.accumulate(
            range(15),
            lambda text, seed: replace_random_words(text, 3, seed),
            initial=prose(1, 200),
        )
    )
    variants = [
        replace_random_words(prose(2, 150), 1 + seed % 4, seed) for seed in range(60)
    ]
    shared_prefix_texts = [
        f"{prose(3, 100)} {prose(100 + seed, 8 + seed)}" for seed in range(40)
    ]
    texts = [
        *variants,
        *edit_chain[::-1],
        *shared_prefix_texts,
        *[prose(4)] * 30,
        prose(4).upper(),
        *map(prose, range(10, 30)),
    ]
    assert collect_by_id(
        group_near_duplicates(make_corpus(spark, texts), tile_side=tile_side),
        "group_id",
    ) == brute_force_groups(texts)


@pytest.mark.parametrize(
    "own_words",
    [[*range(24), 10, *[16] * 20], [*range(11)] * 2],
    ids=["few plain", "all plain"],
)
def test_pruning_boilerplate_bucket_preserves_all_matching_pairs(spark, own_words):
    """Two texts that share 80 shingles are exactly at the threshold when they have 20 unshared words in total."""
    boilerplate = " ".join(f"common{word}" for word in range(84))
    texts = [
        boilerplate + "".join(f" own{i}x{word}" for word in range(count))
        for i, count in enumerate(own_words)
    ]
    texts.append(f"{texts[-1]} more")
    docs = make_corpus(spark, texts).select("doc_id", "text")
    bucket_df = docs.selectExpr("doc_id", "0L AS bucket")
    empty_roots_df = spark.createDataFrame([], "node long, root long")
    pairs = find_cross_group_candidates(
        bucket_df, empty_roots_df, docs, SimilarityConfig(), 4, staged
    ).collect()
    assert {tuple(sorted(pair)) for pair in pairs} >= set(expected_links(texts)) > set()


def test_edge_case_rows_are_deduplicated_to_one_per_group(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "X",
        replace_random_words(EDGE_CASE_TEXTS[-1], 50, 0),
    ]
    docs = make_corpus(spark, texts)
    docs = with_conflicting_columns(
        docs.union(docs).union(make_corpus(spark, ["no id"], doc_id=[None])),
        "kept",
        "keys",
        "root",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_id(deduplicated_df, "text") == {
        doc_id: texts[doc_id] for doc_id in brute_force_groups(texts).values()
    }
