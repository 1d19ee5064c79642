"""Tests for source mixing: per-source targets, block packing and schedule balance."""

from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    with_conflicting_columns,
    split_words,
)
from visitmart.llm.mixing import mix_sources, named_weights, cyclic_weights


def make_corpus_by_source(spark, doc_counts, num_partitions=3):
    """Build a corpus with the given number of ten-word documents per source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_corpus(
        spark, ["word " * 10] * len(sources), num_partitions, source=sources
    )


def test_targets_are_capped_at_three_epochs_and_excess_is_redistributed(spark):
    # Z hits its cap first. Its excess pushes "a" from 1,990 further past its 1,500 cap, and the rest is split 1:5.
    mix = mix_sources(
        make_corpus_by_source(spark, {"Z": 1, "a": 50, "é": 549, None: 400}),
        cyclic_weights([5, 2, 1]),
    )
    documents = mix.taken().collect()
    targets = {row.source: row.target for row in documents}
    assert targets == pytest.approx(
        {"Z": 30, "a": 1500, "é": 8470 / 6, None: 8470 * 5 / 6}
    )
    for source, target in targets.items():
        word_counts = [row.taken for row in documents if row.source == source]
        assert (
            sum(word_counts) == round(target)
            and max(word_counts) <= 30
            and max(word_counts) - min(word_counts) <= 10
        )


def test_blocks_are_full_and_every_schedule_prefix_matches_weights(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    docs = make_corpus_by_source(spark, {"a": 150, "b": 300, "c": 200, "unlisted": 50})
    segments = mix_sources(
        docs, named_weights(weights), block_words=7
    ).segments.collect()
    block_sizes, block_counts = Counter(), Counter()
    for row in sorted(segments):
        assert (
            row.position == block_sizes[row.slot]
            and 0 <= row.first_word < row.first_word + row.words <= 10
        )
        block_sizes[row.slot] += row.words
        block_counts[row.source] += row.position == 0
        assert all(
            abs(block_counts[source] - weight * len(block_sizes)) <= 4
            for source, weight in weights.items()
        )
    assert list(block_sizes.values()) == [7] * 1000


def test_schedule_depends_on_seed_but_not_partitioning(spark):
    def collect_schedule(num_partitions, seed):
        docs = make_corpus_by_source(spark, {"a": 40, "b": 60}, num_partitions)
        return sorted(
            mix_sources(
                docs, cyclic_weights([3, 1]), block_words=16, seed=seed
            ).segments.collect()
        )

    assert collect_schedule(1, 0) == collect_schedule(5, 0) != collect_schedule(1, 1)


def test_edge_case_rows_are_sized_and_sampled_correctly(spark):
    docs = make_corpus(spark, EDGE_CASE_TEXTS)
    docs = with_conflicting_columns(
        docs.union(docs).union(make_corpus(spark, ["no id"], doc_id=[None])),
        "size",
        "target",
        "part",
    )
    sizes = {
        doc_id: len(split_words(text)) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    mix = mix_sources(docs, cyclic_weights([1]), share=2)
    assert collect_by_id(mix.taken(), "size", "taken") == {
        doc_id: (size, 2 * size) for doc_id, size in sizes.items()
    }
    sampled_df = mix.whole_documents(docs)
    assert sampled_df.columns == docs.columns
    assert Counter(row.doc_id for row in sampled_df.collect()) == {
        doc_id: 2 for doc_id, size in sizes.items() if size
    }


def test_corpus_without_words_has_zero_targets(spark):
    mix = mix_sources(make_corpus(spark, [None, ""]), cyclic_weights([1]))
    assert collect_by_id(mix.taken(), "target", "taken") == {0: (0, 0), 1: (0, 0)}
