"""Tests comparing text statistics with a Python reference and evaluating learned rules on held-out documents."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    prose,
    with_conflicting_columns,
    split_words,
)
from visitmart.llm.quality_rules import Condition, Rule, apply_rules, learn_rules

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_labelled_texts(seeds):
    """Return texts and labels: 0 for symbol spam or for uppercase with short lines (but neither alone), else 1."""
    variants = [
        (0, lambda seed: prose(seed).replace(" ", "### ")),
        (0, lambda seed: prose(seed, line_words=3).upper()),
        (1, lambda seed: prose(seed, line_words=3)),
        (1, lambda seed: prose(seed).upper()),
        (1, prose),
    ]
    return [variants[seed % 5][1](seed) for seed in seeds], [
        variants[seed % 5][0] for seed in seeds
    ]


def test_statistics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "a\n", "é#\t", "\n", "\r\n"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, texts), "N_Words", "kept", "rule"
    )
    assert collect_by_id(apply_rules(docs, []), *COUNT_COLUMNS) == dict(
        enumerate(map(counted, texts))
    )


def test_learned_conjunctions_classify_held_out_documents(spark):
    texts, labels = make_labelled_texts(range(300))
    rules = learn_rules(
        make_corpus(spark, texts),
        spark.createDataFrame(enumerate(labels), "doc_id long, label int"),
    )
    assert sorted(len(rule.conditions) for rule in rules) == [1, 2]
    texts, labels = make_labelled_texts(range(300, 500))
    assert collect_by_id(apply_rules(make_corpus(spark, texts), rules), "kept") == dict(
        enumerate(map(bool, labels))
    )


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("symbols_per_word", True, 0.5),)),
        Rule((Condition("capital_share", True, 0.5),)),
    ]
    texts = [
        prose(1).upper().replace(" ", "# "),
        prose(1).upper(),
        prose(1),
        "TOO# SHORT#",
    ]
    matched_rules = collect_by_id(apply_rules(make_corpus(spark, texts), rules), "rule")
    assert matched_rules == {
        0: "symbols_per_word > 0.5",
        1: "capital_share > 0.5",
        2: None,
        3: "base",
    }


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1)], [(0, 0), (0, 1), (1, None), (None, 0)]]
)
def test_uninformative_labels_produce_no_rules(spark, labels):
    docs = make_corpus(spark, [prose(0), prose(1)])
    assert (
        learn_rules(docs, spark.createDataFrame(labels, "doc_id long, label int")) == []
    )


def test_rules_apply_to_rows_with_duplicate_or_null_ids(spark):
    assert (
        apply_rules(make_corpus(spark, [prose(0)] * 3, doc_id=[1, 1, None]), [])
        .filter("kept")
        .count()
        == 3
    )
