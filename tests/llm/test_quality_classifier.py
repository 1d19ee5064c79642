"""Tests for the ordinal regression quality classifier on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from visitmart.llm.quality_classifier import fit_ordinal_model, grade_documents


def make_rated_texts(seeds):
    """Return texts and their grades. Injected symbol spam and synthetic toxic words each lower the grade by one."""
    texts, grades = [], []
    for seed in seeds:
        is_spam, is_toxic = seed % 4 == 0, seed % 5 == 0
        text = (
            prose(seed, 40 + seed % 200)
            + is_toxic * f" blarg{seed % 3} grumph{seed % 2}"
        )
        texts.append(text.replace(" ", "$$$ ") if is_spam else text)
        grades.append(2 - is_spam - is_toxic)
    return texts, grades


def make_ratings_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    texts, grades = make_rated_texts(range(400))
    return fit_ordinal_model(
        make_corpus(spark, texts),
        make_ratings_df(spark, enumerate(grades)),
        max_examples=300,
    )


def test_predicts_grades_of_held_out_documents(spark, model):
    texts, grades = make_rated_texts(range(400, 600))
    graded = collect_by_id(
        grade_documents(make_corpus(spark, texts), model, min_grade=2),
        "expected_grade",
        "kept",
    )
    assert [(round(graded[i][0]), graded[i][1]) for i in range(200)] == [
        (grade, grade == 2) for grade in grades
    ]


def test_penalises_unseen_toxic_word_variants_but_not_length(spark, model):
    texts = [prose(700) + " blargest grumphing", prose(701, 100_000)]
    assert collect_by_id(
        grade_documents(make_corpus(spark, texts), model, min_grade=2), "kept"
    ) == {0: False, 1: True}


def test_thresholds_increase_and_probabilities_are_valid(model):
    probs = model.probabilities(pa.array(make_rated_texts(range(20))[0]))
    assert (
        (np.diff(model.thresholds) > 0).all()
        and (probs >= 0).all()
        and np.allclose(probs.sum(axis=1), 1)
    )


def test_predicts_class_priors_when_features_are_uninformative(spark):
    grades = [1] * 10 + [3] * 20 + [4] * 30 + [5] * 40
    model = fit_ordinal_model(
        make_corpus(spark, ["same text"] * 100),
        make_ratings_df(spark, enumerate(grades)),
    )
    assert model.probabilities(pa.array(["same text"]))[0] == pytest.approx(
        [0.1, 0.2, 0.3, 0.4], abs=0.005
    )


def test_edge_case_rows_are_graded_independently(spark, model):
    docs = make_corpus(
        spark, EDGE_CASE_TEXTS * 2, doc_id=[None, 1] * len(EDGE_CASE_TEXTS)
    )
    graded = grade_documents(
        with_conflicting_columns(docs, "kept", "expected_grade"), model, min_grade=2
    ).collect()
    assert len(graded) == 2 * len(EDGE_CASE_TEXTS)
    assert len({(row.text, row.expected_grade) for row in graded}) == len(
        set(EDGE_CASE_TEXTS)
    )
    assert all(
        0 <= row.tail_probability <= 1 and 0 <= row.expected_grade <= 2
        for row in graded
    )


@pytest.mark.parametrize(
    ("rows", "wanted"),
    [([], (None, True)), ([(0, 1), (0, 2), (0, None), (None, 0)], (1, False))],
)
def test_fits_constant_model_with_too_few_distinct_grades(spark, rows, wanted):
    docs = make_corpus(spark, [prose(0)])
    model = fit_ordinal_model(docs, make_ratings_df(spark, rows))
    assert collect_by_id(grade_documents(docs, model, 2), "expected_grade", "kept") == {
        0: wanted
    }
