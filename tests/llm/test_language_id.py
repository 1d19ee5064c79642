"""Test language identification on held-out texts."""

import random
import string

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    prose,
    with_conflicting_columns,
)
from visitmart.llm.language_id import (
    identify_languages,
    filter_identified_documents,
    fit_language_filters,
)

LANGUAGES = ["en", "de", "en", "ru"]


def make_multilingual_corpus(spark, seeds, n_words):
    langs = [LANGUAGES[seed % 4] for seed in seeds]
    return make_corpus(
        spark,
        [prose(seed, n_words, lang) for seed, lang in zip(seeds, langs)],
        lang=langs,
    )


@pytest.fixture(scope="module")
def filters(spark):
    unusable_docs = make_corpus(
        spark,
        EDGE_CASE_TEXTS[:-1],
        lang=["en", "en"] + [None] * (len(EDGE_CASE_TEXTS) - 3),
    )
    return fit_language_filters(
        make_multilingual_corpus(spark, range(120), 100).union(unusable_docs)
    )


def test_identifies_language_of_short_held_out_texts(spark, filters):
    predictions_df = identify_languages(
        make_multilingual_corpus(spark, range(200, 400), 6), filters
    )
    for lang, predicted, score in collect_by_id(
        predictions_df, "lang", "lang_pred", "score"
    ).values():
        assert predicted == lang and 0.5 < score <= 1


def test_texts_without_letters_are_undetermined(spark, filters):
    docs = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_TEXTS), "score", "lang_pred"
    )
    for doc_id, (predicted, score) in collect_by_id(
        identify_languages(docs, filters), "lang_pred", "score"
    ).items():
        has_letters = any(map(str.isalpha, EDGE_CASE_TEXTS[doc_id] or ""))
        assert (
            (predicted in LANGUAGES and 0 <= score <= 1)
            if has_letters
            else (predicted, score) == ("und", 0)
        )


def test_prediction_depends_only_on_text(spark, filters):
    texts = ["scheinung ther", "", "scheinung ther", "ra ", "scheinung ther"]
    docs = make_corpus(
        spark,
        texts,
        parts=1,
        doc_id=[1, 2, 1, 3, None],
        lang=["en", None, "ru", None, None],
    )
    predictions = (
        identify_languages(docs, filters)
        .filter("text LIKE 'sch%'")
        .select("lang_pred", "score")
        .collect()
    )
    assert len(predictions) == 3 and len(set(predictions)) == 1


def test_score_corrects_for_false_positives_of_saturated_filter(spark):
    saturated_filters = fit_language_filters(
        make_multilingual_corpus(spark, range(120), 100), slot_bits=11
    )
    assert saturated_filters.false_positive_rates.max() > 0.3
    noise = "".join(random.Random(0).choices("jqxyvw" + "αβγδεζηθικλμ", k=20_000))
    assert (
        collect_by_id(
            identify_languages(make_corpus(spark, [noise]), saturated_filters), "score"
        )[0]
        < 0.15
    )


def test_supports_more_than_eight_languages(spark):
    alphabets = [string.ascii_lowercase[start : start + 2] for start in range(0, 24, 2)]
    docs = make_corpus(
        spark,
        [
            "".join(random.Random(0).choices(alphabet + " ", k=500))
            for alphabet in alphabets
        ],
        lang=alphabets,
    )
    assert collect_by_id(
        identify_languages(docs, fit_language_filters(docs)), "lang_pred"
    ) == dict(enumerate(alphabets))


def test_filtering_drops_unknown_scripts_and_preserves_schema(spark, filters):
    docs = with_conflicting_columns(
        make_corpus(spark, [prose(999), None, "1 2 3", "日本語のテキストです"]), "score"
    )
    filtered_df = filter_identified_documents(docs, filters)
    assert filtered_df.schema == docs.schema and collect_by_id(filtered_df, "text") == {
        0: prose(999)
    }


def test_language_is_undetermined_without_training_labels(spark):
    docs = make_corpus(spark, [prose(0)], lang=[None])
    assert collect_by_id(
        identify_languages(docs, fit_language_filters(docs)), "lang_pred", "score"
    ) == {0: ("und", 0)}
