"""End-to-end tests for the queries and the pipeline on provided, edge-case and empty tables."""

import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_quality_rules import COUNT_COLUMNS, counted
from tests.llm.test_substring_dedup import brute_force_dedup
from visitmart.llm import queries
from visitmart.llm.corpus import read_table, staged

QUERIES = [
    queries.quality_rules,
    queries.bpe_round_trip,
    queries.language_id,
    queries.source_mix,
    queries.minhash_dedup,
    queries.line_dedup,
    queries.quality_grades,
    queries.lm_scores,
    queries.embedding_dedup,
    queries.substring_dedup,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def texts(spark, given_tables):
    return [
        text
        for _, text in sorted(
            collect_by_id(read_table(spark, given_tables, "documents"), "text").items()
        )
    ]


@pytest.fixture(scope="module")
def empty_corpus(spark, given_tables, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "embeddings"):
        read_table(spark, given_tables, name).limit(0).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_produce_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_quality_rules_match_reference_counts_and_labels(spark, given_tables, texts):
    result_df = staged(queries.quality_rules(spark, given_tables))
    assert collect_by_id(result_df, *COUNT_COLUMNS) == dict(
        enumerate(map(counted, texts))
    )
    labelled_df = result_df.filter("NOT base_failed").join(
        read_table(spark, given_tables, "labels"), "doc_id"
    )
    assert fraction_matching(labelled_df, "kept = (quality = 1)") > 0.98


def test_unlabelled_documents_are_kept_only_if_clean(spark, given_tables, tmp_path):
    large_dataset_dir = Path(given_tables).with_name("sf0.1")
    labels_df = read_table(spark, str(large_dataset_dir), "labels")
    (tmp_path / "documents.parquet").symlink_to(large_dataset_dir / "documents.parquet")
    labels_df.filter("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    held_out_df = staged(
        queries.quality_grades(spark, str(tmp_path)).join(
            labels_df.filter("doc_id % 4 = 0"), "doc_id"
        )
    )
    assert (
        fraction_matching(held_out_df.filter("quality = 1 AND toxic = 0"), "kept")
        > 0.99
    )
    assert fraction_matching(held_out_df.filter("quality = 0"), "kept") < 0.05
    assert fraction_matching(held_out_df.filter("toxic = 1"), "kept") < 0.06


def test_bpe_round_trip_is_lossless(spark, given_tables, texts):
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_id(queries.bpe_round_trip(spark, given_tables), "decoded_sha256")
        == digests
    )


def test_identifies_language_of_held_out_documents(spark, given_tables):
    held_out_df = queries.language_id(spark, given_tables).filter("held_out")
    assert (
        fraction_matching(
            held_out_df.join(read_table(spark, given_tables, "documents"), "doc_id"),
            "lang = lang_pred",
        )
        > 0.97
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, given_tables
):
    assert (
        fraction_matching(
            queries.lm_scores(spark, given_tables).filter("held_out"),
            "score > base_score",
        )
        > 0.9
    )


def test_substring_dedup_digests_match_brute_force(spark, given_tables, texts):
    expected = {
        doc_id: (n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (n_bytes, n_removed, spans, kept_bytes) in brute_force_dedup(
            texts, 100
        ).items()
    }
    digests_df = queries.substring_dedup(spark, given_tables)
    assert (
        collect_by_id(digests_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_each_pipeline_stage_produces_expected_output(spark):
    clean_texts = [prose(seed, 200) for seed in range(10, 17)]
    texts = [
        *clean_texts,
        None,
        "123 456",
        "日本語のテキストです",
        clean_texts[0],
        replace_random_words(clean_texts[1], 1, 0),
    ]
    texts[6] += "\n" + clean_texts[2].partition("\n")[0]
    docs = make_corpus(
        spark, texts, lang=["en"] * 7 + [None] * 5, source=["a"] * 2 + ["b"] * 10
    )
    docs = input_df = with_conflicting_columns(docs, "score", "n_lines", "size", "kept")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = staged(stage(spark, docs, "unused"))
        stage_outputs[name] = docs.collect()

    assert sorted(row.doc_id for row in stage_outputs["language_id"]) == [
        *range(7),
        10,
        11,
    ]
    assert sorted(row.doc_id for row in stage_outputs["line_dedup"]) == [*range(7), 11]
    deduplicated = sorted(
        (row.text, row.n_chars) for row in stage_outputs["minhash_dedup"]
    )
    assert deduplicated == sorted((text, len(text)) for text in clean_texts)
    assert Counter(row.source for row in stage_outputs["source_mix"]) == {
        "a": 5,
        "b": 2,
    }
    assert [
        row.decodes_to_text and row.n_tokens > 200
        for row in stage_outputs["bpe_encode"]
    ] == [True] * 7


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("line_dedup", [3, 4]),
        ("minhash_dedup", [1, 2, 3, 4]),
        ("source_mix", [3, 3, 3, 4]),
        ("bpe_encode", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_pipeline_stage_handles_edge_case_rows(spark, name, ids):
    texts = [prose(1), None, "", prose(2), prose(2), EDGE_CASE_TEXTS[-1]]
    overrides = {
        "doc_id": [None, 1, 2, 3, 3, 4],
        "lang": [None] * 5 + ["en"],
        "source": [None] * 5 + ["web"],
    }
    docs = with_conflicting_columns(
        make_corpus(spark, texts, **overrides),
        "score",
        "line",
        "group_id",
        "taken",
        "token_ids",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(ids)
