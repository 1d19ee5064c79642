"""Queries that run each operator with production settings on a folder's ``documents``, ``labels`` and ``embeddings``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.llm.bpe import Vocabulary, round_trip
from visitmart.llm.corpus import read_table, ensure_parallelism
from visitmart.llm.embedding_dedup import link_embeddings
from visitmart.llm.language_id import identify_languages, fit_language_filters
from visitmart.llm.language_model import score_documents, train_language_model
from visitmart.llm.line_dedup import drop_duplicate_lines
from visitmart.llm.mixing import mix_sources, cyclic_weights
from visitmart.llm.near_duplicates import group_near_duplicates
from visitmart.llm.quality_classifier import fit_ordinal_model, grade_documents
from visitmart.llm.quality_rules import apply_rules, learn_rules
from visitmart.llm.substring_dedup import remove_repeated_substrings

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``documents`` table at ``location``."""
    return ensure_parallelism(read_table(spark, location, "documents"))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Learn rules from the quality labels and return each document's statistics and filter result."""
    docs = read_documents(spark, location)
    labels = read_table(spark, location, "labels").select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_rules(docs, learn_rules(docs, labels)).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def bpe_round_trip(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return round_trip(
        read_documents(spark, location), load_multilingual_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language using filters fitted without the ``held_out`` third of the corpus."""
    docs = read_documents(spark, location).withColumn("held_out", _in_fold(1, 3))
    filters = fit_language_filters(docs.filter("NOT held_out"))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the word count taken from each document for a corpus-sized mix, capped at three epochs per source."""
    mix = mix_sources(read_documents(spark, location), cyclic_weights(SOURCE_WEIGHTS))
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def minhash_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return group_near_duplicates(read_documents(spark, location))


def line_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate lines across the corpus and return each document's remaining text and removed line count."""
    return drop_duplicate_lines(
        read_documents(spark, location).select("doc_id", "text")
    )


def quality_grades(spark: SparkSession, location: str) -> DataFrame:
    """Grade each document on a scale of toxic (0), low quality (1) and high quality (2). Only the last is ``kept``."""
    docs = read_documents(spark, location)
    is_toxic = F.col("toxic").cast("boolean")
    grade = (
        F.when(is_toxic, 0)
        .when(~is_toxic, 1 + F.col("quality").cast("int"))
        .alias("label")
    )
    model = fit_ordinal_model(
        docs, read_table(spark, location, "labels").select("doc_id", grade)
    )
    return grade_documents(docs, model, min_grade=2).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )


def lm_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log10 probability under a model trained without the ``held_out`` seventh of the corpus."""
    docs = read_documents(spark, location)
    model = train_language_model(docs.filter(~_in_fold(2, 7)))
    return score_documents(docs, model).select(
        "doc_id",
        _in_fold(2, 7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def embedding_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Return each embedding's links and duplicate group within its label, and whether it is the one kept."""
    return link_embeddings(read_table(spark, location, "embeddings"))


def substring_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Return how much of each document duplicates an earlier 100-byte substring, and a digest of the remaining bytes."""
    return remove_repeated_substrings(read_documents(spark, location)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document is in ``fold``, using a hash split that any engine can reproduce. Null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
