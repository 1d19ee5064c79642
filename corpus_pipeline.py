"""Convert raw documents to token ids for training: language filtering, deduplication, source mixing and BPE encoding.

Every stage takes ``(spark, docs, sf_dir)``, fits any statistics on its input ``docs``, and returns all input columns,
except the last, which returns token ids. Stages never truncate texts, pass extra columns through without renaming
them, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.llm.bpe import encode
from visitmart.llm.corpus import read_table, ensure_parallelism, staged, workspace
from visitmart.llm.language_id import filter_identified_documents, fit_language_filters
from visitmart.llm.line_dedup import drop_duplicate_lines
from visitmart.llm.mixing import mix_sources, cyclic_weights
from visitmart.llm.near_duplicates import drop_near_duplicates
from visitmart.llm.queries import SOURCE_WEIGHTS, load_multilingual_vocabulary


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in the corpus.

    Documents do not need a label or id to be kept. Duplicate rows are either all kept or all dropped.
    """
    docs = ensure_parallelism(docs)
    return filter_identified_documents(docs, fit_language_filters(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicates of earlier lines, recompute ``n_chars``, and drop documents with no words left.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    """
    deduplicated_df = drop_duplicate_lines(
        ensure_parallelism(docs), counts=False, keep_empty=False
    )
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts with no words are always kept.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    """
    return drop_near_duplicates(ensure_parallelism(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each document zero to three times with its original id.

    Null counts as a separate source. Rows with no words or a null id are dropped, and duplicate ids count once.
    """
    docs = ensure_parallelism(docs)
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)).whole_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` and a round-trip check for every row, including duplicates. Null text yields no tokens."""
    encoded_df = encode(
        ensure_parallelism(docs), load_multilingual_vocabulary(), verify=True
    )
    n_tokens = F.array_size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "decodes_to_text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_dedup", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``. Each result is written to the shared folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_transform) = STAGES
    with workspace(spark) as materialize:
        for _, transform in cleaning_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return staged(final_transform(spark, docs, sf_dir))
