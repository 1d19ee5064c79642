"""Helpers for reading a corpus and staging intermediate tables in storage that survives executor loss."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.llm.batches import text_column
from visitmart.session import default_settings, create_scratch_folder, get_shared_folder
from visitmart.sources import files
from visitmart.sources.tables import COMPRESSION

Stage = Callable[[DataFrame], DataFrame]

# Without this, the shuffle files from every step of a job stay on disk until garbage collection triggers cleanup.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the table at ``<location>/<name>.parquet``."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition a stored corpus across all cores if at least half would be idle. A large corpus is not shuffled."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if 2 * docs.rdd.getNumPartitions() <= parallelism
        else docs
    )


def staged(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back. The files are kept until the application ends."""
    return _materialise(
        rows, f"{create_scratch_folder(rows.sparkSession, 'corpus')}/rows"
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a staging function like ``staged`` whose tables are deleted when the context exits."""
    counter = itertools.count()
    with files.temporary_folder(spark, get_shared_folder(spark), "work") as folder:
        yield lambda rows: _materialise(rows, f"{folder}/{next(counter)}")


def _materialise(rows: DataFrame, path: str) -> DataFrame:
    with default_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def join_aggregate(
    rows: DataFrame,
    aggregated: DataFrame,
    join_key: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to an aggregate with one row per key, allowing skewed keys to be split across tasks.

    Spark splits a skewed join only if both sides come directly from shuffles. Without the rebalance, the aggregate's
    existing partitioning would force all rows for a key into one task.
    """
    return rows.join(aggregated.hint("rebalance").hint("shuffle_hash"), join_key, how)


def deduplicate_by_id(rows: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``order_cols`` for each id.

    Only the ids are shuffled unless there are duplicates.
    """
    valid_rows = rows.filter(F.col(id_col).isNotNull())
    if valid_rows.groupBy(id_col).count().filter(F.col("count") > 1).isEmpty():
        return valid_rows
    packed = valid_rows.select(
        id_col, F.struct("*").alias("row"), F.struct(*order_cols).alias("order")
    )
    return (
        packed.groupBy(id_col)
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``label``. Null labels are ignored; if a document has several, the lowest is used.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(
        F.max(text_column()).alias("text")
    )
