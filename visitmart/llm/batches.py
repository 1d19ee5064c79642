"""Helpers for running NumPy code over DataFrames in size-limited chunks, to bound memory use per task."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitmart.llm.arrays import counts_to_offsets, find_runs

CHUNK_BYTES = 1 << 20

Columns = Sequence[np.ndarray | pa.Array]


def text_column() -> Column:
    """Return the document text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"column_{uuid.uuid4().hex}"


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns`` with the names and types of ``schema``."""
    return pa.record_batch(list(columns), schema.names).cast(schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    key: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` bytes of text.

    Rows are never split. Consecutive rows with the same ``key`` stay together, so the caller must bound group sizes.
    """
    for batch in _align_batches_to_groups(batches, key) if key else batches:
        row_bytes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        candidate_starts = (
            find_runs(batch[key].to_numpy())[0] if key else np.arange(batch.num_rows)
        )
        starts = candidate_starts[
            find_runs(counts_to_offsets(row_bytes)[candidate_starts] // chunk_bytes)[0]
        ]
        for start, count in zip(starts, np.diff(starts, append=batch.num_rows)):
            yield batch.slice(start, count)
        # Python workers are reused across tasks and would otherwise retain Arrow's peak memory allocation.
        pa.default_memory_pool().release_unused()


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_runs(combined[key].to_numpy())[0][-1]
        pending = [combined.slice(last_group_start)]
        yield combined.slice(0, last_group_start)
    yield from pending


def map_chunks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    key: str | None = None,
) -> DataFrame:
    """Apply ``compute`` to each chunk of ``df``. With ``key``, groups are never split across chunks."""
    output_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes, key):
            yield to_record_batch(compute(chunk), output_schema)

    return (cluster_by_key(df, key) if key else df).mapInArrow(process_batches, schema)


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by ``key`` so that each group is contiguous within one partition."""
    return df.repartition(key).sortWithinPartitions(key)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    source: Column | None = None,
) -> DataFrame:
    """Add or replace columns by applying ``compute`` to chunks of ``source``, which defaults to the text column.

    Only that column is sent to the Python workers, and no shuffle is needed.
    """
    output_schema = ddl_to_arrow_schema(schema)

    def process_arrays(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            (pa.record_batch([values], ["source"]) for values in arrays), chunk_bytes
        ):
            yield to_record_batch(
                compute(chunk["source"]), output_schema
            ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    compute_udf = F.arrow_udf(process_arrays, schema).asNondeterministic()
    struct_col = temp_column_name()
    annotated_df = df.withColumn(
        struct_col, compute_udf(text_column() if source is None else source)
    )
    return (
        annotated_df.drop(*output_schema.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )
