"""Distributed reader for the monthly border arrival files, which are delivered in SAS7BDAT format."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitmart.sources import sas_pages
from visitmart.sources.schemas import ARRIVAL_RECORDS_SCHEMA, DOUBLE, TEXT, schema_of

SAS_FILES = "*.sas7bdat"
SPLIT_BYTES = 128 << 20

# Pickle by value so that executors need pandas and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(sas_pages)


def read_sas(
    spark: SparkSession,
    root: str,
    schema: StructType = ARRIVAL_RECORDS_SCHEMA,
    pattern: str = SAS_FILES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Recursively read the compressed or uncompressed SAS files under ``root`` whose names match ``pattern``.

    Files are divided into splits of ``split_bytes``, so a large file is decoded in parallel. Column names are
    matched case-insensitively; missing columns are null and columns not in ``schema`` are ignored.
    ``source_file`` is the file name. SAS pads strings with spaces, so trailing spaces are lost and empty
    strings become null. Dates remain day offsets. Fails if no SAS files are found or a file is corrupt.
    """
    files_df = _list_files(spark, root, pattern)
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits_df = files_df.select(
        "path", "length", F.explode(start_offsets).alias("start")
    ).select(
        "path", "start", F.least(F.col("start") + split_bytes, "length").alias("end")
    )
    num_splits, total_bytes = splits_df.agg(
        F.count("*"), F.sum(F.col("end") - F.col("start"))
    ).first()
    if num_splits == 0:
        raise FileNotFoundError(f"no SAS files under {root}")
    num_partitions = min(
        num_splits,
        max(spark.sparkContext.defaultParallelism, total_bytes // SPLIT_BYTES),
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                yield from sas_pages.decode_range(
                    split["path"], split["start"], split["end"], arrow_schema
                )

    return splits_df.repartition(num_partitions).mapInArrow(decode_splits, schema)


def infer_merged_schema(
    spark: SparkSession,
    root: str,
    base_schema: StructType = ARRIVAL_RECORDS_SCHEMA,
    pattern: str = SAS_FILES,
) -> StructType:
    """Return ``base_schema`` followed by any extra columns found in the files. Only file metadata is read."""

    def read_column_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(sas_pages.describe_columns, batch["path"].to_pylist())

    extra_columns = (
        _list_files(spark, root, pattern)
        .mapInArrow(read_column_metadata, "name string, is_text boolean")
        .where(~F.col("name").isin(base_schema.names))
        .groupBy("name")
        .agg(F.bool_or("is_text"))
        .collect()
    )
    extra_types = {
        name: TEXT if is_text else DOUBLE for name, is_text in sorted(extra_columns)
    }
    return StructType([*base_schema, *schema_of(**extra_types)])


def _list_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    files_df = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files_df.select("path", "length")
