"""Parquet tables with explicit schemas."""

import re
import secrets
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitmart.functions.keys import all_of, is_in_null_safe
from visitmart.session import default_settings
from visitmart.sources import files
from visitmart.sources.schemas import DOUBLE, INT, LONG

COMPRESSION = "zstd"
# High enough for most table partitions to get their own shuffle partition, so that splitting a skewed one does not
# also fragment small ones. Spark coalesces the excess shuffle partitions.
REBALANCE_PARTITIONS = 2000
# Matches the entries Spark writes to a table folder: data files and partition folders.
_TABLE_ENTRY_PATTERN = re.compile(r"part-.*\.parquet|\w+=.*")
# The placeholder for null in partition folder names, and converters for non-null partition values.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_VALUE_CONVERTERS = {DOUBLE: float, INT: int, LONG: int}
# By default, parallel partition discovery runs one task per folder, and each takes longer to schedule than to run.
_PARTITION_DISCOVERY_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"
}

# Partitioned writes have per-file overhead. Without this setting, a load of a few megabytes
# is coalesced into one task, which then opens hundreds of files sequentially.
_SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
# A task that writes to only a few partitions can keep a writer open for each instead of sorting its rows first.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).where(F.lit(False))


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it requires no Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def as_partition_value(value: object) -> object:
    """Normalize an empty string to null, since partition folder names do not distinguish the two."""
    return None if value == "" else value


@dataclass(frozen=True)
class Table:
    """A folder of compressed Parquet files, optionally partitioned."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The name of the folder, without its extension."""
        return self.path.rstrip("/").rpartition("/")[2].removesuffix(".parquet")

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return files.exists(self.spark, self.path)

    def read(self, **filters: Collection) -> DataFrame:
        """Read the table with its declared types and column order.

        ``filters`` maps column names to allowed values. A DataFrame filter would list every file in the table
        before pruning; this avoids listing the contents of non-matching partitions.
        """
        can_prune = not filters.keys().isdisjoint(self.partition_by) and self.exists()
        rows = self.read_folders(
            self.partitions(**filters).values() if can_prune else [""]
        )
        return (
            rows.where(
                all_of(
                    is_in_null_safe(name, values) for name, values in filters.items()
                )
            )
            if filters
            else rows
        )

    def read_or_empty(self, **filters: Collection) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist."""
        return (
            self.read(**filters)
            if self.exists()
            else create_empty_df(self.spark, self.schema)
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders, specified relative to the table path."""
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with default_settings(self.spark, _PARTITION_DISCOVERY_SETTINGS):
            return reader.parquet(
                *(f"{self.path}/{folder}" for folder in folders)
            ).select(*self.schema.names)

    def partitions(self, **filters: Collection) -> dict[tuple, str]:
        """Map partition values to relative folder paths for the partitions that match ``filters``."""
        partition_paths = {(): ""}
        for column in self.partition_by:
            allowed_values = set(map(as_partition_value, filters.get(column, ())))
            partition_paths = {
                (*values, value): f"{parent}{name}/"
                for values, parent in partition_paths.items()
                for name in files.list_visible_names(
                    self.spark, f"{self.path}/{parent}"
                )
                if (value := self._folder_value(column, name)) in allowed_values
                or column not in filters
            }
        return partition_paths

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.save(self.gather(rows), "overwrite")

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the partition columns to reduce the number of files per partition.

        Unlike ``repartition``, a rebalance splits a partition that is too large for one task.
        """
        return (
            rows.hint("rebalance", REBALANCE_PARTITIONS, *self.partition_by)
            if self.partition_by
            else rows
        )

    def save(self, rows: DataFrame, mode: str) -> None:
        """Write the columns of ``rows`` that are in the table schema, without repartitioning.

        Overwrite mode replaces the whole table. To guard against mistyped paths, it fails if the folder has non-table entries.
        """
        if mode == "overwrite":
            self._require_only_table_entries()
        output_df = rows.select(
            *(name for name in self.schema.names if name in rows.columns)
        )
        options = {
            "partitionOverwriteMode": "static",
            # Without a unique attempt ID, writes share a staging folder and would commit files left by a crashed application.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        with default_settings(
            rows.sparkSession, _SMALL_WRITE_SETTINGS if self.partition_by else {}
        ):
            output_df.write.options(**options).parquet(
                self.path, mode, list(self.partition_by), COMPRESSION
            )

    def _folder_value(self, column: str, folder: str) -> object:
        text = unquote(folder.partition("=")[2])
        return (
            None
            if text == NULL_PARTITION_VALUE
            else _PARTITION_VALUE_CONVERTERS.get(self.schema[column].dataType, str)(
                text
            )
        )

    def _require_only_table_entries(self) -> None:
        for name in files.list_visible_names(self.spark, self.path):
            if not _TABLE_ENTRY_PATTERN.fullmatch(name):
                raise FileExistsError(
                    f"{self.path} is not replaced, because {name} in it is no part of a table"
                )


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, using the DataFrame's schema, and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()
