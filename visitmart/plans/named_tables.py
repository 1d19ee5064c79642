"""Register the star schema as external tables in the Spark catalog so analysts can query it with SQL."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.sources import files
from visitmart.sources.tables import NULL_PARTITION_VALUE
from visitmart.sources.warehouse import Warehouse


def register_star(warehouse: Warehouse, database: str) -> None:
    """Register the three warehouse tables as external tables in ``database`` and sync their partition metadata.

    No data is copied, and dropping a table keeps its files. Call this after every load. An existing external table
    with a different location, such as an earlier release, is re-created; a non-external one raises ``FileExistsError``.
    """
    spark = warehouse.spark
    database_location = _location_literal(spark, f"{warehouse.root}/_sql")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {database_location}"
    )
    for table in warehouse.tables:
        qualified_name = _quote_identifier(database, table.name)
        location = _location_literal(spark, table.path)
        if spark.catalog.tableExists(qualified_name):
            existing_table = spark.catalog.getTable(qualified_name)
            if existing_table.tableType != "EXTERNAL":
                raise FileExistsError(
                    f"{qualified_name} exists and is no external table"
                )
            if existing_table.description != files.qualify_path(spark, table.path):
                spark.sql(f"DROP TABLE {qualified_name}")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        table_ddl = f"({table.schema.toDDL()}) USING parquet {partition_clause} LOCATION {location} COMMENT {location}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified_name} {table_ddl}")
        if table.partition_by:
            spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
        spark.catalog.refreshTable(qualified_name)


def partition_report(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count of each partition in the catalog. Assumes the fact table is partitioned by state.

    ``state`` and ``period`` hold the two partition values, and are null for unpartitioned tables.
    """

    def count_rows_by_partition(table_name: str) -> DataFrame:
        qualified_name = _quote_identifier(database, table_name)
        partition_columns = [
            column.name
            for column in spark.catalog.listColumns(qualified_name)
            if column.isPartition
        ]
        if not partition_columns:
            null_partition_values = F.lit(None).cast("string"), F.lit(None).cast("int")
            return spark.table(qualified_name).agg(
                F.lit(table_name), *null_partition_values, F.count("*")
            )
        partitions = spark.sql(f"SHOW PARTITIONS {qualified_name}").select(
            _partition_key(
                _parse_partition_value(0), _parse_partition_value(1).cast("double")
            )
        )
        row_counts = (
            spark.table(qualified_name)
            .groupBy(_partition_key(*map(F.col, partition_columns)))
            .count()
        )
        return partitions.join(row_counts, "key", "left").select(
            F.lit(table_name), "key.*", F.coalesce("count", F.lit(0))
        )

    table_names = [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ]
    return reduce(DataFrame.union, map(count_rows_by_partition, table_names)).toDF(
        "dataset", "state", "period", "row_count"
    )


def _partition_key(state: Column, period: Column) -> Column:
    return F.struct(state.alias("state"), period.try_cast("int").alias("period")).alias(
        "key"
    )


def _parse_partition_value(level: int) -> Column:
    """Extract the value at ``level`` from the Hive-style path in the ``partition`` column of SHOW PARTITIONS."""
    escaped = F.substring_index(F.split("partition", "/")[level], "=", -1)
    return F.nullif(files.unescape_path_name(escaped), F.lit(NULL_PARTITION_VALUE))


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _location_literal(spark: SparkSession, uri: str) -> str:
    return (
        "'"
        + files.qualify_path(spark, uri).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
