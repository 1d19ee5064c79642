"""Write deliveries to the landing area, one folder each. A folder becomes visible only once fully written."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.session import default_settings
from visitmart.sources import files
from visitmart.sources.schemas import ARRIVAL_RECORDS_SCHEMA, drop_fields
from visitmart.sources.tables import UNSORTED_WRITE_SETTINGS

LANDED_RECORDS_SCHEMA = drop_fields(ARRIVAL_RECORDS_SCHEMA, "source_file")


def read_deliveries(
    spark: SparkSession, root: str, file_format: str, pattern: str = "*"
) -> DataFrame:
    """Recursively read the Parquet, ORC or JSON-lines files under ``root`` whose names match ``pattern``.

    Schemas are merged across files. ``source_file`` defaults to the file name for records that lack one.
    Fails on a corrupt file or line.
    """
    records = spark.read.load(
        root,
        file_format,
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
        mergeSchema=True,
        mode="FAILFAST",
    )
    source_file_columns = [
        name for name in records.columns if name.lower() == "source_file"
    ]
    return records.withColumn(
        "source_file",
        F.coalesce(
            *source_file_columns, files.unescape_path_name(F.col("_metadata.file_name"))
        ),
    )


def land_records(records: DataFrame, landing_path: str) -> list[str]:
    """Write each source file's records as JSON lines to a folder named after the file's stem.

    Records are not filtered or merged, and null fields are omitted. Returns the new folder names. If any
    folder already exists, raises ``FileExistsError`` without committing any of them.
    """
    records_with_folder = records.withColumn(
        "folder", F.substring_index("source_file", ".", 1)
    ).drop("source_file")
    return _land_folders(
        records_with_folder, landing_path, "json", ignoreNullFields="true"
    )


def land_lines(lines: DataFrame, landing_path: str) -> list[str]:
    """Write each ``line_text`` unchanged to the new folder named in its ``folder`` column."""
    return _land_folders(lines.select("folder", "line_text"), landing_path, "text")


def land_text(lines: DataFrame, path: str, header: str | None = None) -> None:
    """Write each ``line_text`` unchanged to a single new folder. Each file starts with ``header``, if given."""
    line = F.col("line_text")
    if header is not None:
        is_first_in_partition = F.monotonically_increasing_id() % (1 << 33) == 0
        line = F.explode(
            F.when(F.col("starts_file"), F.array(F.lit(header), line)).otherwise(
                F.array(line)
            )
        )
        lines = lines.withColumn("starts_file", is_first_in_partition)
    lines.select(line).write.option("maxRecordsPerFile", 0).text(path)


def read_landed_records(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read the output of ``land_records`` and add a ``folder`` column. Fails on a corrupt line."""
    landed_df = spark.read.json(
        landing_path, LANDED_RECORDS_SCHEMA, mode="FAILFAST", recursiveFileLookup=True
    )
    return landed_df.select(
        files.containing_folder_name().alias("folder"), *LANDED_RECORDS_SCHEMA.names
    )


def stage_folders(
    rows: DataFrame, landing_path: str, file_format: str, **options: str
) -> dict[str, str]:
    """Write rows, partitioned by ``folder``, to a hidden staging folder under ``landing_path``.

    Returns the staging path for each folder name. Runs as one job without a shuffle: input splits follow the
    source files, so a large delivery keeps its parallelism.
    """
    spark = rows.sparkSession
    staging_path = (
        f"{files.make_temporary_folder(spark, landing_path, '_staging')}/rows"
    )
    with default_settings(spark, UNSORTED_WRITE_SETTINGS):
        rows.write.save(staging_path, file_format, partitionBy="folder", **options)
    return {
        unquote(name.removeprefix("folder=")): f"{staging_path}/{name}"
        for name in files.list_visible_names(spark, staging_path)
    }


def commit_staged_folders(
    spark: SparkSession, staged_paths: Mapping[str, str], landing_path: str
) -> None:
    """Move staged folders into ``landing_path``. Fails before moving any if a destination already exists."""
    conflicts = sorted(
        staged_paths.keys() & files.list_visible_names(spark, landing_path)
    )
    if conflicts:
        raise FileExistsError(
            f"already landed in {landing_path}: {', '.join(conflicts)}"
        )
    for folder in sorted(staged_paths):
        files.move(spark, staged_paths[folder], f"{landing_path}/{folder}")


def _land_folders(
    rows: DataFrame, landing_path: str, file_format: str, **options: str
) -> list[str]:
    staged_paths = stage_folders(rows, landing_path, file_format, **options)
    commit_staged_folders(rows.sparkSession, staged_paths, landing_path)
    return sorted(staged_paths)
