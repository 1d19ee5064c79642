"""Backfill a streaming job from a historical table, in delivery order.

The backlog is written to the job's input directory one load at a time. After each load, the job resumes from its
checkpoint, processes the available data and stops, as in a scheduled run.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.operators.deliveries import delivery_range_filters, numeric_range_filters
from visitmart.sources import json_lines
from visitmart.sources.landing import land_lines, commit_staged_folders, stage_folders
from visitmart.streaming.job import StreamJob


def backfill_records(
    job: StreamJob,
    records_df: DataFrame,
    columns: Iterable[str] = ("*",),
    loads: int = 3,
) -> DataFrame:
    """Backfill a job from the given ``columns`` of arrival records and return its result.

    Each load contains whole deliveries. If there are too few deliveries and the job accepts partial ones,
    the records are split by ``cicid`` range instead.
    """
    input_dir, range_filters = f"{job.root}/inbox", delivery_range_filters(
        records_df, loads
    )
    if len(range_filters) < loads and not job.needs_whole_deliveries:
        range_filters = numeric_range_filters(records_df, "cicid", loads)
    load_folder = F.coalesce(
        *(
            F.when(condition, f"load-{index:06d}")
            for index, condition in enumerate(range_filters)
        ),
        F.lit("rest"),
    )
    backfill_df = records_df.select(*columns, load_folder.alias("folder"))
    staged_folders = stage_folders(backfill_df, input_dir, "parquet")
    stream_df = job.spark.readStream.schema(backfill_df.drop("folder").schema).parquet(
        input_dir, recursiveFileLookup=True
    )
    for folder_name in sorted(staged_folders):
        commit_staged_folders(
            job.spark, {folder_name: staged_folders[folder_name]}, input_dir
        )
        job.catch_up(stream_df)
    return job.result()


def backfill_lines(job: StreamJob, lines_df: DataFrame, loads: int = 3) -> DataFrame:
    """Backfill a job from JSON lines and return its result. Files land individually, so a delivery can span loads."""
    input_dir = f"{job.root}/inbox"
    for index, condition in enumerate(
        numeric_range_filters(lines_df, "line_id", loads)
    ):
        land_lines(lines_df.filter(condition), f"{input_dir}/load-{index:06d}")
        job.catch_up(json_lines.stream_lines(job.spark, input_dir))
    return job.result()
