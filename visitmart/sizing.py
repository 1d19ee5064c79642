"""Scale the parallelism of large aggregations to their input row count.

When grouping keys are nearly unique, each task holds all its rows in memory. Spark uses a fixed number of shuffle
partitions and sizes tasks by compressed bytes, so per-task memory would grow with the input. These helpers raise the
task count instead. The plan is unchanged: unlike with ``repartition``, duplicates are combined before the shuffle.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from visitmart.session import default_settings, create_scratch_folder
from visitmart.sources.tables import overwrite_table

ROWS_PER_TASK_SETTING = "spark.visitmart.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def scaled_parallelism(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that scales scan and shuffle parallelism for ``row_count`` rows."""
    return default_settings(spark, _parallelism_settings(spark, row_count))


def compute_with_scaled_parallelism(df: DataFrame, row_count: int) -> DataFrame:
    """Compute ``df`` with enough parallelism for ``row_count`` input rows.

    A lazy plan does not capture session settings, so if ``df`` needs more tasks than the session provides, it is
    eagerly materialised to a scratch table. Otherwise it is returned unevaluated.
    """
    spark = df.sparkSession
    settings = _parallelism_settings(spark, row_count)
    if not settings:
        return df
    with default_settings(spark, settings):
        return overwrite_table(
            df, f"{create_scratch_folder(spark, 'result')}/rows.parquet"
        )


def _parallelism_settings(spark: SparkSession, row_count: int) -> dict[str, str]:
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    required_tasks = math.ceil(row_count / rows_per_task)
    cores = spark.sparkContext.defaultParallelism
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_tasks <= min(cores, partitions):
        return {}
    task_count = max(required_tasks, cores)
    return {
        "spark.sql.files.minPartitionNum": str(task_count),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(task_count, partitions)
        ),
        # A lower advisory size would also limit AQE coalescing, but would produce small files in partitioned writes.
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(task_count),
    }
