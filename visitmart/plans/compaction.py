"""Compact the small files that repeated loads leave in the fact table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.operators.joins import broadcast_if_small
from visitmart.plans.fact import in_file_order
from visitmart.plans.gates import GateError
from visitmart.plans.incremental import loaded_files, monthly_summary, withdrawn_files
from visitmart.session import checkpoint_to_shared_folder
from visitmart.sources.swaps import recover_pending_swap
from visitmart.sources.versions import VersionStore
from visitmart.sources.warehouse import FactTable, Warehouse, open_warehouse

# A visit takes about six bytes on disk, so this produces files of roughly 120 MB.
ROWS_PER_FILE = 20_000_000


def compact_warehouse(
    releases: VersionStore, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Publish a new warehouse version in ``releases`` with a compacted fact table, and return the ``compact`` report.

    Readers switch only once the copy is complete and verified. Loads must not run concurrently.
    """
    current = open_warehouse(releases.spark, releases.root)
    next_version = releases.next_number()
    compacted = Warehouse(releases.spark, releases.folder(next_version))
    for table in current.tables:
        recover_pending_swap(table)
    for source, target in zip(current.dimensions, compacted.dimensions):
        if source.exists():
            target.replace(source.read())
    if monthly_summary(current).current():
        monthly_summary(compacted).write(monthly_summary(current).read())
    report = compact(current.fact, compacted.fact.path, rows_per_file)
    releases.commit(next_version)
    return report


def compact(
    fact: FactTable, target_path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Copy a fact table to the new directory ``target_path``, with the same partitions in as few files as fit.

    The source is not modified. Raises ``GateError`` if any partition's row count or total stay differs.
    Returns one row per partition with ``visits``, ``stay_days``, ``files_before``, ``files_after``
    and ``bytes_after``.
    """
    compacted = replace(fact, path=target_path)
    visits = fact.read()
    stats_before = checkpoint_to_shared_folder(
        _partition_stats(visits, fact.partition_by)
    )

    # Use one shuffle key per output file, so a large partition is split across as many tasks as it needs.
    file_counts = stats_before.select(
        "partition", F.ceil(F.col("visits") / rows_per_file).alias("files_needed")
    )
    repartitioned = (
        visits.join(
            broadcast_if_small(file_counts),
            F.struct(*fact.partition_by) == F.col("partition"),
        )
        .repartition(
            *fact.partition_by, F.pmod(F.xxhash64("person_id"), "files_needed")
        )
        .select(*fact.schema.names)
    )
    compacted.save(in_file_order(fact, repartitioned), "errorifexists")
    for open_manifest in (loaded_files, withdrawn_files):
        if open_manifest(fact).exists():
            open_manifest(compacted).save(
                open_manifest(fact).read().distinct(), "errorifexists"
            )

    stats_after = _partition_stats(compacted.read(), fact.partition_by)
    comparison = checkpoint_to_shared_folder(
        stats_before.alias("old")
        .join(stats_after.alias("new"), "partition", "full")
        .select(
            "partition.*",
            "new.visits",
            "new.stay_days",
            F.col("old.files").alias("files_before"),
            F.col("new.files").alias("files_after"),
            F.col("new.bytes").alias("bytes_after"),
            (
                F.struct("old.visits", "old.stay_days")
                != F.struct("new.visits", "new.stay_days")
            ).alias("differs"),
        )
    )
    mismatch = comparison.filter("differs").first()
    if mismatch:
        raise GateError(
            f"the copy at {target_path} differs from {fact.path}: {mismatch}"
        )
    return comparison.drop("differs")


def _partition_stats(visits: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Return the row count, total days stayed, file count and bytes per ``partition`` of a stored fact table."""
    return (
        visits.groupBy(*partition_by, "_metadata.file_name", "_metadata.file_size")
        .agg(F.count("*").alias("visits"), F.sum("stayed_days").alias("stay_days"))
        .groupBy(F.struct(*partition_by).alias("partition"))
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("stay_days").alias("stay_days"),
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
        )
    )
