"""Incrementally load deliveries into the fact table and refresh its monthly summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.functions.measures import coalesce_zero
from visitmart.operators.changes import prune_by_layout, find_new_keys
from visitmart.operators.joins import broadcast_if_small, filter_by_membership
from visitmart.operators.visits import (
    PERIOD_KEY,
    STATE_PERIOD_KEY,
    filter_eligible_records,
    cast_integer_columns,
)
from visitmart.plans.fact import append_new_visits
from visitmart.session import checkpoint_to_shared_folder
from visitmart.sources import files
from visitmart.sources.schemas import (
    DELIVERIES_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    schema_of,
)
from visitmart.sources.tables import Table
from visitmart.sources.versions import SnapshotTable
from visitmart.sources.warehouse import FactTable, Warehouse

SUMMARY_SCHEMA = schema_of(
    state=TEXT,
    arrival_year=INT,
    arrival_month=INT,
    visits=LONG,
    avg_age=DOUBLE,
    avg_stay=DOUBLE,
    visits_added=LONG,
    last_person_id=LONG,
)


def loaded_files(fact: FactTable) -> Table:
    """Return the manifest of deliveries loaded into the fact table.

    It is stored in a hidden subdirectory of the table, so a full rebuild resets it along with the data.
    """
    return Table(
        fact.spark, f"{fact.path}/_loads/loaded_files.parquet", DELIVERIES_SCHEMA
    )


def withdrawn_files(fact: FactTable) -> Table:
    """Return the manifest of deliveries retracted from the fact table since its last full rebuild."""
    return Table(
        fact.spark, f"{fact.path}/_loads/withdrawn_files.parquet", DELIVERIES_SCHEMA
    )


def exclude_retracted_deliveries(records: DataFrame, fact: FactTable) -> DataFrame:
    """Drop records whose delivery was retracted from the fact table."""
    retracted = withdrawn_files(fact)
    if not retracted.exists():
        return records
    return records.join(
        broadcast_if_small(retracted.read()), "source_file", "left_anti"
    )


def append_deliveries(
    records: DataFrame, warehouse: Warehouse, deliveries: DataFrame | None = None
) -> None:
    """Append new visits from deliveries that are not loaded yet. ``records`` must contain complete deliveries.

    Deliveries are marked as loaded only after their visits are written. If the job fails in between, the
    next run rereads them and adds no duplicates. When ``deliveries`` provides the file names, already
    loaded files are never opened.
    """
    manifest = loaded_files(warehouse.fact)
    source_files = records.select("source_file") if deliveries is None else deliveries
    pending_files = checkpoint_to_shared_folder(
        find_new_keys(source_files, manifest.read_or_empty(), ["source_file"])
    )
    if warehouse.fact.exists() and pending_files.isEmpty():
        return
    eligible_records = filter_eligible_records(
        filter_by_membership(records, pending_files), warehouse.states.read()
    )
    append_new_visits(
        warehouse.fact, eligible_records.withColumnRenamed("source_file", "first_file")
    )
    manifest.save(pending_files, "append")


def monthly_summary(warehouse: Warehouse) -> SnapshotTable:
    """Return the dashboard summary table of visit count, mean age and mean stay per state and month."""
    return SnapshotTable(
        warehouse.spark,
        f"{warehouse.root}/summary_tables/monthly_summary",
        SUMMARY_SCHEMA,
    )


def refresh_summary(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Refresh the monthly summary, reading only the months that have new visits.

    IDs increase with each load, so the highest summarised ID serves as a high-water mark, and Parquet
    skips all older files when looking for new visits. ``visits_added`` is each group's change in this
    refresh. A full load reassigns all IDs, so the next refresh recomputes everything. Pass ``rebuild``
    to force a full refresh after a reload that left a month without visits.
    """
    summary = monthly_summary(warehouse)
    existing = summary.read()
    visits = warehouse.fact.read()
    (high_water_mark,) = existing.agg(F.max("last_person_id")).first()
    # A full load replaces the fact table directory, which also removes this marker.
    marker_path = f"{warehouse.fact.path}/_loads/summarised"
    ids_unchanged = files.exists(warehouse.spark, marker_path)
    full_refresh = rebuild or high_water_mark is None or not ids_unchanged
    if not full_refresh:
        visits = prune_by_layout(
            visits, visits.filter(F.col("person_id") > high_water_mark), PERIOD_KEY
        )

    recomputed = checkpoint_to_shared_folder(
        cast_integer_columns(visits)
        .groupBy(*STATE_PERIOD_KEY)
        .agg(
            F.count("*").alias("visits"),
            F.avg("age").alias("avg_age"),
            F.avg("stayed_days").alias("avg_stay"),
            F.max("person_id").alias("last_person_id"),
        )
        .join(
            existing.select(*STATE_PERIOD_KEY, F.col("visits").alias("earlier_visits")),
            STATE_PERIOD_KEY,
            "left",
        )
        .withColumn("visits_added", F.col("visits") - coalesce_zero("earlier_visits"))
        .drop("earlier_visits")
    )
    refreshed_periods = recomputed.select(F.struct(*PERIOD_KEY).alias("period"))
    unchanged = existing.join(
        refreshed_periods, F.struct(*PERIOD_KEY) == F.col("period"), "left_anti"
    )
    summary.write(
        recomputed
        if full_refresh
        else unchanged.withColumn("visits_added", F.lit(0)).unionByName(recomputed)
    )
    if not ids_unchanged:
        files.write_marker(warehouse.spark, marker_path)
