"""Jobs that a scheduler runs against a persistent warehouse. Each function is a ``visitmart.cli`` command.

Paths are Hadoop URIs. ``sources`` points to a landing area or a folder of source tables.
"""

from collections.abc import Collection
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from visitmart.operators.dimensions import DEFAULT_SCOPE, Scope
from visitmart.operators.visits import build_visits
from visitmart.plans import (
    compaction,
    fact,
    gates,
    incremental,
    merges,
    monthly,
    publishing,
    revisions,
)
from visitmart.plans.admissions import AdmissionsTable
from visitmart.plans.change_feed import export_changes
from visitmart.plans.named_tables import register_star
from visitmart.sizing import scaled_parallelism
from visitmart.sources import json_lines
from visitmart.sources.inputs import LandingArea, open_sources
from visitmart.sources.landing import land_records, read_deliveries
from visitmart.sources.sas import SAS_FILES, infer_merged_schema, read_sas
from visitmart.sources.versions import VersionStore
from visitmart.sources.warehouse import (
    PARTITION_BY_PERIOD,
    PARTITION_BY_STATE,
    open_warehouse,
)
from visitmart.streaming.landed_json import DeliveryValidationJob, FactLoadJob
from visitmart.streaming.stays import DepartureMatchJob, OpenStaysJob
from visitmart.streaming.traffic import (
    DailyCloseJob,
    MonthlyTotalsJob,
    WeeklyTrafficJob,
)

FileFormat = Literal["sas", "parquet", "orc", "json"]
StepName = Literal[
    "us_states",
    "temperature_us_states",
    "immigration_data",
    "dimension_gate",
    "fact_gate",
]
StreamName = Literal[
    "fact",
    "delivery_gate",
    "monthly_totals",
    "weekly_traffic",
    "daily_close",
    "open_stays",
    "departure_match",
]


def land(
    spark: SparkSession,
    folder: str,
    landing: str,
    pattern: str | None = None,
    file_format: FileFormat = "sas",
) -> None:
    """Convert each file in a folder tree into its own folder of JSON lines in a landing area.

    All columns are kept. If any target folder already exists, nothing is written; use the pattern to select
    only new files. Parquet, ORC and JSON records that have a ``source_file`` are written under that name.
    """
    if file_format == "sas":
        pattern = pattern or SAS_FILES
        records = read_sas(
            spark, folder, infer_merged_schema(spark, folder, pattern=pattern), pattern
        )
    else:
        records = read_deliveries(spark, folder, file_format, pattern or "*")
    land_records(records, LandingArea(spark, landing).arrivals_path)


def load(
    spark: SparkSession,
    sources: str,
    warehouse: str,
    scope: Scope = DEFAULT_SCOPE,
    by_period: bool = False,
    only: Collection[StepName] = (),
    run_id: str | None = None,
) -> None:
    """Rebuild both dimensions and the fact table in place and run the quality gates, or run only selected steps.

    With a run id, completed steps are recorded, and rerunning with that id resumes after the last one. A new
    fact table is partitioned by state and month or, for monthly incremental loads, by period.
    """
    target = open_warehouse(
        spark, warehouse, PARTITION_BY_PERIOD if by_period else PARTITION_BY_STATE
    )
    steps = monthly.load_steps(open_sources(spark, sources), target, scope)
    selected_steps = [step for step in steps if not only or step.name in only]
    if run_id is None:
        monthly.run_steps(selected_steps)
    else:
        monthly.resume_load(selected_steps, monthly.open_journal(target, run_id))


def publish(
    spark: SparkSession,
    sources: str,
    warehouse: str,
    scope: Scope = DEFAULT_SCOPE,
    by_period: bool = False,
) -> None:
    """Build the star schema as a new release, and switch readers to it only if all its tables are non-empty."""
    layout = PARTITION_BY_PERIOD if by_period else PARTITION_BY_STATE
    if not publishing.build_and_publish(
        open_sources(spark, sources), VersionStore(spark, warehouse), scope, layout
    ):
        raise gates.GateError(
            f"the new release of {warehouse} has an empty table and was not published"
        )


def check(spark: SparkSession, warehouse: str, thorough: bool = False) -> None:
    """Fail unless both dimensions and the fact table exist and are non-empty.

    A thorough check scans the whole fact table, and also fails on duplicate ids or visits and on unknown states.
    """
    target = open_warehouse(spark, warehouse)
    gates.require_non_empty(target.tables)
    if thorough:
        gates.require_integrity(target)


def append(spark: SparkSession, sources: str, warehouse: str) -> None:
    """Append new visits from unprocessed deliveries to the fact table."""
    inputs = open_sources(spark, sources)
    target = open_warehouse(spark, warehouse, PARTITION_BY_PERIOD)
    # List deliveries first, so one that arrives mid-run cannot be marked as loaded without being read.
    deliveries = inputs.deliveries
    incremental.append_deliveries(inputs.fact_records, target, deliveries)


def reload(
    spark: SparkSession, sources: str, warehouse: str, year: int, month: int
) -> None:
    """Overwrite one reporting month of the fact table from the current source data."""
    inputs = open_sources(spark, sources)
    target = open_warehouse(spark, warehouse, PARTITION_BY_PERIOD)
    records = incremental.exclude_retracted_deliveries(inputs.fact_records, target.fact)
    with scaled_parallelism(spark, inputs.record_estimate):
        fact.reload_month(
            target.fact, build_visits(records, target.states.read()), year, month
        )


def retract(spark: SparkSession, sources: str, warehouse: str, delivery: str) -> None:
    """Remove a retracted delivery from the fact table, keeping visits that also appear in another delivery.

    Leave the delivery in the sources until this has run, and remove it before the next full load.
    """
    revisions.retract_delivery(
        open_sources(spark, sources).fact_records,
        open_warehouse(spark, warehouse),
        delivery,
    )


def rollover(
    spark: SparkSession, sources: str, warehouse: str, race: str = DEFAULT_SCOPE.race
) -> DataFrame:
    """Update the star schema to the current source census, inserting and deleting visits for added and removed states."""
    inputs = open_sources(spark, sources)
    return revisions.roll_over_census(
        inputs.cities,
        inputs.fact_records,
        open_warehouse(spark, warehouse),
        Scope(race),
    )


def changes(
    spark: SparkSession, old_warehouse: str, new_warehouse: str, output: str
) -> DataFrame:
    """Export the inserts and deletes that sync a copy of the old warehouse's fact table with the new one."""
    return export_changes(
        open_warehouse(spark, old_warehouse).fact,
        open_warehouse(spark, new_warehouse).fact,
        output,
    )


def register(spark: SparkSession, warehouse: str, database: str) -> None:
    """Register the three tables in the Spark SQL catalog, or refresh their partition metadata."""
    register_star(open_warehouse(spark, warehouse), database)


def compact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compact the fact table into fewer files, as a new release."""
    return compaction.compact_warehouse(VersionStore(spark, warehouse))


def summarise(spark: SparkSession, warehouse: str, rebuild: bool = False) -> DataFrame:
    """Refresh the monthly summary for months with new visits, or rebuild it in full."""
    target = open_warehouse(spark, warehouse)
    incremental.refresh_summary(target, rebuild)
    return incremental.monthly_summary(target).read()


def merge_admissions(spark: SparkSession, sources: str, warehouse: str) -> DataFrame:
    """Merge new deliveries into the table that holds the current record for each admission."""
    table = AdmissionsTable(spark, warehouse)
    inputs = open_sources(spark, sources)
    deliveries = inputs.deliveries
    table.apply_deliveries(inputs.records, deliveries)
    return table.current.read()


def merge_census(
    spark: SparkSession, sources: str, warehouse: str, race: str = DEFAULT_SCOPE.race
) -> DataFrame:
    """Merge a census into the cumulative table of states from all censuses."""
    table = merges.open_merged_states(spark, warehouse)
    merges.merge_census(table, open_sources(spark, sources).cities, Scope(race))
    return table.read()


def merge_temperatures(spark: SparkSession, sources: str, warehouse: str) -> DataFrame:
    """Upsert readings into the worldwide temperature history, averaging multiple readings for the same month."""
    table = merges.open_temperature_history(spark, warehouse)
    readings = merges.mean_readings(open_sources(spark, sources).readings)
    merges.upsert_readings(table, readings.dropna(subset="average_temperature"))
    return table.read()


def stream(
    spark: SparkSession,
    job: StreamName,
    landing: str,
    warehouse: str,
    every: str | None = None,
    max_batch_bytes: int = 16 << 30,
) -> DataFrame:
    """Run a streaming job on files landed since its last run, or keep it running at an interval such as '5 minutes'.

    A large backlog is processed in micro-batches of whole files, each up to the given size.
    """
    target = open_warehouse(spark, warehouse, PARTITION_BY_PERIOD)
    job_root = f"{warehouse}/streams/{job}"
    line_jobs = {
        "fact": lambda: FactLoadJob(spark, job_root, target.states.read(), target.fact),
        "delivery_gate": lambda: DeliveryValidationJob(spark, job_root),
    }
    record_jobs = {
        "monthly_totals": lambda: MonthlyTotalsJob(
            spark, job_root, target.states.read()
        ),
        "weekly_traffic": lambda: WeeklyTrafficJob(
            spark, job_root, target.states.read()
        ),
        "daily_close": lambda: DailyCloseJob(spark, job_root),
        "open_stays": lambda: OpenStaysJob(spark, job_root, date.today()),
        "departure_match": lambda: DepartureMatchJob(spark, job_root),
    }
    selected_job = (line_jobs | record_jobs)[job]()
    arrivals_path = LandingArea(spark, landing).arrivals_path
    lines = json_lines.stream_lines(
        spark, arrivals_path, maxBytesPerTrigger=str(max_batch_bytes)
    )
    stream_df = lines if job in line_jobs else json_lines.arrival_records(lines)
    if every:
        selected_job.start(stream_df, processingTime=every).awaitTermination()
    else:
        selected_job.catch_up(stream_df)
    return selected_job.result()


COMMANDS = (
    land,
    load,
    publish,
    check,
    append,
    reload,
    retract,
    rollover,
    changes,
    register,
    compact,
    summarise,
    merge_admissions,
    merge_census,
    merge_temperatures,
    stream,
)
