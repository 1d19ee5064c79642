"""Entry points that backfill each streaming job from the source tables in ``location``.

Deliveries land in three consecutive loads. After each load, the job resumes from its checkpoint, processes
the available data and stops, as in a scheduled run. Every function returns the job's final result,
which is stored in a scratch folder for the lifetime of the application.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitmart.plans.star import open_star
from visitmart.session import create_scratch_folder
from visitmart.sources.inputs import read_source
from visitmart.sources.json_lines import FACT_FIELDS
from visitmart.sources.warehouse import Warehouse
from visitmart.streaming.backfill import backfill_lines, backfill_records
from visitmart.streaming.landed_json import DeliveryValidationJob, FactLoadJob
from visitmart.streaming.stays import DepartureMatchJob, OpenStaysJob
from visitmart.streaming.traffic import (
    DailyCloseJob,
    MonthlyTotalsJob,
    WeeklyTrafficJob,
)


def stream_fact_load(spark: SparkSession, location: str) -> DataFrame:
    """Load the fact table as JSON files land, writing each visit exactly once."""
    root = create_scratch_folder(spark, "stream")
    job = FactLoadJob(
        spark, root, open_star(spark, location).states, Warehouse(spark, root).fact
    )
    return backfill_lines(job, read_source(spark, location, "arrival_json_lines")).drop(
        "person_id"
    )


def stream_delivery_gate(
    spark: SparkSession, location: str, max_bad_share: float = 0.02
) -> DataFrame:
    """Validate each delivery as its JSON lines land, to detect corrupt data before the monthly load."""
    job = DeliveryValidationJob(
        spark, create_scratch_folder(spark, "stream"), max_bad_share
    )
    return backfill_lines(job, read_source(spark, location, "arrival_json_lines"))


def stream_monthly_totals(spark: SparkSession, location: str) -> DataFrame:
    """Incrementally update visit counts and mean age per state and month as records land."""
    job = MonthlyTotalsJob(
        spark, create_scratch_folder(spark, "stream"), open_star(spark, location).states
    )
    return backfill_records(
        job, read_source(spark, location, "arrival_records"), FACT_FIELDS
    )


def stream_weekly_traffic(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate each state's air traffic over a seven-day sliding window, normalized by population."""
    job = WeeklyTrafficJob(
        spark, create_scratch_folder(spark, "stream"), open_star(spark, location).states
    )
    columns = ("cicid", "i94mode", "i94addr", "arrdate")
    return backfill_records(
        job, read_source(spark, location, "arrival_records"), columns
    )


def stream_daily_close(
    spark: SparkSession, location: str, grace_days: int = 14
) -> DataFrame:
    """Finalize daily air record counts after a grace period and route late records to a separate table."""
    job = DailyCloseJob(spark, create_scratch_folder(spark, "stream"), grace_days)
    return backfill_records(job, read_source(spark, location, "arrival_records"))


def stream_open_stays(
    spark: SparkSession, location: str, as_of: date = date(2017, 3, 31)
) -> DataFrame:
    """Track admissions with no reported departure and how many days each has been open on ``as_of``."""
    job = OpenStaysJob(spark, create_scratch_folder(spark, "stream"), as_of)
    columns = ("admnum", "source_file", "cicid", "i94addr", "arrdate", "depdate")
    return backfill_records(
        job, read_source(spark, location, "arrival_records"), columns
    )


def stream_departure_match(
    spark: SparkSession, location: str, max_days: int = 90
) -> DataFrame:
    """Match open filings with the departure reports that follow them within ``max_days``."""
    job = DepartureMatchJob(spark, create_scratch_folder(spark, "stream"), max_days)
    columns = ("admnum", "dtadfile", "arrdate", "depdate")
    return backfill_records(
        job, read_source(spark, location, "arrival_records"), columns
    )
