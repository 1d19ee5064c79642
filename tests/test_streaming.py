"""Test streaming jobs with late data, different micro-batch boundaries and batch replays."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    record,
    make_records_df,
    rows,
    measure_shuffle_bytes,
    run_reference_query,
    make_states_df,
    values,
)
from visitmart.plans.star import open_star
from visitmart.sources.inputs import SourceTables
from visitmart.sources.schemas import ARRIVAL_RECORDS_SCHEMA
from visitmart.sources.warehouse import Warehouse
from visitmart.streaming.backfill import backfill_lines, backfill_records
from visitmart.streaming.landed_json import DeliveryValidationJob, FactLoadJob
from visitmart.streaming.stays import DepartureMatchJob, OpenStaysJob
from visitmart.streaming.traffic import (
    DailyCloseJob,
    MonthlyTotalsJob,
    WeeklyTrafficJob,
)

JOBS = {
    "stream_fact_load": lambda spark, root, states: FactLoadJob(
        spark, root, states, Warehouse(spark, root).fact
    ),
    "stream_delivery_gate": lambda spark, root, states: DeliveryValidationJob(
        spark, root
    ),
    "stream_monthly_totals": MonthlyTotalsJob,
    "stream_weekly_traffic": WeeklyTrafficJob,
    "stream_daily_close": lambda spark, root, states: DailyCloseJob(spark, root),
    "stream_open_stays": lambda spark, root, states: OpenStaysJob(
        spark, root, date(2017, 3, 31)
    ),
    "stream_departure_match": lambda spark, root, states: DepartureMatchJob(
        spark, root
    ),
}


def land_and_process_batch(job, *records):
    """Land the records as one batch, process all available input, and return the job's result."""
    input_path = f"{job.root}/inbox"
    make_records_df(job.spark, *records).write.parquet(input_path, "append")
    job.catch_up(
        job.spark.readStream.schema(ARRIVAL_RECORDS_SCHEMA).parquet(input_path)
    )
    return job.result()


def crash_after_every_batch(job) -> list[int]:
    """Patch the job to fail once per batch, after the write but before the checkpoint commit, and then restart."""
    apply_batch = job.apply_batch
    catch_up = job.catch_up
    crashed_batch_ids = []

    def apply_and_crash(batch, batch_id):
        apply_batch(batch, batch_id)
        if batch_id not in crashed_batch_ids:
            crashed_batch_ids.append(batch_id)
            raise OSError("made-up crash")

    def catch_up_with_restart(stream):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            catch_up(stream)
        catch_up(stream)

    job.apply_batch, job.catch_up = apply_and_crash, catch_up_with_restart
    return crashed_batch_ids


@pytest.mark.parametrize("name", JOBS)
def test_replayed_batches_with_different_boundaries_match_reference(
    spark, awkward_tables, root, name
):
    sources = SourceTables(spark, awkward_tables)
    job = JOBS[name](spark, root, open_star(spark, awkward_tables).states)
    crashed_batch_ids = crash_after_every_batch(job)
    if isinstance(job, FactLoadJob | DeliveryValidationJob):
        result = backfill_lines(job, sources.arrival_lines, loads=4)
    else:
        result = backfill_records(job, sources.records, loads=4)
    assert crashed_batch_ids == [0, 1, 2, 3]
    assert_tables_equal(
        result.drop("person_id"), run_reference_query(name, awkward_tables)
    )


@pytest.mark.parametrize("name", ["stream_delivery_gate", "stream_monthly_totals"])
def test_single_delivery_is_split_into_three_batches(spark, awkward_tables, root, name):
    sources = SourceTables(spark, awkward_tables)
    job = JOBS[name](spark, root, open_star(spark, awkward_tables).states)
    crashed_batch_ids = crash_after_every_batch(job)
    expected = run_reference_query(name, awkward_tables)
    if isinstance(job, DeliveryValidationJob):
        result = backfill_lines(
            job, sources.arrival_lines.withColumn("folder", F.lit("only"))
        )
        assert all(
            values(result, count_column) == [sum(values(expected, count_column))]
            for count_column in ("line_count", "bad_lines")
        )
    else:
        assert_tables_equal(
            backfill_records(
                job, sources.records.withColumn("source_file", F.lit("only"))
            ),
            expected,
        )
    assert crashed_batch_ids == [0, 1, 2]


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - {"stream_delivery_gate", "stream_daily_close"})
)
def test_single_record_shuffle_does_not_scale_with_state_size(spark, root, name):
    def make_batch(job, first_id, count):
        overrides = {
            "cicid": F.col("id"),
            "admnum": F.col("id"),
            "i94bir": F.col("id") / 7,
        }
        template = make_records_df(spark, record(stay=None))
        records = template.withColumn(
            "id",
            F.explode(
                F.sequence(F.lit(first_id).cast("long"), F.lit(first_id + count - 1))
            ),
        )
        records = records.withColumns(overrides)
        lines = records.select(
            F.lit("april").alias("folder"), F.to_json(F.struct("*")).alias("line_text")
        )
        return job.prepare(lines if isinstance(job, FactLoadJob) else records)

    def measure_incremental_shuffle(stored_count):
        job = JOBS[name](spark, f"{root}/{stored_count}", make_states_df(spark))
        job.apply_batch(make_batch(job, 1, stored_count), 0)
        batch = make_batch(job, 0, 1)
        return measure_shuffle_bytes(spark, lambda: job.apply_batch(batch, 1))

    assert (
        0 < measure_incremental_shuffle(20_000) <= 2 * measure_incremental_shuffle(10)
    )


def test_matches_for_skewed_admission_number_are_distributed_across_tasks(spark, root):
    job = DepartureMatchJob(spark, root)
    days = [f"2016-04-{day:02d}" for day in range(1, 31)]
    filings = job.prepare(
        make_records_df(
            spark, *(record(day, stay) for day in days for stay in (None, 3))
        )
    )
    matches_per_task = values(
        job.match(filings).groupBy(F.spark_partition_id()).count(), "count"
    )
    assert (
        sum(matches_per_task) == 30 * 31 // 2
        and max(matches_per_task) < sum(matches_per_task) / 2
    )


def test_monthly_totals_include_late_records_and_deduplicate_visits(spark, root):
    job = MonthlyTotalsJob(spark, root, make_states_df(spark))
    land_and_process_batch(job, record("2014-01-05", i94bir=20), record())
    totals = land_and_process_batch(
        job, record("2014-01-02", i94bir=40), record(cicid=2)
    )
    assert rows(totals) == [
        ("AA", 2014, 1, 2, 30, date(2014, 1, 5)),
        ("AA", 2016, 4, 1, 30, date(2016, 4, 30)),
    ]


def test_running_job_processes_new_files(spark, root):
    job = MonthlyTotalsJob(spark, root, make_states_df(spark))
    input_path = f"{root}/inbox"
    land_and_process_batch(job, record(i94bir=1))
    query = job.start(
        spark.readStream.schema(ARRIVAL_RECORDS_SCHEMA).parquet(input_path),
        processingTime="100 milliseconds",
    )
    try:
        make_records_df(spark, record(i94bir=1), record(i94bir=2)).write.parquet(
            input_path, "append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result(), "visits") == [2]


def test_record_counts_once_in_each_of_seven_sliding_windows(spark, root):
    job = WeeklyTrafficJob(spark, root, make_states_df(spark))
    land_and_process_batch(job, record("2016-04-10"))
    weeks = land_and_process_batch(job, record("2016-04-10", source_file="resent"))
    assert rows(weeks) == [
        ("AA", date(2016, 4, start), 1, 10.0) for start in range(4, 11)
    ]


def test_closed_day_count_is_final_and_late_records_are_stored_separately(spark, root):
    job = DailyCloseJob(spark, root)
    land_and_process_batch(job, record("2016-04-01"), record("2016-04-16", i94mode=2))
    days = land_and_process_batch(
        job,
        record("2016-04-01", source_file="may", cicid=7),
        record("2016-04-02", source_file="may"),
    )
    assert rows(days) == [
        (date(2016, 4, 1), 1, 1, True),
        (date(2016, 4, 2), 1, 0, False),
    ]
    assert values(job.late_records.read(), "cicid") == [7]


def test_departure_permanently_closes_admission_regardless_of_record_order(spark, root):
    job = OpenStaysJob(spark, root, date(2016, 5, 10))
    open_records = [record(admnum=number, stay=None) for number in (1, 2, 3)]
    assert values(
        land_and_process_batch(job, *open_records[:2], record(admnum=3)), "admnum"
    ) == [1, 2]
    updated_record = record("2016-05-03", admnum=2, stay=None, i94addr=None)
    assert rows(
        land_and_process_batch(job, record(admnum=1), updated_record, open_records[2])
    ) == [(2, date(2016, 4, 30), None, 10)]


def test_departure_matches_within_ninety_days_even_when_out_of_order(spark, root):
    job = DepartureMatchJob(spark, root)
    departures = [
        record("2016-01-01", dtadfile=filing_date)
        for filing_date in ("20151231", "20160101", "20160331", "20160401")
    ]
    assert land_and_process_batch(job, *departures).isEmpty()
    land_and_process_batch(job, record("2016-01-01", stay=None))
    assert values(land_and_process_batch(job, *departures), "closed_on") == [
        date(2016, 1, 1),
        date(2016, 3, 31),
    ]


def test_delivery_spanning_batches_passes_at_exact_error_threshold(spark, root):
    job = DeliveryValidationJob(spark, root)

    def validate_batch(batch_id, lines):
        batch = spark.createDataFrame(
            [("april", line) for line in lines], "folder string, line_text string"
        )
        job.apply_batch(job.prepare(batch), batch_id)
        return rows(job.result())

    # Synthetic test data: one valid line and one truncated line.
    valid_line = '{"i94mode":1,"i94addr":"AA"}'
    truncated_line = '{"i94mode":1,"i94'
    assert validate_batch(0, [truncated_line, *[valid_line] * 48]) == [
        ("april", 49, 0, 1, 48, False)
    ]
    assert validate_batch(1, [""]) == [("april", 50, 1, 1, 48, True)]
    assert rows(job.quarantine.read()) == [("april", "malformed", truncated_line, 0)]
