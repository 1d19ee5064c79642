"""Test that aggregation parallelism scales with input size without changing the results."""

import uuid

import pytest

from tests.support import (
    assert_tables_equal,
    make_city_row,
    make_temperature_row,
    record,
    run_reference_query,
    write_tables,
)
from visitmart.catalog import QUERIES
from visitmart.plans import gates, monthly
from visitmart.sources import landing
from visitmart.sources.inputs import LandingArea, SourceTables
from visitmart.sources.warehouse import Warehouse

RECORDS, TASKS = 12_000, 20


@pytest.fixture(scope="module")
def many_visits(tmp_path_factory):
    records = [
        record(
            "2016-07-01",
            n % 97,
            cicid=n,
            i94addr="QV",
            i94bir=n % 101,
            admnum=n % 11_000 or None,
        )
        for n in range(RECORDS)
    ]
    dimensions = {
        "city_demographics": [make_city_row(state_code="QV")],
        "state_temperatures": [make_temperature_row()],
    }
    return write_tables(
        tmp_path_factory.mktemp("many"), arrival_records=records, **dimensions
    )


@pytest.fixture
def narrow(spark):
    """Return a session that defaults to only two shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("spark.visitmart.rowsPerTask", str(RECORDS // TASKS))
    return session


@pytest.fixture
def wide_stages(spark):
    """Yield a function that counts the current test's stages with at least ``min_tasks`` completed tasks."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    tracker = context.statusTracker()

    def count_stages(min_tasks=TASKS):
        context._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return sum(
            info.numCompletedTasks >= min_tasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        )

    context.setLocalProperty("spark.jobGroup.id", job_group)
    yield count_stages
    context.setLocalProperty("spark.jobGroup.id", None)


def assert_matches_reference(name, spark, location):
    assert_tables_equal(
        QUERIES[name](spark, location), run_reference_query(name, location)
    )


def test_visit_and_admission_aggregations_scale_tasks_with_record_count(
    narrow, many_visits, wide_stages
):
    original_settings = narrow.conf.getAll
    assert_matches_reference("dedup_undercount", narrow, many_visits)
    assert wide_stages() == 2
    assert narrow.conf.getAll == original_settings


def test_landed_record_count_is_estimated_from_file_size(spark, many_visits, root):
    tables = SourceTables(spark, many_visits)
    landing_area = LandingArea(spark, root)
    landing.land_records(tables.records, landing_area.arrivals_path)
    assert (
        tables.record_estimate == RECORDS <= landing_area.record_estimate < 3 * RECORDS
    )


def expected_visits(location):
    return run_reference_query("published_visits", location).drop_columns("first_file")


def test_gated_fact_deduplication_scales_tasks_with_record_count(
    narrow, many_visits, wide_stages
):
    assert_matches_reference("gate_fact_not_empty", narrow, many_visits)
    assert wide_stages() == 1


def test_source_report_deduplication_scales_tasks_with_record_count(
    narrow, many_visits, wide_stages
):
    assert_matches_reference("stay_by_state", narrow, many_visits)
    assert wide_stages() == 1


def test_month_reload_deduplication_scales_tasks_with_record_count(
    narrow, many_visits, wide_stages
):
    reloaded = QUERIES["fact_month_reload"](narrow, many_visits, month=7)
    assert_tables_equal(reloaded.drop("person_id"), expected_visits(many_visits))
    assert wide_stages() == 1


def test_fact_build_for_given_states_totals_scales_tasks_with_record_count(
    narrow, many_visits, wide_stages
):
    assert_matches_reference("given_states_monthly_totals", narrow, many_visits)
    assert wide_stages() == 1


def test_each_release_build_scales_tasks_with_record_count(
    narrow, many_visits, wide_stages
):
    assert_matches_reference("publish_after_gates", narrow, many_visits)
    assert wide_stages() == 2


def test_resumed_fact_load_scales_tasks_with_record_count(
    narrow, many_visits, wide_stages, root
):
    warehouse = Warehouse(narrow, root)
    steps = monthly.load_steps(SourceTables(narrow, many_visits), warehouse)
    journal = monthly.open_journal(warehouse, "july")
    monthly.resume_load(steps[:2], journal)
    monthly.resume_load(steps, journal)
    assert_tables_equal(
        warehouse.fact.read_published().drop("person_id"), expected_visits(many_visits)
    )
    assert wide_stages() == 1


def test_fact_build_for_lookup_scales_tasks_without_adding_files(
    narrow, many_visits, wide_stages
):
    result = QUERIES["stored_fact_state_lookup"](narrow, many_visits)
    assert_tables_equal(
        result, run_reference_query("stored_fact_state_lookup", many_visits)
    )
    assert wide_stages() == 1 and len(result.inputFiles()) == 1


def test_fact_key_checks_scale_tasks_with_row_count(
    narrow, many_visits, wide_stages, root
):
    warehouse = Warehouse(narrow, root)
    monthly.run_steps(monthly.build_steps(SourceTables(narrow, many_visits), warehouse))
    load_stage_count = wide_stages()
    assert_tables_equal(
        gates.integrity_report(warehouse),
        run_reference_query("star_integrity", many_visits),
    )
    assert wide_stages() > load_stage_count
