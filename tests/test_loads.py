"""Tests for the full load: step order, quality gates, restarts and publishing."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    make_city_row,
    list_data_files,
    make_temperature_row,
    record,
    rows,
    values,
    write_tables,
)
from visitmart.operators.dimensions import Scope
from visitmart.plans import monthly, publishing, queries
from visitmart.plans.gates import (
    GateError,
    integrity_report,
    require_integrity,
    require_non_empty,
)
from visitmart.sources.inputs import SourceTables
from visitmart.sources.tables import Table
from visitmart.sources.versions import VersionStore
from visitmart.sources.warehouse import FactTable, Warehouse, open_warehouse


@pytest.fixture
def sources(spark, tmp_path):
    location = write_tables(
        tmp_path / "in",
        arrival_records=[record(), record("2016-05-02"), record(i94addr="12")],
        city_demographics=[
            make_city_row(),
            make_city_row("Beta", "12"),
            make_city_row("Gamma", "GG", race="Asian"),
        ],
        state_temperatures=[make_temperature_row()],
    )
    return SourceTables(spark, location)


@pytest.fixture
def warehouse(spark, root):
    return Warehouse(spark, root)


def test_load_writes_three_tables_with_expected_partitions(sources, warehouse):
    monthly.run_steps(monthly.load_steps(sources, warehouse))
    assert sorted(
        str(Path(name).parent) for name in list_data_files(warehouse.root)
    ) == [
        "dimension_tables/temperature_us_states.parquet/State=Alpha/year=2012",
        "dimension_tables/us_states.parquet",
        "fact_tables/immigration_data.parquet/state=12/arrival_month=4.0",
        "fact_tables/immigration_data.parquet/state=AA/arrival_month=4.0",
        "fact_tables/immigration_data.parquet/state=AA/arrival_month=5.0",
    ]


def test_monthly_load_is_idempotent(spark, sources, root):
    first_result = queries.run_monthly_load(spark, sources.root, root).toArrow()
    assert rows(first_result) == [
        ("12", 2016, 4, 1, 8, 100, None),
        ("AA", 2016, 4, 1, 8, 100, 10.0),
        ("AA", 2016, 5, 1, 8, 100, None),
    ]
    assert_tables_equal(
        queries.run_monthly_load(spark, sources.root, root), first_result
    )


def test_gate_reports_all_missing_or_empty_tables(sources, warehouse):
    monthly.load_states(sources.cities, warehouse, Scope(race="Nobody"))
    with pytest.raises(
        GateError, match="^us_states is empty.*; temperature_us_states is missing"
    ):
        require_non_empty(warehouse.dimensions)


@pytest.mark.parametrize(
    ("gate", "dataset"),
    [
        (queries.gate_dimensions_not_empty, "us_states"),
        (queries.gate_fact_not_empty, "immigration_data"),
    ],
)
def test_enforced_gate_fails_only_on_empty_tables(
    spark, sources, empty_tables, gate, dataset
):
    assert all(values(gate(spark, sources.root, enforce=True), "passed"))
    with pytest.raises(GateError, match=f"{dataset} is empty"):
        gate(spark, empty_tables, enforce=True)


def test_dimension_gate_aborts_load_before_fact_gate(sources, warehouse):
    with pytest.raises(GateError, match="^temperature_us_states is empty[^;]*$"):
        monthly.run_steps(
            monthly.load_steps(
                sources, warehouse, Scope(race="Asian", temperature_year=1700)
            )
        )


def test_integrity_gate_detects_duplicate_and_orphaned_visits(sources, warehouse):
    monthly.run_steps(monthly.load_steps(sources, warehouse))
    require_integrity(warehouse)
    warehouse.fact.save(warehouse.fact.read().filter("arrival_month = 4"), "append")
    monthly.load_states(sources.cities.filter("state_code = '12'"), warehouse)
    assert rows(integrity_report(warehouse).filter("row_count > 0")) == [
        ("repeated_person_id", 2, True),
        ("repeated_visit", 2, True),
        ("visit_to_unknown_state", 3, True),
    ]
    with pytest.raises(GateError, match="repeated_visit: 2 rows"):
        require_integrity(warehouse)


def test_resume_skips_completed_steps_and_overwrites_partial_fact(sources, warehouse):
    attempts = []

    def fail_after_partial_write():
        attempts.append(warehouse.fact.name)
        monthly.load_fact(sources.records.replace(5.0, 9.0, "i94mon"), warehouse)
        raise OSError("made-up loss of the storage")

    steps = monthly.load_steps(sources, warehouse)
    journal = monthly.open_journal(warehouse, "april")
    with pytest.raises(OSError):
        monthly.resume_load(
            [
                *steps[:2],
                monthly.Step(warehouse.fact.name, fail_after_partial_write, []),
                *steps[3:],
            ],
            journal,
        )
    assert len(attempts) == 2
    dimension_files = list_data_files(f"{warehouse.root}/dimension_tables")

    monthly.resume_load(steps, journal)
    assert list_data_files(f"{warehouse.root}/dimension_tables") == dimension_files
    assert values(warehouse.fact.read(), "arrival_month") == [4, 4, 5]
    assert rows(journal.read()) == [
        (1, "us_states", 1, 2),
        (2, "temperature_us_states", 1, 1),
        (3, "immigration_data", 2, 3),
        (4, "dimension_gate", 2, 3),
        (5, "fact_gate", 2, 3),
    ]


def test_resume_recovers_from_failed_write_tasks(sources, warehouse, monkeypatch):
    def save_failing_on_may(fact, visits, mode):
        failure = F.raise_error(F.lit("made-up loss of a disk"))
        age = F.when(F.col("arrival_month") == 5, failure).otherwise(F.col("age"))
        Table.save(fact, visits.withColumn("age", age), mode)

    steps = monthly.load_steps(sources, warehouse)
    journal = monthly.open_journal(warehouse, "april")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up loss of a disk"
    ):
        patch.setattr(FactTable, "save", save_failing_on_may)
        monthly.resume_load(steps, journal, retries=0)
    monthly.resume_load(steps, journal)
    assert values(warehouse.fact.read(), "arrival_month") == [4, 4, 5]
    assert values(journal.read(), "finished_in_attempt") == [1, 1, 2, 2, 2]


def test_readers_see_latest_valid_release(spark, sources, root):
    releases = VersionStore(spark, root)
    no_readings_scope = Scope(temperature_year=1700)
    assert not publishing.build_and_publish(sources, releases, no_readings_scope)
    assert not open_warehouse(spark, root).fact.exists()

    assert publishing.build_and_publish(sources, releases)
    assert not publishing.build_and_publish(sources, releases, Scope(race="Asian"))
    published = open_warehouse(spark, root)
    assert (
        values(published.states.read(), "state") == ["Alpha", "Beta"]
        and published.fact.read().count() == 3
    )
