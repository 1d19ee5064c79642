"""Tests for table maintenance: appends, reloads, compaction, summaries, merges and exports."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    make_city_row,
    list_data_files,
    make_temperature_row,
    record,
    make_records_df,
    rows,
    table,
    make_states_df,
    values,
)
from visitmart.operators.visits import build_visits, filter_eligible_records
from visitmart.plans import compaction, exports, incremental, merges, monthly, revisions
from visitmart.plans.admissions import AdmissionsTable
from visitmart.plans.fact import (
    MAX_PRUNING_PERIODS,
    append_new_visits,
    lookup_visits,
    reload_month,
    overwrite_fact,
)
from visitmart.plans.gates import GateError, require_integrity
from visitmart.plans.star import open_star
from visitmart.sources import files
from visitmart.sources.versions import VersionStore
from visitmart.sources.warehouse import (
    PARTITION_BY_PERIOD,
    PARTITION_BY_STATE,
    FactTable,
    Warehouse,
    open_warehouse,
)


@pytest.fixture(
    params=[PARTITION_BY_STATE, PARTITION_BY_PERIOD], ids=["by_state", "by_period"]
)
def warehouse(request, spark, root):
    warehouse = Warehouse(spark, root, request.param)
    warehouse.states.replace(make_states_df(spark))
    return warehouse


def visits(warehouse, *records):
    return build_visits(
        make_records_df(warehouse.spark, *records), warehouse.states.read()
    )


def append(warehouse, *records):
    incremental.append_deliveries(make_records_df(warehouse.spark, *records), warehouse)


def test_append_inserts_only_new_visits_and_preserves_existing_rows(warehouse):
    append(warehouse, record(gender=None, i94visa=3, source_file="a"))
    rows_before = rows(warehouse.fact.read())
    files_before = list_data_files(warehouse.fact.path)

    duplicate_record, other_visa_record = (
        record(gender=None, i94visa=code, source_file="b") for code in (3, 9)
    )
    append(
        warehouse,
        duplicate_record,
        other_visa_record,
        record("2014-01-01", source_file="b"),
    )
    fact_df = warehouse.fact.read()
    assert rows(fact_df, "first_file", "visa_code") == [("a", 3), ("b", 2), ("b", 9)]
    assert len(set(values(fact_df, "person_id"))) == 3
    assert (
        set(rows_before) < set(rows(fact_df))
        and files_before.items() < list_data_files(warehouse.fact.path).items()
    )
    assert (
        open_warehouse(warehouse.spark, warehouse.root).fact.partition_by
        == warehouse.fact.partition_by
    )


@pytest.mark.parametrize("periods", [MAX_PRUNING_PERIODS, MAX_PRUNING_PERIODS + 1])
def test_append_deduplicates_at_and_above_pruning_limit(spark, root, periods):
    fact = FactTable(spark, root)
    history = [record(i94yr=year) for year in range(periods)]
    for records in (history[1:], history):
        append_new_visits(
            fact,
            filter_eligible_records(
                make_records_df(spark, *records), make_states_df(spark)
            ),
        )
    assert values(fact.read(), "arrival_year") == list(range(periods))


def test_replay_is_idempotent_when_delivery_is_missing_from_ledger(
    warehouse, monkeypatch, tmp_path
):
    ledger = incremental.loaded_files(warehouse.fact)
    with monkeypatch.context() as patch:
        patch.setattr(
            incremental,
            "loaded_files",
            lambda fact: replace(ledger, path=str(tmp_path / "lost")),
        )
        append(warehouse, record())
    rows_before = rows(warehouse.fact.read())
    for _ in range(2):
        append(warehouse, record())
    assert rows(warehouse.fact.read()) == rows_before and ledger.read().count() == 1


def test_append_ignores_temporary_task_output_from_crashed_application(warehouse):
    append(warehouse, record("2016-03-01"))
    stale_task_output = replace(
        warehouse.fact,
        path=f"{warehouse.fact.path}/_temporary/0/task_201604300000_0001_m_000000",
    )
    overwrite_fact(stale_task_output, visits(warehouse, record()))
    append(warehouse, record())
    assert values(warehouse.fact.read(), "arrival_month") == [3, 4]


def test_reload_replaces_only_target_month_and_is_idempotent(warehouse):
    overwrite_fact(
        warehouse.fact,
        visits(warehouse, record(i94bir=1), record("2015-04-30"), record("2016-05-01")),
    )
    in_april = F.expr("arrival_year = 2016 AND arrival_month = 4")
    other_month_rows = rows(warehouse.fact.read().filter(~in_april))

    corrected_df = visits(
        warehouse,
        record(i94bir=2),
        record(i94bir=3, i94addr="BB"),
        record("2015-04-01"),
    )
    for _ in range(2):
        reload_month(warehouse.fact, corrected_df, 2016, 4)
        fact_df = warehouse.fact.read()
        assert rows(fact_df.filter(~in_april)) == other_month_rows
        assert values(fact_df.filter(in_april), "age") == [2, 3]
        assert len(set(values(fact_df, "person_id"))) == 4


@pytest.mark.parametrize("corrected", [[], [record(i94addr="BB")]])
def test_reload_clears_stale_partitions_and_reads_source_once(
    spark, warehouse, corrected
):
    overwrite_fact(warehouse.fact, visits(warehouse, record(), record("2016-05-01")))
    read_count = spark.sparkContext.accumulator(0)
    count_reads = F.udf(lambda age: read_count.add(1) or age, "double")
    reload_month(
        warehouse.fact,
        visits(warehouse, *corrected).withColumn("age", count_reads("age")),
        2016,
        4,
    )
    assert (
        rows(warehouse.fact.read(), "state", "arrival_month")
        == [("AA", 5), ("BB", 4)][: 1 + len(corrected)]
    )
    assert read_count.value == len(corrected) == len(warehouse.fact.partitions()) - 1


@pytest.mark.parametrize("moves", [0, 1])
def test_next_job_completes_reload_interrupted_during_partition_swap(
    warehouse, monkeypatch, moves
):
    overwrite_fact(
        warehouse.fact,
        visits(warehouse, record(i94bir=1), record("2015-04-01", i94bir=2)),
    )
    allowed_moves = [files.move] * moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(files, "move", lambda *paths: allowed_moves.pop()(*paths))
        reload_month(warehouse.fact, visits(warehouse, record(i94bir=3)), 2016, 4)
    append(warehouse, record("2016-05-01", i94bir=4))
    assert values(warehouse.fact.read(), "age") == [2, 3, 4]
    assert len(set(values(warehouse.fact.read(), "person_id"))) == 3


def test_retraction_keeps_visits_present_in_another_delivery(spark, warehouse):
    shared_record = record(gender=None)
    deliveries = {
        "a": [record("2016-03-01"), shared_record],
        "b": [shared_record, record("2016-05-01", stay=None)],
    }
    records = make_records_df(
        spark,
        *(
            row | {"source_file": name}
            for name in deliveries
            for row in deliveries[name]
        ),
    )
    overwrite_fact(warehouse.fact, build_visits(records, warehouse.states.read()))
    rows_before = rows(warehouse.fact.read())
    files_before = list_data_files(warehouse.fact.path)
    for delivery in ("b", "b", "unknown"):
        revisions.retract_delivery(records, warehouse, delivery)
        assert (
            rows(warehouse.fact.read()) == rows_before[:2]
            and list_data_files(warehouse.fact.path).items() < files_before.items()
        )
    revisions.retract_delivery(records, warehouse, "a")
    assert warehouse.fact.read().isEmpty()


def test_census_rollover_rewrites_only_added_or_removed_states(spark, root):
    warehouse = Warehouse(spark, root)
    records = make_records_df(
        spark, *(record(i94addr=code) for code in ("AA", "BB", "CC"))
    )
    monthly.load_states(
        table(
            spark,
            "city_demographics",
            [make_city_row(), make_city_row("Beta", "BB"), make_city_row("Beta", "B2")],
        ),
        warehouse,
    )
    monthly.load_temperature(
        table(
            spark, "state_temperatures", [make_temperature_row(state_name="Beta")] * 2
        ),
        warehouse,
    )
    monthly.load_fact(records, warehouse)
    unchanged_state_files = list_data_files(f"{warehouse.fact.path}/state=AA")

    census = table(
        spark, "city_demographics", [make_city_row(), make_city_row("Beta", "CC")]
    )
    assert rows(revisions.roll_over_census(census, records, warehouse)) == [
        ("AA", "kept", 1, 1, 0, 0),
        ("B2", "removed", 0, 0, 2, 0),
        ("BB", "removed", 1, 0, 2, 0),
        ("CC", "added", 0, 1, 0, 2),
    ]
    rows_before_rerun = [rows(tbl.read()) for tbl in warehouse.tables]
    assert (
        values(revisions.roll_over_census(census, records, warehouse), "change")
        == ["kept"] * 2
    )
    assert [rows(tbl.read()) for tbl in warehouse.tables] == rows_before_rerun
    assert list_data_files(f"{warehouse.fact.path}/state=AA") == unchanged_state_files
    assert values(warehouse.fact.read(), "state") == ["AA", "CC"]
    require_integrity(warehouse)


def test_ids_remain_unique_after_write_task_retries(warehouse, tmp_path):
    failure_marker = str(tmp_path / "failed")

    @F.udf("double")
    def fail_once(age):
        if age == 40 and TaskContext.get().attemptNumber() == 0:
            Path(failure_marker).touch()
            raise OSError("made-up loss of an executor")
        return age

    class FailingFactTable(FactTable):
        def save(self, df, mode):
            super().save(df.withColumn("age", fail_once("age")), mode)

    fact = FailingFactTable(
        warehouse.spark, warehouse.fact.path, partition_by=warehouse.fact.partition_by
    )
    records = (
        record(f"2016-0{month}-01", i94bir=age)
        for month in (1, 2, 3)
        for age in range(80)
    )
    overwrite_fact(fact, visits(warehouse, *records))
    ids = values(fact.read(), "person_id")
    assert Path(failure_marker).exists() and len(ids) == len(set(ids)) == 240


def test_lookup_filters_by_state_and_month_across_years(warehouse):
    visits_df = visits(
        warehouse,
        record(),
        record("2014-04-01"),
        record("2016-05-01"),
        record(i94addr="BB"),
    )
    overwrite_fact(warehouse.fact, visits_df)
    assert values(lookup_visits(warehouse.fact, ["AA"], [4, 6]), "arrival_date") == [
        date(2014, 4, 1),
        date(2016, 4, 30),
    ]
    assert lookup_visits(warehouse.fact, ["ZZ"], [4]).isEmpty()


def test_compaction_preserves_rows_and_old_files_and_splits_large_partition(
    spark, warehouse
):
    for load in range(3):
        append(
            warehouse,
            *(
                record(stay=stay, i94bir=load, source_file=f"load{load}")
                for stay in range(100)
            ),
        )
    incremental.refresh_summary(warehouse)
    files_before = list_data_files(warehouse.fact.path)

    report = compaction.compact_warehouse(VersionStore(spark, warehouse.root))
    assert rows(report, "visits", "files_before", "files_after") == [(300, 3, 1)]
    compacted = open_warehouse(spark, warehouse.root)
    assert (
        compacted.root != warehouse.root
        and list_data_files(warehouse.fact.path) == files_before
    )
    assert_tables_equal(compacted.fact.read(), warehouse.fact.read())
    assert_tables_equal(compacted.states.read(), warehouse.states.read())
    assert incremental.loaded_files(compacted.fact).read().count() == 3
    assert values(incremental.monthly_summary(compacted).read(), "visits") == [300]

    report = compaction.compact_warehouse(
        VersionStore(spark, warehouse.root), rows_per_file=60
    )
    assert 1 < report.first().files_after <= 5


def test_compaction_with_data_loss_is_not_published(spark, warehouse, monkeypatch):
    append(warehouse, record(i94bir=1), record("2016-05-01", i94bir=2))
    monkeypatch.setattr(
        compaction, "in_file_order", lambda fact, visits: visits.filter("age = 1")
    )
    with pytest.raises(GateError, match="differs"):
        compaction.compact_warehouse(VersionStore(spark, warehouse.root))
    assert open_warehouse(spark, warehouse.root).root == warehouse.root


def test_summary_refresh_counts_late_visits_and_ignores_duplicates(warehouse):
    def refresh_and_collect():
        incremental.refresh_summary(warehouse)
        summary = incremental.monthly_summary(warehouse).read()
        return rows(summary, "arrival_month", "visits", "avg_age", "visits_added")

    append(warehouse, record("2016-03-01"), record(i94bir=20))
    assert refresh_and_collect() == [(3, 1, 30, 1), (4, 1, 20, 1)]
    append(
        warehouse,
        record("2016-03-01", source_file="x"),
        record(i94bir=40, source_file="x"),
        record("2016-05-01"),
    )
    assert refresh_and_collect() == [(3, 1, 30, 0), (4, 2, 30, 1), (5, 1, 30, 1)]
    assert refresh_and_collect() == [(3, 1, 30, 0), (4, 2, 30, 0), (5, 1, 30, 0)]
    overwrite_fact(warehouse.fact, visits(warehouse, record(i94bir=50)))
    assert refresh_and_collect() == [(4, 1, 50, -1)]


@pytest.mark.parametrize("order", ["ab", "baab"])
def test_admissions_upsert_keeps_entire_latest_record_regardless_of_load_order(
    spark, root, order
):
    loads = {
        "a": [
            record(source_file="a", cicid=9),
            record(source_file="a", cicid=10, admnum=None),
        ],
        "b": [
            record(source_file="b", cicid=1),
            record(source_file="b", cicid=2, stay=None, i94addr=None),
        ],
    }
    admissions = AdmissionsTable(spark, root)
    for name in order:
        admissions.apply(make_records_df(spark, *loads[name]))
    assert rows(admissions.current.read()) == [
        (100, "b", 2, None, 2, date(2016, 4, 30), None, "a")
    ]
    assert values(admissions.set_aside.read(), "cicid") == [10]


@pytest.mark.parametrize("first_load", [1, 799])
def test_small_upsert_writes_only_changed_admissions_regardless_of_initial_load_size(
    spark, root, first_load
):
    admissions = AdmissionsTable(spark, root)
    history = [
        record(cicid=cicid, admnum=number)
        for cicid, number in enumerate([*range(400), *[10**12] * 400])
    ]
    for records in (history[:first_load], history[first_load:]):
        admissions.apply(make_records_df(spark, *records))
    files_before = list_data_files(admissions.current.root)

    admissions.apply(
        make_records_df(
            spark,
            *(
                record(admnum=number, source_file="later")
                for number in range(0, 400, 40)
            ),
        )
    )
    assert admissions.current.read().count() == 401
    new_files = [
        f"{admissions.current.root}/{name}"
        for name in list_data_files(admissions.current.root).keys() - files_before
    ]
    assert spark.read.parquet(*new_files).count() == 10


def test_census_merge_reports_change_types_without_deleting_rows(spark, root):
    states = merges.open_merged_states(spark, root)
    merges.merge_census(
        states,
        table(
            spark,
            "city_demographics",
            [make_city_row(None), make_city_row("Grows"), make_city_row("Leaves")],
        ),
    )
    updated_census = [
        make_city_row(None),
        make_city_row("Grows", total_population=120),
        make_city_row("Joins"),
    ]
    merges.merge_census(states, table(spark, "city_demographics", updated_census))
    assert rows(
        states.read(), "state", "change", "previous_population", "total_population"
    ) == [
        (None, "unchanged", 100, 100),
        ("Grows", "updated", 100, 120),
        ("Joins", "inserted", None, 100),
        ("Leaves", "kept", 100, 100),
    ]


def test_temperature_upsert_updates_inserts_and_retains_rows(spark, root):
    history = merges.open_temperature_history(spark, root)
    initial_readings = [
        make_temperature_row("2012-01", 1.0),
        make_temperature_row("2012-01", 3.0),
        make_temperature_row("2012-02", None),
    ]
    for readings in (
        initial_readings,
        [make_temperature_row("2012-02", 5.0), make_temperature_row("2012-03", 6.0)],
    ):
        merges.upsert_readings(
            history, merges.mean_readings(table(spark, "state_temperatures", readings))
        )
    assert rows(
        history.read(), "average_temperature", "previous_temperature", "change"
    ) == [
        (2.0, 2.0, "kept"),
        (5.0, None, "replaced"),
        (6.0, None, "inserted"),
    ]


def test_wide_export_fails_on_row_fan_out(spark, awkward_tables, root, monkeypatch):
    monkeypatch.setattr(
        exports,
        "widen",
        lambda visits, *_: visits.withColumn("copy", F.explode(F.lit([1, 2]))),
    )
    with pytest.raises(GateError, match="not the size of the fact"):
        exports.export_wide(open_star(spark, awkward_tables), root)
