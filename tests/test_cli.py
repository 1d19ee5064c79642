"""Tests that run the CLI commands against a landing area, as a scheduler would."""

import os
import subprocess
import sys
from datetime import date
from pathlib import Path
from typing import get_args

import pytest

from tests.support import (
    assert_tables_equal,
    make_city_row,
    make_temperature_row,
    record,
    make_records_df,
    rows,
    run_reference_query,
    table,
    values,
)
from visitmart import cli, commands
from visitmart.sources.delimited import CITY_CSV, PORT_CSV, TEMPERATURE_CSV
from visitmart.sources.inputs import LandingArea, SourceTables
from visitmart.sources.landing import land_records
from visitmart.sources.warehouse import PARTITION_BY_PERIOD, open_warehouse


@pytest.fixture
def run(spark):
    return lambda *args: cli.run(spark, cli.build_parser().parse_args(args))


@pytest.fixture
def area(spark, tmp_path):
    area = LandingArea(spark, str(tmp_path / "landing"))
    april_df = make_records_df(
        spark,
        record(stay=None),
        record(cicid=2),
        record(cicid=3, admnum=101, stay=None),
    )
    land_records(april_df, area.arrivals_path)
    CITY_CSV.write(
        table(spark, "city_demographics", [make_city_row()]), area.cities_path
    )
    TEMPERATURE_CSV.write(
        table(spark, "state_temperatures", [make_temperature_row()]),
        area.temperatures_path,
    )
    return area


def test_warehouse_load_update_compact_and_query(spark, run, area, root):
    assert run("check", root) == 1
    assert run("load", area.root, root, "--by-period", "--run-id", "april") == 0
    land_records(make_records_df(spark, record("2016-05-01")), area.arrivals_path)
    assert run("append", area.root, root) == run("compact", root) == 0
    land_records(
        make_records_df(spark, record(i94bir=60, source_file="late")),
        area.arrivals_path,
    )
    assert (
        run("reload", area.root, root, "2016", "4")
        == run("check", root, "--thorough")
        == 0
    )
    assert open_warehouse(spark, root).fact.partition_by == PARTITION_BY_PERIOD

    assert run("summarise", root, "--save", f"{root}-summary") == 0
    assert (
        run(
            "query",
            "total_arrivals_by_state_month",
            root,
            "--states",
            "AA",
            "--save",
            f"{root}-totals",
        )
        == 0
    )
    for output_name in ("summary", "totals"):
        assert rows(
            spark.read.parquet(f"{root}-{output_name}"), "arrival_month", "visits"
        ) == [(4, 3), (5, 1)]


@pytest.mark.parametrize("first", ["append", "load", "publish"])
def test_append_does_not_read_already_loaded_deliveries(spark, run, area, root, first):
    assert (
        run("load", area.root, root, "--only", "us_states")
        == run(first, area.root, root)
        == 0
    )
    # Deliberately corrupt file: any attempt to read it fails.
    Path(area.arrivals_path, "entries_2016_04", "unreadable.json.gz").write_text(
        "not gzip"
    )
    land_records(make_records_df(spark, record("2016-05-01")), area.arrivals_path)
    assert run("append", area.root, root) == 0
    assert values(open_warehouse(spark, root).fact.read(), "arrival_month") == [4, 4, 5]


def test_merge_admissions_does_not_read_already_merged_deliveries(spark, area, root):
    commands.merge_admissions(spark, area.root, root)
    # Deliberately corrupt file: any attempt to read it fails.
    Path(area.arrivals_path, "entries_2016_04", "unreadable.json.gz").write_text(
        "not gzip"
    )
    land_records(
        make_records_df(spark, record("2016-05-01", admnum=102)), area.arrivals_path
    )
    assert values(commands.merge_admissions(spark, area.root, root), "admnum") == [
        100,
        101,
        102,
    ]


def test_retracted_delivery_is_not_reloaded_and_catalog_tracks_releases(
    spark, run, area, root
):
    land_records(make_records_df(spark, record("2016-05-01")), area.arrivals_path)
    assert (
        run("publish", area.root, root)
        == run("register", root, "mart")
        == run("compact", root)
        == 0
    )
    assert run("retract", area.root, root, "entries_2016_05") == 0
    assert (
        run("append", area.root, root)
        == run("reload", area.root, root, "2016", "5")
        == 0
    )
    assert values(spark.table("mart.immigration_data"), "arrival_month") == [4, 4, 5]
    assert run("rollover", area.root, root) == run("register", root, "mart") == 0
    assert values(spark.table("mart.immigration_data"), "arrival_month") == [4, 4]

    spark.sql("DROP DATABASE mart CASCADE")
    changes_df = commands.changes(spark, f"{root}/00000001", root, f"{root}-changes")
    assert rows(changes_df, "arrival_month", "change", "copies") == [(5, "delete", 1)]


def test_stream_splits_backlog_by_max_batch_bytes(spark, run, area, root):
    land_records(
        make_records_df(spark, record("2016-05-01"), record("2016-06-01")),
        area.arrivals_path,
    )
    assert (
        run("stream", "delivery_gate", area.root, root, "--max-batch-bytes", "1") == 0
    )
    assert (
        len(list(Path(root, "streams/delivery_gate/progress/commits").glob("[0-9]*")))
        >= 3
    )


def test_load_drops_only_truncated_census_line(spark, run, area, root):
    # Deliberately malformed input: the first city's line ends inside a quoted field.
    lines = [
        CITY_CSV.header,
        '"Cut; o',
        "Town;Beta;1;1;2;0;BB;White;2",
        '"A; B";Gamma;1;1;2;0;GG;White;2',
    ]
    Path(area.cities_path, "more.csv").write_text("\n".join(lines))
    assert run("load", area.root, root) == 0
    assert values(open_warehouse(spark, root).states.read(), "state_code") == [
        "AA",
        "BB",
        "GG",
    ]


def test_load_steps_can_run_individually(spark, run, area, root):
    assert run("load", area.root, root, "--only", "us_states") == 0
    assert [
        stored_table.exists() for stored_table in open_warehouse(spark, root).tables
    ] == [True, False, False]
    assert run("load", area.root, root, "--only", "dimension_gate") == 1
    assert [
        run("load", area.root, root, "--only", step)
        for step in get_args(commands.StepName)
    ] == [0] * 5


def test_publish_fails_when_release_is_rejected(run, area, root):
    assert run("publish", area.root, root) == 0
    assert run("publish", area.root, root, "--temperature-year", "1700") == 1
    assert run("check", root) == 0


@pytest.mark.parametrize(
    ("command", "key", "expected"),
    [
        ("merge_admissions", "admnum", [100, 101]),
        ("merge_census", "state_code", ["AA"]),
        ("merge_temperatures", "dt", [date(2012, 4, 1)]),
    ],
)
def test_merge_is_idempotent(spark, run, area, root, command, key, expected):
    assert (
        run(command, area.root, root)
        == run(command, area.root, root, "--save", f"{root}-result")
        == 0
    )
    assert values(spark.read.parquet(f"{root}-result"), key) == expected


@pytest.mark.parametrize("job", get_args(commands.StreamName))
def test_every_stream_runs_against_landing_area(spark, run, area, root, job):
    assert run("load", area.root, root, "--only", "us_states") == 0
    assert run("stream", job, area.root, root, "--save", f"{root}-result") == 0
    assert spark.read.parquet(f"{root}-result").count() == {
        "fact": 2,
        "weekly_traffic": 7,
    }.get(job, 1)


def test_stream_appends_to_batch_loaded_fact_table(spark, run, area, root):
    assert run("load", area.root, root) == 0
    land_records(make_records_df(spark, record("2016-05-01")), area.arrivals_path)
    assert run("stream", "fact", area.root, root) == 0
    assert values(open_warehouse(spark, root).fact.read(), "arrival_month") == [4, 4, 5]


def test_stream_reads_new_file_with_old_modification_time(spark, run, area, root):
    assert run("stream", "delivery_gate", area.root, root) == 0
    restored_file = Path(area.arrivals_path, "restored", "part.json")
    restored_file.parent.mkdir()
    restored_file.write_text("{}")
    os.utime(restored_file, (1e9, 1e9))
    assert (
        run("stream", "delivery_gate", area.root, root, "--save", f"{root}-result") == 0
    )
    assert values(spark.read.parquet(f"{root}-result"), "folder") == [
        "entries_2016_04",
        "restored",
    ]


def test_landing_area_reports_match_reference_queries_on_source_tables(
    spark, run, awkward_tables, root
):
    tables = SourceTables(spark, awkward_tables)
    area = LandingArea(spark, root)
    land_records(tables.records, area.arrivals_path)
    CITY_CSV.write(tables.cities, area.cities_path)
    TEMPERATURE_CSV.write(tables.readings, area.temperatures_path)
    PORT_CSV.write(tables.ports, area.ports_path)
    area.declare_multi_line()
    for name in (
        "city_arrival_rate_vs_temperature",
        "filing_delay_by_month",
        "dedup_undercount",
    ):
        assert run("query", name, root, "--save", f"{root}-{name}") == 0
        assert_tables_equal(
            spark.read.parquet(f"{root}-{name}"),
            run_reference_query(name, awkward_tables),
        )


def test_failed_quality_check_sets_nonzero_exit_code(root):
    command = [sys.executable, "-m", "visitmart", "--master", "local[1]", "check", root]
    result = subprocess.run(
        command,
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=120,
    )
    assert result.returncode == 1 and "immigration_data is missing" in result.stderr


def test_options_are_parsed_as_their_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(
        ["query", "stream_open_stays", "here", "--as-of", "2020-02-29"]
    ).as_of == date(2020, 2, 29)
    options = parse(
        [
            "query",
            "stored_fact_state_lookup",
            "here",
            "--states",
            "12",
            "--months",
            "1",
            "2",
        ]
    )
    assert (options.states, options.months) == (["12"], [1, 2])
