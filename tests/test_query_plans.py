"""Tests for query plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    list_data_files,
    record,
    rows,
    run_reference_query,
    make_states_df,
    values,
)
from visitmart import commands
from visitmart.catalog import QUERIES
from visitmart.operators.joins import broadcast_if_small
from visitmart.operators.visits import build_visits
from visitmart.plans.fact import lookup_visits, overwrite_fact
from visitmart.plans.star import open_star
from visitmart.reports import queries as reports
from visitmart.session import default_settings
from visitmart.sources import json_lines
from visitmart.sources.delimited import PORT_CSV
from visitmart.sources.inputs import SourceTables
from visitmart.sources.warehouse import Warehouse, open_warehouse
from visitmart.statements import list_statement_names

REPORTS = [
    name for name, query in QUERIES.items() if query.__module__ == reports.__name__
]
QUERIES_READING_SOURCES = {
    "approx_distinct_admissions",
    "approx_frequent_routes",
    "city_arrival_rate_vs_temperature",
    "common_visa_types_by_state",
    "latest_temperature_for_arrivals",
    "population_growth_vs_temperature",
    "temperature_year_vs_normal",
    "travel_mode_by_state",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def stored_star(spark, awkward_tables, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    commands.load(spark, awkward_tables, root)
    return root


def test_visits_plan_pushes_down_filters_prunes_columns_and_shuffles_once(
    spark, awkward_tables, plan_of
):
    plan = plan_of(open_star(spark, awkward_tables).visits)
    assert re.search(r"PushedFilters: .*EqualTo\(i94mode,1.0\).*In\(i94addr", plan)
    assert "occup" not in plan and "source_file" not in plan and "Join" not in plan
    (shuffle_key,) = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    assert len(shuffle_key.split(", ")) == 8


def test_temperature_year_is_pushed_down_as_range_filter(
    spark, awkward_tables, plan_of
):
    assert "GreaterThanOrEqual(dt,2012-01-01)" in plan_of(
        open_star(spark, awkward_tables).temperature
    )


def test_single_state_filter_prunes_partitions(spark, stored_star, plan_of):
    visits = lookup_visits(open_warehouse(spark, stored_star).fact, ["%/"], [1, 12])
    assert len(visits.inputFiles()) == 2 and set(
        rows(visits, "state", "arrival_month")
    ) == {("%/", 1), ("%/", 12)}
    plan = plan_of(reports.avg_age_by_state_month(spark, stored_star, states=["NA"]))
    assert (
        re.search(r"PartitionFilters: .*state.*NA", plan)
        and "ReadSchema: struct<age:double>" in plan
    )


def test_multi_state_filter_prunes_partitions(spark, stored_star, plan_of):
    fact = open_warehouse(spark, stored_star).fact
    states = ["NA", "12", "NA", "ZZ"]
    assert {
        path.split("/")[-3] for path in lookup_visits(fact, states).inputFiles()
    } == {"state=NA", "state=12"}
    assert lookup_visits(fact, []).isEmpty()
    totals = reports.total_arrivals_by_state_month(spark, stored_star, states)
    assert re.search(r"PartitionFilters: .*state.*12,NA,ZZ", plan_of(totals))
    assert set(values(totals, "state")) == {"12", "NA"}


def test_filters_do_not_duplicate_json_parsing(spark, awkward_tables, plan_of):
    records = json_lines.fact_records(SourceTables(spark, awkward_tables).arrival_lines)
    assert (
        plan_of(records.where("i94mode = 1 AND gender = 'F'")).count("from_json") == 1
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, plan_of):
    small_df, large_df = (
        spark.range(5).withColumn("name", F.lit("x" * length)) for length in (10, 1000)
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in plan_of(
            spark.range(100).join(broadcast_if_small(small_df, max_bytes=1000), "id")
        )
        assert "Broadcast" not in plan_of(
            spark.range(100).join(broadcast_if_small(large_df, max_bytes=1000), "id")
        )


@pytest.mark.parametrize(
    "name", sorted(set(REPORTS) & set(list_statement_names()) - QUERIES_READING_SOURCES)
)
def test_warehouse_report_matches_reference_sql_without_cross_joins_or_python_udfs(
    spark, awkward_tables, stored_star, plan_of, name
):
    report = QUERIES[name](spark, stored_star)
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan_of(report))
    assert_tables_equal(report, run_reference_query(name, awkward_tables))


def test_skewed_state_is_distributed_across_tasks_and_files(spark, root):
    constant_columns = [
        F.lit(value).alias(name)
        for name, value in record(i94mon=4.0).items()
        if name != "i94bir"
    ]
    records = spark.range(0, 200_000, 1, 8).select(
        *constant_columns, (F.col("id") / 7).alias("i94bir")
    )
    visits = build_visits(records, make_states_df(spark))
    fact = Warehouse(spark, root).fact
    small_partition_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with default_settings(spark, small_partition_settings):
        assert (
            max(values(visits.groupBy(F.spark_partition_id()).count(), "count"))
            < 30_000
        )
        overwrite_fact(fact, visits)
    assert len(list_data_files(fact.path)) >= 4


def test_large_csv_is_split_across_tasks_despite_truncated_line(spark, tmp_path):
    path = tmp_path / "ports.csv"
    # The second line is deliberately truncated inside a quoted field.
    path.write_text(
        'Port Code,City,State Code\nPB1,"Vil\n' + 'PA1,"Town, ""Old""",AA\n' * 2000
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "5k"}):
        ports = PORT_CSV.read(spark, str(path))
        assert ports.select(F.spark_partition_id()).distinct().count() >= 8
        assert values(ports, "city") == ['Town, "Old"'] * 2000 + ["Vil"]
