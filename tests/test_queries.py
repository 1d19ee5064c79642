"""Tests comparing each query with its reference SQL on the provided, edge-case and empty tables."""

import pytest

from tests.support import assert_tables_equal, rows, run_reference_query, values
from visitmart.catalog import QUERIES
from visitmart.plans.gates import GateError
from visitmart.statements import list_statement_names


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & list_statement_names()))
def test_query_matches_reference_sql(spark, any_tables, empty_tables, name):
    if (name, any_tables) == ("run_monthly_load", empty_tables):
        with pytest.raises(GateError, match="us_states is empty"):
            QUERIES[name](spark, any_tables)
    else:
        assert_tables_equal(
            QUERIES[name](spark, any_tables), run_reference_query(name, any_tables)
        )


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("load_arrivals_fact", "stream_fact_load"),
        ("fact_incremental_append", "published_visits"),
        ("fact_month_reload", "visits_after_month_reload"),
        ("fact_retract_delivery", "visits_after_retraction"),
    ],
)
def test_stored_fact_matches_reference_sql_and_has_unique_ids(
    spark, any_tables, name, statement
):
    fact = QUERIES[name](spark, any_tables)
    assert_tables_equal(
        fact.drop("person_id"), run_reference_query(statement, any_tables)
    )
    ids = values(fact, "person_id")
    assert None not in ids and len(set(ids)) == len(ids)


def test_states_dimension_is_sorted_by_state(spark, given_tables):
    names = [
        row.state
        for row in QUERIES["load_states_dimension"](spark, given_tables).collect()
    ]
    assert len(names) > 10 and names == sorted(
        names, key=lambda name: (name is not None, name)
    )


def test_compaction_preserves_totals_and_writes_one_file_per_partition(
    spark, any_tables
):
    report = QUERIES["fact_compact_files"](spark, any_tables)
    expected = run_reference_query("partition_totals", any_tables)
    assert_tables_equal(report.select(*expected.column_names), expected)
    for files_before, files_after, bytes_after in rows(
        report, "files_before", "files_after", "bytes_after"
    ):
        assert files_before >= files_after == 1 and bytes_after > 0
