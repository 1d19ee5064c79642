"""Tests for the dimension, visit, join and incremental change operators."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    make_city_row,
    make_temperature_row,
    record,
    make_records_df,
    rows,
    table,
    make_temperature_df,
    values,
    make_visits_df,
)
from visitmart.operators import changes
from visitmart.operators.changes import (
    merge_aggregates,
    prefilter_by_keys,
    find_new_keys,
)
from visitmart.operators.deliveries import split_into_loads
from visitmart.operators.dimensions import Scope, build_states, with_temperature
from visitmart.operators.joins import (
    attach_array_column,
    filter_by_membership,
    collect_if_small,
)
from visitmart.operators.visits import build_visits, with_stable_keys


def test_build_states_sums_selected_race_with_nulls_as_zero(spark):
    census = [
        make_city_row(),
        make_city_row(),
        make_city_row(race="Asian"),
        make_city_row("Beta", "BB", male_population=None),
        make_city_row("Gone", race="Black"),
    ]
    cities = table(spark, "city_demographics", census)
    assert rows(build_states(cities)) == [
        ("Alpha", "AA", 80, 120, 200, 20),
        ("Beta", "BB", 0, 60, 100, 10),
    ]
    assert rows(build_states(cities, Scope(race="Black"))) == [
        ("Gone", "AA", 40, 60, 100, 10)
    ]


def test_temperature_filters_by_year_and_country_and_keeps_unmatched_states_and_nulls(
    spark,
):
    temperature = make_temperature_df(
        spark,
        make_temperature_row("2012-01", None),
        make_temperature_row("2012-12", 3.5, state_name="Alpha (State)"),
        make_temperature_row("2013-01"),
        make_temperature_row("2011-12"),
        make_temperature_row(country="Brazil"),
    )
    assert rows(temperature) == [
        (2012, 1, None, "Alpha", "AA"),
        (2012, 12, 3.5, "Alpha (State)", None),
    ]


def test_visits_include_only_air_arrivals_to_known_states(spark):
    ineligible_records = [
        record(i94mode=2),
        record(i94mode=None),
        *(record(i94addr=code) for code in (None, "XX", "aa", "AA ")),
    ]
    assert rows(
        make_visits_df(spark, *ineligible_records, record(i94addr="BB")), "state"
    ) == [("BB",)]


def test_visits_decode_dates_and_keep_open_and_negative_stays(spark):
    visits = make_visits_df(spark, record(stay=8), record(stay=None), record(stay=-2))
    assert rows(visits, "stayed_days", "arrival_date", "departure_date") == [
        (None, date(2016, 4, 30), None),
        (-2, date(2016, 4, 30), date(2016, 4, 28)),
        (8, date(2016, 4, 30), date(2016, 5, 8)),
    ]


def test_records_are_deduplicated_before_decoding_visa_codes(spark):
    visits = make_visits_df(
        spark, record(i94visa=None), record(i94visa=None, admnum=7), record(i94visa=3)
    )
    assert rows(visits, "visa_code", "visa_categories") == [
        (None, "Student"),
        (3, "Student"),
    ]


def test_duplicate_dimension_keys_do_not_fan_out_visits(spark):
    states = build_states(
        table(spark, "city_demographics", [make_city_row(), make_city_row("Alfa")])
    )
    visits = build_visits(make_records_df(spark, record()), states)
    temperature = make_temperature_df(
        spark,
        make_temperature_row(degrees=10.0),
        make_temperature_row(degrees=20.0),
        make_temperature_row(degrees=None),
    )
    assert rows(with_temperature(visits, temperature), "state", "temperature") == [
        ("AA", 15.0)
    ]


def test_stable_key_is_independent_of_other_rows(spark):
    single_row_df = with_stable_keys(make_visits_df(spark, record()))
    multi_row_df = with_stable_keys(
        make_visits_df(spark, record(i94bir=1), record(), record(i94bir=2)).repartition(
            3
        )
    )
    assert_tables_equal(multi_row_df.filter("age = 30"), single_row_df)


@pytest.mark.parametrize("limit", [0, 100])
def test_membership_filter_and_join_strategies_are_equivalent(spark, limit):
    codes = spark.createDataFrame(
        [("a",), ("a",), ("b",), ("c",), (None,)], "code string"
    )
    members = spark.createDataFrame(
        [("a",), ("a",), ("c",), ("z",), (None,)], "code string"
    )
    assert values(filter_by_membership(codes, members, limit), "code") == [
        "a",
        "a",
        "c",
    ]
    assert filter_by_membership(codes, members.limit(0), limit).isEmpty()


def test_collect_if_small_returns_none_above_limit(spark):
    assert len(collect_if_small(spark.range(3), 3)) == 3
    assert collect_if_small(spark.range(4), 3) is None


@pytest.mark.parametrize("block_rows", [4, 100])
def test_attach_array_column_matches_cross_join_for_any_block_size(spark, block_rows):
    result = attach_array_column(
        spark.range(2), spark.range(30).toDF("item"), "items", block_rows
    )
    assert rows(result.select("id", F.inline("items"))) == [
        (row, item) for row in range(2) for item in range(30)
    ]


def test_change_operators_use_null_safe_key_equality(spark):
    existing_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, n long")
    updates_df = spark.createDataFrame([(None, 10), ("b", 30)], "key string, n long")
    assert rows(find_new_keys(updates_df.union(updates_df), existing_df, ["key"])) == [
        ("b", 30)
    ]
    assert rows(merge_aggregates(existing_df, updates_df, ["key"], maxima=["n"])) == [
        (None, 10),
        ("a", 2),
        ("b", 30),
    ]
    assert rows(merge_aggregates(existing_df, updates_df, ["key"])) == [
        (None, 11),
        ("a", 2),
        ("b", 30),
    ]


@pytest.mark.parametrize(
    ("names", "expected"), [("dcabbe", ["abb", "cd", "e"]), ("ba", ["a", "b", ""])]
)
def test_split_into_loads_batches_whole_deliveries_in_order(spark, names, expected):
    records = make_records_df(spark, *(record(source_file=name) for name in names))
    assert [
        "".join(values(load, "source_file")) for load in split_into_loads(records, 3)
    ] == expected


@pytest.mark.parametrize(
    ("max_places", "max_keys", "expected"),
    [(9, 9, "ac"), (1, 9, "ac"), (9, 1, "abc"), (1, 1, "abc")],
)
def test_prefilter_keeps_all_matches_regardless_of_size_limits(
    spark, monkeypatch, max_places, max_keys, expected
):
    monkeypatch.setattr(changes, "MAX_LISTED_PLACES", max_places)
    monkeypatch.setattr(changes, "MAX_BROADCAST_KEYS", max_keys)
    existing_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (None, "c"), (2, "d")], "day int, name string"
    )
    batch_df = spark.createDataFrame([(1, "a"), (None, "c")], existing_df.schema)
    assert values(
        prefilter_by_keys(existing_df, batch_df, ["day", "name"], ["day"]), "name"
    ) == list(expected)
