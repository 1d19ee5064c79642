"""Test reports and audits against hand-computed results, and approximations against exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_city_row,
    make_temperature_row,
    record,
    make_records_df,
    rows,
    run_reference_query,
    table,
    make_temperature_df,
    values,
    make_visits_df,
    write_tables,
)
from visitmart.audits import queries as audits
from visitmart.audits.deliveries import check_monthly_volumes
from visitmart.audits.fact import find_rule_violations
from visitmart.reports import climate, daily, queries, stays, traffic
from visitmart.session import default_settings
from visitmart.sources.delimited import CITY_CSV


def make_daily_arrivals(counts: dict[str, int], **fields) -> list[dict]:
    """Build arrival records with the given number of distinct visitors per day."""
    return [
        record(arrival_date, i94bir=age, **fields)
        for arrival_date, count in counts.items()
        for age in range(count)
    ]


def test_monthly_growth_compares_calendar_months_without_skipping_gaps(spark):
    visits = make_visits_df(
        spark,
        *make_daily_arrivals(
            {"2015-03-01": 4, "2015-12-01": 1, "2016-01-01": 2, "2016-03-01": 3}
        ),
    )
    assert rows(traffic.monthly_growth(visits).filter("arrival_year = 2016")) == [
        ("AA", 2016, 1, 2, 1, 0, 1.0, None, 2),
        ("AA", 2016, 3, 3, 0, 4, None, -0.25, 5),
    ]


def test_busy_streak_spans_year_boundary_with_inclusive_threshold(spark):
    visits = make_visits_df(
        spark,
        *make_daily_arrivals(
            {"2015-12-31": 3, "2016-01-01": 4, "2016-01-02": 4, "2016-01-05": 1}
        ),
    )
    assert rows(daily.busy_streaks(visits)) == [
        ("AA", date(2015, 12, 31), date(2016, 1, 2), 3, 11, date(2016, 1, 1))
    ]


def test_present_visitors_includes_arrival_day_and_excludes_departure_day(spark):
    first_day_records = [record("2016-04-01", stay) for stay in (0, 2, None, -1)]
    present = daily.present_visitors(
        make_visits_df(spark, *first_day_records, record("2016-04-03", 50))
    )
    assert [row[2:] for row in rows(present)] == [
        (3, 1, 1, 1),
        (0, 0, 1, 1),
        (1, 1, 1, 1),
    ]


def test_survival_curve_counts_censored_stays_as_at_risk(spark):
    visits = make_visits_df(
        spark,
        *(record("2016-04-01", stay) for stay in (2, 5, None, 99)),
        record("2016-04-11", None),
    )
    assert rows(stays.survival_curve(visits)) == [
        ("Pleasure", 2, 4, 1, 0.75),
        ("Pleasure", 5, 3, 1, 0.5),
    ]


def test_each_night_uses_temperature_of_its_calendar_month(spark):
    temperature = make_temperature_df(
        spark,
        make_temperature_row("2012-01", 31.0),
        make_temperature_row("2012-02", 0.0),
    )
    nights = climate.nights_and_temperature(
        make_visits_df(spark, record("2016-01-30", 34)), temperature
    )
    assert rows(nights) == [("AA", "Pleasure", 1, 34, 31, 2.0)]


@pytest.mark.parametrize(
    ("may_visits", "may_degrees", "expected"),
    [(5, 12.0, (1.0, 2.0)), (1, 12.0, (None, 0.0)), (5, 10.0, (None, None))],
)
def test_correlation_requires_variance_in_both_variables(
    spark, may_visits, may_degrees, expected
):
    visits = make_visits_df(
        spark, *make_daily_arrivals({"2016-04-01": 1, "2016-05-01": may_visits})
    )
    temperature = make_temperature_df(
        spark,
        make_temperature_row("2012-04", 10.0),
        make_temperature_row("2012-05", may_degrees),
    )
    assert rows(
        climate.visits_correlation(visits, temperature), "correlation", "slope"
    ) == [expected]


@pytest.mark.parametrize("white_totals", [[150], [150, 150], [999_999] * 3, [None], []])
def test_population_growth_compares_common_cities_despite_bad_rows_for_one_race(
    spark, tmp_path, root, white_totals
):
    earlier_census = [
        make_city_row(),
        make_city_row(city="Lost"),
        make_city_row("Gone", "GG"),
    ]
    location = write_tables(
        tmp_path,
        city_demographics=earlier_census,
        state_temperatures=[make_temperature_row()],
    )
    totals = [
        ("Asian", 150),
        ("Black", 150),
        *(("White", total) for total in white_totals),
    ]
    later_census = [
        make_city_row("Renamed", race=race, male_population=80, total_population=total)
        for race, total in totals
    ]
    CITY_CSV.write(
        table(
            spark,
            "city_demographics",
            [*later_census, make_city_row(city="Founded"), make_city_row("New", "NN")],
        ),
        root,
    )
    growth = queries.population_growth_vs_temperature(spark, location, root)
    assert rows(growth) == [("AA", 1, 1, 1, 100, 150, 0.5, 1.0, 0.0, 10)]


def test_visit_is_listed_once_per_violated_rule(spark):
    record_with_nulls = record(stay=None, i94bir=None, gender=None)
    visits = make_visits_df(
        spark, record(), record_with_nulls, record(stay=-1, i94bir=121, i94mon=5)
    )
    assert values(find_rule_violations(visits), "rule") == [
        "bad_age",
        "negative_stay",
        "period_mismatch",
    ]


def test_violations_table_matches_reported_counts(spark, awkward_tables, root):
    violation_counts = (
        audits.fact_rule_violations(spark, awkward_tables, root)
        .groupBy("rule")
        .agg(F.sum("violations"))
    )
    assert rows(
        spark.read.parquet(f"{root}/offending_visits.parquet").groupBy("rule").count()
    ) == rows(violation_counts)


def test_volume_check_flags_missing_partial_and_duplicated_months(spark):
    counts = {
        "2015-10": 10,
        "2015-11": 10,
        "2016-01": 10,
        "2016-02": 4,
        "2016-03": 10,
        "2016-04": 21,
        "2016-05": 10,
    }
    records = make_records_df(
        spark,
        *make_daily_arrivals({f"{month}-01": count for month, count in counts.items()}),
    )
    assert rows(
        check_monthly_volumes(records, date(2015, 10, 1), date(2016, 5, 1)).filter(
            "verdict != 'ok'"
        )
    ) == [
        (2015, 12, 0, 10, "missing"),
        (2016, 2, 4, 10, "thin"),
        (2016, 4, 21, 10, "swollen"),
    ]


def test_volume_check_reports_missing_latest_month_and_out_of_range_years_once_each(
    spark,
):
    records = make_records_df(
        spark, record("2016-03-01"), record(), record(i94yr=1916), record(i94yr=99_999)
    )
    assert rows(
        check_monthly_volumes(records, date(2016, 3, 1), date(2016, 5, 1)).filter(
            "verdict != 'ok'"
        )
    ) == [
        (1916, 4, 1, None, "unexpected"),
        (2016, 5, 0, 1, "missing"),
        (99_999, 4, 1, None, "unexpected"),
    ]


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def test_suggested_names_match_brute_force_search(spark, any_tables):
    states = rows(
        run_reference_query("states_dimension", any_tables), "state", "state_code"
    )
    readings = rows(
        run_reference_query("temperature_dimension", any_tables),
        "state_name",
        "state_code",
    )
    expected = []
    for name in sorted({name for name, code in readings if code is None}):
        distance, *nearest = min(
            (edit_distance(name.lower(), state.lower()), state, code)
            for state, code in states
        )
        expected.append((name, readings.count((name, None)), *nearest, distance))
    assert rows(audits.unmatched_state_names(spark, any_tables)) == expected


def test_suggestion_is_null_when_states_dimension_is_empty(spark, tmp_path):
    location = write_tables(tmp_path, state_temperatures=[make_temperature_row()])
    assert rows(audits.unmatched_state_names(spark, location)) == [
        ("Alpha", 1, None, None, None)
    ]


def test_distinct_admissions_are_estimated_within_five_percent(spark, any_tables):
    estimated = rows(queries.approx_distinct_admissions(spark, any_tables))
    exact = rows(run_reference_query("exact_distinct_admissions", any_tables))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert all(
        abs(estimated_row[-1] - exact_row[-1]) <= max(3, exact_row[-1] / 20)
        for estimated_row, exact_row in zip(estimated, exact)
    )


def test_approximate_quantiles_are_observed_values_within_rank_tolerance(
    spark, any_tables
):
    stays_by_group = defaultdict(list)
    for state, month, stay in rows(
        run_reference_query("visits", any_tables),
        "state",
        "arrival_month",
        "stayed_days",
    ):
        if stay is not None:
            stays_by_group[state, month].append(stay)
    estimated = rows(queries.approx_stay_quantiles(spark, any_tables))
    assert [row[:3] for row in estimated] == [
        (*group, len(lengths)) for group, lengths in stays_by_group.items()
    ]
    for state, month, count, *quantiles in estimated:
        for probability, stay in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(stays_by_group[state, month], stay)
            upper_rank = bisect_right(stays_by_group[state, month], stay)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.005) * count + 1
                and upper_rank >= (probability - 0.005) * count - 1
            )


def assert_routes_within_bounds(spark, location):
    exact = {
        row[:3]: row[3]
        for row in rows(run_reference_query("exact_route_counts", location))
    }
    total = sum(exact.values())
    estimated = rows(queries.approx_frequent_routes(spark, location))
    assert {route for route, count in exact.items() if count >= total / 1000} <= {
        row[:3] for row in estimated
    }
    for *route, estimate, total_records in estimated:
        count = exact[tuple(route)]
        assert (
            total_records == total
            and count >= total / 2000
            and abs(estimate - count) <= total / 5000
        )


def test_frequent_routes_are_within_error_bounds(spark, any_tables):
    assert_routes_within_bounds(spark, any_tables)


def test_frequent_routes_handle_empty_shuffle_partitions(spark, awkward_tables):
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_routes_within_bounds(spark, awkward_tables)


def test_frequent_routes_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    ports = [
        *range(79_700),
        *["on the threshold"] * 120,
        *["too rare"] * 59,
        *["busy"] * 121,
        *["a third"] * 40_000,
    ]
    random.Random(1).shuffle(ports)
    location = write_tables(
        tmp_path, arrival_records=[record(i94port=str(port)) for port in ports]
    )
    assert_routes_within_bounds(spark, location)
