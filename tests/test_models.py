"""Tests comparing models with reference fits on all visits and with baselines on held-out visits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    make_temperature_row,
    record,
    rows,
    run_reference_query,
    make_temperature_df,
    values,
    make_visits_df,
)
from visitmart.models import clusters, effects, forecast, queries
from visitmart.models.stay_length import StayModel
from visitmart.models.visa_category import PROBABILITY_COLUMNS, VisaModel
from visitmart.operators.visits import VISIT_VALUE_COLUMNS
from visitmart.plans.star import open_star


def load_reference_visits(location: str) -> pd.DataFrame:
    """Return all visits left-joined to monthly temperatures, computed without Spark."""
    temperatures = run_reference_query("month_temperatures", location).to_pandas()
    return (
        run_reference_query("visits", location)
        .to_pandas()
        .merge(temperatures, "left", ["state", "arrival_month"])
    )


def test_temperature_effect_matches_dummy_variable_ols(spark, any_tables):
    visits = load_reference_visits(any_tables).dropna(subset="temperature")
    fits = rows(queries.temperature_effect_on_arrivals(spark, any_tables))
    assert [segment for segment, *_ in fits] == ["F", "M", "all"]
    for segment, observations, slope in fits:
        segment_visits = (
            visits if segment == "all" else visits[visits.gender == segment]
        )
        panel = (
            segment_visits.groupby(
                ["state", "arrival_year", "arrival_month", "temperature"]
            )
            .size()
            .reset_index(name="n")
        )
        assert observations == len(panel)
        if panel.empty:
            assert slope is None
            continue
        dummies = [
            pd.get_dummies(panel.state),
            pd.get_dummies(panel.arrival_year * 12 + panel.arrival_month),
        ]
        design_matrix = np.column_stack([panel.temperature, *dummies]).astype(float)
        assert slope == pytest.approx(
            np.linalg.lstsq(design_matrix, np.log(panel.n))[0][0], abs=1e-9
        )


def test_slope_is_null_when_temperature_is_collinear_with_fixed_effects(spark):
    states = [("Alpha", "AA", 0.1), ("Beta", "BB", 3.3)]
    months = [("04", 10.7), ("05", 15.2)]
    readings = [
        make_temperature_row(f"2012-{m}", base + offset, state_name=name)
        for name, _, offset in states
        for m, base in months
    ]
    records = [
        record(f"2016-{month}-01", i94addr=code)
        for _, code, _ in states
        for month, _ in months
    ]
    fits = effects.fit_temperature_effect(
        make_visits_df(spark, *records, record()), make_temperature_df(spark, *readings)
    )
    assert rows(fits) == [("F", 4, None), ("M", 0, None), ("all", 4, None)]


def test_long_stay_coefficients_have_zero_gradient_on_full_dataset(spark, any_tables):
    visits = load_reference_visits(any_tables).dropna(subset="temperature")
    visits = visits.query(
        "stayed_days >= 0 and 0 <= age <= 120 and visa_code in (1, 2, 3)"
    )
    fit = (
        queries.long_stay_odds(spark, any_tables)
        .toPandas()
        .set_index("term")
        .loc[list(effects.TERMS)]
    )
    assert set(fit.observations) == {len(visits)}
    if visits.empty:
        assert fit.coefficient.isna().all()
        return
    features = [
        np.ones(len(visits)),
        visits.temperature,
        visits.age,
        visits.visa_code == 1,
        visits.visa_code == 3,
    ]
    design_matrix = np.column_stack(features).astype(float)
    weights = fit.coefficient.to_numpy()
    errors = (
        1 / (1 + np.exp(-design_matrix @ weights))
        - (visits.stayed_days > 30).to_numpy()
    )
    assert design_matrix.T @ errors + [0, *weights[1:]] == pytest.approx(0, abs=1e-5)


def test_long_stay_regression_requires_both_classes_and_handles_perfect_separation(
    spark,
):
    def fit_coefficients(*records):
        fit = effects.fit_long_stay_regression(
            make_visits_df(spark, *records),
            make_temperature_df(spark, make_temperature_row()),
        )
        return dict(rows(fit, "term", "coefficient"))

    assert set(fit_coefficients(record(stay=30), record(stay=2)).values()) == {None}
    separable_fit = fit_coefficients(
        record(stay=2, i94bir=1), record(stay=40, i94bir=100)
    )
    assert 0 < separable_fit["age"] < 1 and separable_fit[
        "temperature"
    ] == pytest.approx(0, abs=1e-6)


def test_season_clusters_match_reference_k_means(spark, any_tables):
    visits = load_reference_visits(any_tables)
    actual = rows(queries.state_season_clusters(spark, any_tables))
    if visits.empty:
        assert actual == []
        return
    counts = pd.crosstab(visits.state, visits.arrival_month)
    totals = counts.sum(axis=1).sort_values(ascending=False, kind="stable")
    points = counts.div(totals, axis=0).loc[totals.index].to_numpy()
    centroids = points[:4].copy()
    for _ in range(100):
        labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        for cluster_id in set(labels):
            centroids[cluster_id] = points[labels == cluster_id].mean(axis=0)
    assert actual == sorted(
        zip(totals.index, totals, labels + 1, np.bincount(labels)[labels])
    )


def test_states_with_identical_seasonality_share_first_cluster(spark):
    visits = make_visits_df(spark, record(), record(i94addr="BB"))
    assert rows(clusters.cluster_states_by_season(visits)) == [
        ("AA", 1, 1, 2),
        ("BB", 1, 1, 2),
    ]


def test_segment_k_means_converges_over_all_valid_visits(
    spark, any_tables, given_tables
):
    valid_visits = load_reference_visits(any_tables).query(
        "0 <= age <= 120 and 0 <= stayed_days <= 365"
    )
    cells = (
        queries.visitor_segments(spark, any_tables)
        .toPandas()
        .sort_values(["age", "stayed_days"])
    )
    expected_counts = valid_visits.groupby(["age", "stayed_days"]).size()
    assert (
        cells.set_index(["age", "stayed_days"]).visits.to_dict()
        == expected_counts.to_dict()
    )
    if cells.empty:
        return
    points = np.column_stack([cells.age / 20, np.log1p(cells.stayed_days)])
    centroids = cells.groupby("segment")[["centre_x", "centre_y"]].first()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5] and list(
        distances.argmin(axis=1) + 1
    ) == list(cells.segment)
    for segment, centroid in centroids.iterrows():
        in_segment = (cells.segment == segment).to_numpy()
        assert (
            np.linalg.norm(
                np.average(points[in_segment], axis=0, weights=cells.visits[in_segment])
                - centroid
            )
            <= 0.02
        )
    if any_tables == given_tables:
        squared_deviations = (
            (points - np.average(points, axis=0, weights=cells.visits)) ** 2
        ).sum(axis=1)
        assert cells.visits @ distances.min(axis=1) ** 2 <= 0.35 * (
            cells.visits @ squared_deviations
        )


@pytest.mark.parametrize("points", [1, 5, 6])
def test_segment_count_is_min_of_distinct_points_and_k(spark, points):
    visits = make_visits_df(spark, *(record(i94bir=age) for age in range(points)))
    assert set(values(clusters.segment_by_age_and_stay(visits), "segment")) == set(
        range(1, min(points, 5) + 1)
    )


def test_forecast_covers_all_training_states_and_beats_baseline(
    spark, any_tables, given_tables
):
    visits = load_reference_visits(any_tables)
    result = queries.arrivals_forecast(spark, any_tables).toArrow()
    actual_counts = (
        visits.query("arrival_year == 2016").groupby(["state", "arrival_month"]).size()
    )
    prior_year_totals = visits.query("arrival_year == 2015").groupby("state").size()
    assert rows(result, "state", "arrival_month", "actual", "baseline") == [
        (
            state,
            month,
            actual_counts.get((state, month), 0),
            prior_year_totals.get(state, 0) / 12,
        )
        for state in sorted(set(visits.query("arrival_year < 2016").state))
        for month in range(1, 13)
    ]
    forecasts = result.to_pandas()
    assert np.isfinite(forecasts.forecast).all() and (forecasts.forecast >= 0).all()
    if any_tables == given_tables:
        assert (forecasts.forecast - forecasts.actual).abs().sum() <= 0.85 * (
            forecasts.baseline - forecasts.actual
        ).abs().sum()


def test_forecast_has_no_leakage_from_target_year(spark, awkward_tables):
    visits = open_star(spark, awkward_tables).visits
    history_only_forecast = forecast.forecast_year(
        visits.where("arrival_year < 2016"), 2016
    )
    assert_tables_equal(
        forecast.forecast_year(visits, 2016).drop("actual"),
        history_only_forecast.drop("actual"),
    )


def test_stay_model_scores_all_held_out_visits_and_beats_median_baseline(
    spark, any_tables, given_tables, root
):
    predictions = queries.stay_length_model(spark, any_tables, root)
    expected_visits = open_star(spark, any_tables).visits.where("arrival_year >= 2016")
    assert_tables_equal(
        predictions.drop("predicted_stay"), expected_visits.select(*VISIT_VALUE_COLUMNS)
    )
    held_out = predictions.withColumn(
        "stay", F.datediff("departure_date", "arrival_date")
    ).toPandas()
    assert held_out.predicted_stay.between(0, 365).all()
    if any_tables == given_tables:
        median = (
            load_reference_visits(any_tables)
            .query("arrival_year < 2016 and 0 <= stayed_days <= 365")
            .stayed_days.median()
        )
        labelled = held_out.query("0 <= stay <= 365")
        model_mae, baseline_mae = (
            (labelled.stay - predicted).abs().mean()
            for predicted in (labelled.predicted_stay, median)
        )
        assert model_mae <= 0.85 * baseline_mae
        metrics = spark.read.parquet(f"{root}/evaluation.parquet").first()
        assert (metrics.model, metrics.baseline) == pytest.approx(
            (model_mae, baseline_mae)
        )


def test_stay_model_has_no_leakage_from_departure_date(spark, awkward_tables):
    star = open_star(spark, awkward_tables)
    model = StayModel.fit(star.visits, star.temperature)
    same_feature_visits = make_visits_df(
        spark, record(stay=1), record(stay=300), record(stay=None)
    )
    assert (
        len(
            set(
                values(
                    model.predict(same_feature_visits, star.temperature),
                    "predicted_stay",
                )
            )
        )
        == 1
    )


def test_visa_model_scores_all_held_out_visits_and_beats_class_priors(
    spark, any_tables, given_tables, root
):
    training_filter = "arrival_year < 2016 and visa_code in (1, 2, 3)"
    predictions = queries.visa_category_model(spark, any_tables, root)
    expected_visits = open_star(spark, any_tables).visits.where(
        f"({training_filter}) IS NOT TRUE"
    )
    assert_tables_equal(
        predictions.drop(*PROBABILITY_COLUMNS),
        expected_visits.select(*VISIT_VALUE_COLUMNS),
    )
    held_out = predictions.toPandas()
    assert held_out[list(PROBABILITY_COLUMNS)].sum(
        axis=1, skipna=False
    ).to_numpy() == pytest.approx(1)
    if any_tables == given_tables:
        class_priors = (
            load_reference_visits(any_tables)
            .query(training_filter)
            .visa_code.value_counts(normalize=True)
        )
        labelled = held_out.query("visa_code in (1, 2, 3)")
        true_class_probs = np.choose(
            labelled.visa_code.astype(int) - 1,
            labelled[list(PROBABILITY_COLUMNS)].to_numpy().T,
        )
        model_log_loss = -np.log(true_class_probs).mean()
        baseline_log_loss = -np.log(labelled.visa_code.map(class_priors)).mean()
        assert model_log_loss <= 0.85 * baseline_log_loss
        metrics = spark.read.parquet(f"{root}/evaluation.parquet").first()
        assert (metrics.model, metrics.baseline) == pytest.approx(
            (model_log_loss, baseline_log_loss), rel=1e-4
        )


def test_visa_model_has_no_leakage_from_visa_code(spark, awkward_tables):
    model = VisaModel.fit(open_star(spark, awkward_tables).visits)
    same_feature_visits = make_visits_df(
        spark, *(record(i94visa=code) for code in (1, 3, None))
    )
    assert len(set(rows(model.predict(same_feature_visits), *PROBABILITY_COLUMNS))) == 1


def test_forecast_extrapolates_year_over_year_growth(spark):
    records = [
        record(f"{year}-04-01", i94bir=age)
        for year, count in [(2014, 10), (2015, 20)]
        for age in range(count)
    ]
    april_forecast = forecast.forecast_year(
        make_visits_df(spark, *records), 2016
    ).where("arrival_month = 4")
    assert values(april_forecast, "forecast") == [40]
