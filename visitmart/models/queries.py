"""Fit each model to the star schema at ``location``, which is either a stored warehouse or its source data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.models import clusters, effects, forecast, visa_category
from visitmart.models.stay_length import StayModel
from visitmart.models.visa_category import VisaModel
from visitmart.plans.star import open_star
from visitmart.session import checkpoint_to_shared_folder, create_scratch_folder
from visitmart.sources.tables import overwrite_table

log = logging.getLogger(__name__)

FIRST_HELD_OUT_YEAR = 2016


def temperature_effect_on_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the effect of a one-degree increase on visits, controlling for state size and national seasonality."""
    star = open_star(spark, location)
    return effects.fit_temperature_effect(star.visits, star.temperature)


def long_stay_odds(spark: SparkSession, location: str) -> DataFrame:
    """Estimate how temperature, age and visa affect the odds of staying more than 30 days."""
    star = open_star(spark, location)
    return effects.fit_long_stay_regression(star.visits, star.temperature)


def state_season_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Group states into four clusters with similar visit seasonality."""
    return clusters.cluster_states_by_season(open_star(spark, location).visits)


def visitor_segments(spark: SparkSession, location: str) -> DataFrame:
    """Cluster visitors into five segments by age and length of stay."""
    return clusters.segment_by_age_and_stay(open_star(spark, location).visits)


def arrivals_forecast(
    spark: SparkSession, location: str, year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """Forecast each state's monthly visits in ``year`` from earlier years, and include the actual counts."""
    return forecast.forecast_year(open_star(spark, location).visits, year)


def stay_length_model(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    year: int = FIRST_HELD_OUT_YEAR,
) -> DataFrame:
    """Train on visits before ``year`` and predict the length of stay for visits from ``year`` onwards.

    Writes the predictions and the model and baseline errors, and logs the errors.
    """
    star = open_star(spark, location)
    temperature = checkpoint_to_shared_folder(star.temperature)
    model = StayModel.fit(star.visits.filter(F.col("arrival_year") < year), temperature)
    predictions = model.predict(
        star.visits.filter(F.col("arrival_year") >= year), temperature
    )
    return _write_and_evaluate(model, predictions, output)


def visa_category_model(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    year: int = FIRST_HELD_OUT_YEAR,
) -> DataFrame:
    """Train on labelled visits before ``year`` and predict visa category probabilities for all other visits.

    Writes the probabilities and the model and baseline log losses, and logs the losses.
    """
    visits = open_star(spark, location).visits
    is_training = (F.col("arrival_year") < year).eqNullSafe(
        True
    ) & visa_category.is_labelled()
    model = VisaModel.fit(visits.filter(is_training))
    return _write_and_evaluate(
        model, model.predict(visits.filter(~is_training)), output
    )


def _write_and_evaluate(
    model: StayModel | VisaModel, predictions: DataFrame, output: str | None
) -> DataFrame:
    output = output or create_scratch_folder(predictions.sparkSession, "model")
    saved_predictions = overwrite_table(predictions, f"{output}/predictions.parquet")
    evaluation = overwrite_table(
        model.evaluate(saved_predictions), f"{output}/evaluation.parquet"
    ).first()
    log.info("held-out result of %s: %s", type(model).__name__, evaluation.asDict())
    return saved_predictions
