"""Predict a visitor's length of stay from features known at arrival."""

import math
from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.functions.codes import MAX_STAY_DAYS, age_band, is_defaulted_visa
from visitmart.functions.measures import coalesce_zero
from visitmart.models.cells import (
    Effects,
    to_category,
    collect_aggregates,
    gender_category,
    with_scores,
)
from visitmart.operators.dimensions import with_temperature
from visitmart.operators.visits import VISIT_VALUE_COLUMNS
from visitmart.session import checkpoint_to_shared_folder

CATEGORIES = [
    "visa",
    "visa_and_age",
    "destination",
    "season",
    "sex",
    "temperature_known",
]
# Regularisation strength: each coefficient is shrunk towards 0 as if about this many visits had shown no effect.
RIDGE_VISITS = 5.0


def is_labelled() -> Column:
    """Return whether a visit has a known length of stay within the valid range."""
    return F.datediff("departure_date", "arrival_date").between(0, MAX_STAY_DAYS)


@dataclass(frozen=True)
class StayModel:
    """A ridge regression of ln(1 + stay) on visa, age, state, month, gender and temperature.

    Stay lengths are skewed, so their log-scale mean approximates their median, which minimises the
    absolute error. A model fitted without any labelled visits predicts 0.
    """

    median_stay: float = 0.0
    intercept: float = 0.0
    per_degree: float = 0.0
    effects: Effects = field(default_factory=dict)

    @classmethod
    def fit(cls, visits: DataFrame, temperature: DataFrame) -> "StayModel":
        """Fit the model to the labelled rows of ``visits``."""
        features = [*CATEGORIES, "degrees"]
        # Grouping sets compute the training aggregates and the baseline's stay histogram in a single pass.
        totals = checkpoint_to_shared_folder(
            _with_features(visits.filter(is_labelled()), temperature)
            .withColumn("log_stay", F.log1p("stayed_days"))
            .groupingSets([features, ["stayed_days"]], *features, "stayed_days")
            .agg(F.count("*").alias("visits"), F.avg("log_stay").alias("label"))
        )
        in_histogram = F.col("stayed_days").isNotNull()
        histogram = collect_aggregates(
            totals.filter(in_histogram).select("stayed_days", "visits")
        )
        if histogram.empty:
            return cls()
        count = int(histogram["visits"].sum())
        median = histogram["stayed_days"][
            histogram["visits"].cumsum().searchsorted(math.ceil(count / 2))
        ]

        indexer, *_, regression = (
            _build_ridge_pipeline(RIDGE_VISITS / count)
            .fit(totals.filter(~in_histogram))
            .stages
        )
        coefficients = iter(regression.coefficients.toArray().tolist())
        per_degree = next(coefficients)
        effects = {
            feature: {value: [next(coefficients)] for value in values}
            for feature, values in zip(CATEGORIES, indexer.labelsArray)
        }
        return cls(float(median), regression.intercept, per_degree, effects)

    def predict(self, visits: DataFrame, temperature: DataFrame) -> DataFrame:
        """Return every visit with its ``predicted_stay`` in days. The departure date is not used as a feature."""
        scored = with_scores(
            _with_features(visits, temperature), self.effects, {"score": self.intercept}
        )
        log_stay = F.col("score") + self.per_degree * F.col("degrees")
        days = F.least(
            F.greatest(F.expm1(log_stay), F.lit(0.0)), F.lit(float(MAX_STAY_DAYS))
        )
        return scored.select(*VISIT_VALUE_COLUMNS, days.alias("predicted_stay"))

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        """Compute the mean absolute error on labelled visits for the model and the training-median baseline."""
        actual_stay = F.datediff("departure_date", "arrival_date")
        return predictions.filter(is_labelled()).agg(
            F.lit("mean_absolute_error").alias("metric"),
            F.count("*").alias("labelled_visits"),
            F.avg(F.abs(actual_stay - F.col("predicted_stay"))).alias("model"),
            F.avg(F.abs(actual_stay - self.median_stay)).alias("baseline"),
        )


def _with_features(visits: DataFrame, temperature: DataFrame) -> DataFrame:
    visa = to_category(
        F.when(~is_defaulted_visa(F.col("visa_code")), F.col("visa_code"))
    )
    return with_temperature(visits, temperature).withColumns(
        {
            "visa": visa,
            "visa_and_age": F.concat_ws(
                " aged ", visa, to_category(age_band(F.col("age")))
            ),
            "destination": F.concat(F.lit("to "), "state"),
            "season": to_category(F.col("arrival_month")),
            "sex": gender_category(),
            "temperature_known": to_category(F.col("temperature").isNotNull()),
            "degrees": coalesce_zero("temperature"),
        }
    )


def _build_ridge_pipeline(penalty: float) -> Pipeline:
    """Build a weighted ridge pipeline. The feature vector is ``degrees`` followed by the one-hot encoded categories."""
    index_columns = [f"{name}_index" for name in CATEGORIES]
    one_hot_columns = [f"{name}_indicator" for name in CATEGORIES]
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=CATEGORIES,
                outputCols=index_columns,
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(
                inputCols=index_columns, outputCols=one_hot_columns, dropLast=False
            ),
            VectorAssembler(
                inputCols=["degrees", *one_hot_columns], outputCol="features"
            ),
            LinearRegression(
                weightCol="visits", regParam=penalty, standardization=False
            ),
        ]
    )
