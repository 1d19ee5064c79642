"""Predict a visit's visa category from its other attributes."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.functions.codes import (
    MAX_STAY_DAYS,
    VISA_CATEGORIES,
    age_band,
    is_defaulted_visa,
)
from visitmart.models.cells import (
    Effects,
    to_category,
    collect_aggregates,
    gender_category,
    with_scores,
)
from visitmart.operators.visits import VISIT_VALUE_COLUMNS

FEATURE_COLUMNS = ["stay_band", "age_band", "sex", "season", "weekday", "destination"]
# Maps each category's probability column to its visa code.
PROBABILITY_COLUMNS = {
    f"p_{name.lower()}": code for code, name in VISA_CATEGORIES.items()
}


def is_labelled() -> Column:
    """Return whether a visit has one of the three defined visa codes."""
    return ~is_defaulted_visa(F.col("visa_code"))


@dataclass(frozen=True)
class VisaModel:
    """A naive Bayes classifier over length of stay, age, gender, month, weekday and state.

    Training needs only a few hundred counts, computed in one pass. Laplace (add-one) smoothing ensures that no
    category has zero probability. Both fields follow the order of ``PROBABILITY_COLUMNS``.
    """

    shares: dict[str, float]
    log_likelihoods: Effects

    @classmethod
    def fit(cls, visits: DataFrame) -> "VisaModel":
        """Fit the model to the labelled rows of ``visits``."""
        columns = list(PROBABILITY_COLUMNS)
        counts = collect_aggregates(
            _with_features(visits.filter(is_labelled()))
            .unpivot("visa_code", FEATURE_COLUMNS, "feature", "value")
            .groupBy("feature", "value")
            .agg(
                *(
                    F.count_if(F.col("visa_code") == code).alias(name)
                    for name, code in PROBABILITY_COLUMNS.items()
                )
            )
        )
        class_counts = counts[columns].sum() / len(FEATURE_COLUMNS) + 1
        tables = {
            feature: rows.set_index("value")[columns] + 1
            for feature, rows in counts.groupby("feature")
        }
        log_likelihoods = {
            feature: np.log(table / table.sum()).T.to_dict("list")
            for feature, table in tables.items()
        }
        return cls((class_counts / class_counts.sum()).to_dict(), log_likelihoods)

    def predict(self, visits: DataFrame) -> DataFrame:
        """Return every visit with the probability of each category. The visa code is not used as a feature."""
        log_priors = {name: math.log(prior) for name, prior in self.shares.items()}
        total = sum(F.col(name) for name in PROBABILITY_COLUMNS)
        return (
            with_scores(_with_features(visits), self.log_likelihoods, log_priors)
            .withColumns({name: F.exp(name) for name in PROBABILITY_COLUMNS})
            .select(
                *VISIT_VALUE_COLUMNS,
                *((F.col(name) / total).alias(name) for name in PROBABILITY_COLUMNS),
            )
        )

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        """Compute the mean log loss on labelled visits for the model and the class-prior baseline."""

        def log_loss(probs: dict[str, Column | float]) -> Column:
            true_class_probs = (
                F.when(F.col("visa_code") == code, probs[name])
                for name, code in PROBABILITY_COLUMNS.items()
            )
            return F.avg(-F.log(F.coalesce(*true_class_probs)))

        return predictions.filter(is_labelled()).agg(
            F.lit("log_loss").alias("metric"),
            F.count("*").alias("labelled_visits"),
            log_loss({name: F.col(name) for name in PROBABILITY_COLUMNS}).alias(
                "model"
            ),
            log_loss(self.shares).alias("baseline"),
        )


def _with_features(visits: DataFrame) -> DataFrame:
    stay = F.col("stayed_days")
    return visits.withColumns(
        {
            "stay_band": to_category(
                F.when(stay.between(0, MAX_STAY_DAYS), F.floor(2 * F.log1p(stay)))
            ),
            "age_band": to_category(age_band(F.col("age"), width=5)),
            "sex": gender_category(),
            "season": to_category(F.col("arrival_month")),
            "weekday": to_category(F.dayofweek("arrival_date")),
            "destination": F.col("state"),
        }
    )
