"""Shared model helpers for collecting small aggregates, building categorical features and additive scoring."""

import json
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.functions.codes import GENDERS
from visitmart.functions.measures import coalesce_zero

UNKNOWN = "unknown"

# Feature column -> feature value -> contribution to each of the model's scores.
Effects = dict[str, dict[str, list[float]]]


def collect_aggregates(aggregates: DataFrame) -> pd.DataFrame:
    """Collect a small aggregate, with about one row per model coefficient, to the driver.

    Rows are sorted so that the fit does not depend on partitioning.
    """
    return (
        aggregates.toArrow()
        .to_pandas()
        .sort_values(aggregates.columns, ignore_index=True)
    )


def to_category(value: Column) -> Column:
    """Cast a value to a category label, treating null as its own category."""
    return F.coalesce(value.cast("string"), F.lit(UNKNOWN))


def gender_category() -> Column:
    """Map gender to a defined code or ``UNKNOWN``, so that free text cannot cause unbounded feature cardinality."""
    return to_category(F.when(F.col("gender").isin(*GENDERS), F.col("gender")))


def with_scores(
    df: DataFrame, effects: Effects, intercepts: Mapping[str, float]
) -> DataFrame:
    """Add one score column per entry of ``intercepts``: the intercept plus the sum of the row's feature effects.

    Values not seen in training contribute 0. Scoring with native expressions keeps the work in generated
    code, at a fraction of the cost of building a feature vector per visit.
    """
    effect_columns = {
        f"{feature}_effect": F.try_element_at(
            F.from_json(
                F.lit(json.dumps(effects_by_value)), "map<string, array<double>>"
            ),
            F.col(feature),
        )
        for feature, effects_by_value in effects.items()
    }
    scores = {
        name: sum(
            (coalesce_zero(F.get(effect, index)) for effect in effect_columns),
            F.lit(intercept),
        )
        for index, (name, intercept) in enumerate(intercepts.items())
    }
    return df.withColumns(effect_columns).withColumns(scores).drop(*effect_columns)
