"""Daily time series per state over a shared date range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitmart.functions.measures import coalesce_zero


def global_date_range(daily: DataFrame, date_column: Column | str) -> DataFrame:
    """Return one row per state with the ``first_day`` and ``last_day`` across all states.

    The unpartitioned window runs after the aggregation, so it processes only one row per state.
    """
    global_window = Window.partitionBy()
    return (
        daily.groupBy("state")
        .agg(
            F.min(date_column).alias("first_day"), F.max(date_column).alias("last_day")
        )
        .withColumns(
            {
                "first_day": F.min("first_day").over(global_window),
                "last_day": F.max("last_day").over(global_window),
            }
        )
    )


def fill_missing_dates(
    daily: DataFrame,
    date_range: DataFrame,
    date_column: str,
    count_columns: Sequence[str],
) -> DataFrame:
    """Return one row per state and day in ``date_range``, filling counts missing from ``daily`` with 0."""
    date_spine = date_range.select(
        "state", F.explode(F.sequence("first_day", "last_day")).alias(date_column)
    )
    return date_spine.join(daily, ["state", date_column], "left").select(
        "state",
        date_column,
        *(coalesce_zero(name).alias(name) for name in count_columns)
    )
