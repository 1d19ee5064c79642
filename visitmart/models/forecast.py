"""Forecast a year of monthly visits per state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitmart.functions.measures import coalesce_zero, share_of_total
from visitmart.operators.dimensions import STATE_MONTH_KEY
from visitmart.operators.visits import PERIOD_KEY, STATE_PERIOD_KEY, count_visits
from visitmart.session import checkpoint_to_shared_folder

# Prior strength: state and national seasonality have equal weight when a month has this many expected visits.
SEASON_PRIOR_VISITS = 20


def forecast_year(visits: DataFrame, year: int) -> DataFrame:
    """Forecast each state's visits in each month of ``year`` from earlier years.

    The forecast is the product of the latest national count for the month, national year-over-year growth, the
    state's share and the state's seasonal factor. That factor is mostly noise for small states, so it is shrunk
    towards 1. ``actual`` is the observed count, and ``baseline`` is the previous year's total divided by 12.
    """
    monthly = checkpoint_to_shared_folder(
        count_visits(visits, *STATE_PERIOD_KEY)
    ).filter(F.col("arrival_month").between(1, 12))
    history = monthly.filter(F.col("arrival_year") < year)

    def sum_visits_if(condition):
        return coalesce_zero(F.sum(F.when(condition, F.col("visits"))))

    states = (
        history.groupBy("state")
        .agg(
            F.sum("visits").alias("visits"),
            sum_visits_if(F.col("arrival_year") == year - 1).alias("last_year"),
        )
        .select(
            "state",
            share_of_total("visits").alias("share"),
            (F.col("last_year") / 12).alias("baseline"),
        )
    )
    observed = monthly.groupBy(*STATE_MONTH_KEY).agg(
        sum_visits_if(F.col("arrival_year") < year).alias("past_visits"),
        sum_visits_if(F.col("arrival_year") == year).alias("actual"),
    )
    expected = F.col("share") * F.col("national_past")
    seasonal_factor = (coalesce_zero("past_visits") + SEASON_PRIOR_VISITS) / (
        expected + SEASON_PRIOR_VISITS
    )
    return (
        states.withColumn("arrival_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(observed, STATE_MONTH_KEY, "left")
        .join(_national_forecast(history), "arrival_month", "left")
        .select(
            *STATE_MONTH_KEY,
            coalesce_zero(
                F.col("national_forecast") * F.col("share") * seasonal_factor
            ).alias("forecast"),
            coalesce_zero("actual").alias("actual"),
            "baseline",
        )
    )


def _national_forecast(history: DataFrame) -> DataFrame:
    """Return the historical national total and next year's national forecast for each calendar month."""
    month_window = Window.partitionBy("arrival_month").orderBy("arrival_year")
    prior_year_visits = F.col("year_before")
    global_window = Window.partitionBy()
    # Year-over-year growth uses only months with data in two consecutive years.
    growth = F.try_divide(
        F.sum("later").over(global_window), F.sum("earlier").over(global_window)
    )
    trend = F.coalesce(growth, F.lit(1.0))
    return (
        history.groupBy(*PERIOD_KEY)
        .agg(F.sum("visits").alias("visits"))
        .withColumn(
            "year_before", F.first("visits").over(month_window.rangeBetween(-1, -1))
        )
        .groupBy("arrival_month")
        .agg(
            F.sum("visits").alias("national_past"),
            F.max_by("visits", "arrival_year").alias("latest"),
            F.sum(F.when(prior_year_visits.isNotNull(), F.col("visits"))).alias(
                "later"
            ),
            F.sum(prior_year_visits).alias("earlier"),
        )
        .select(
            "arrival_month",
            "national_past",
            (F.col("latest") * trend).alias("national_forecast"),
        )
    )
