"""Visit volume by state and period. Visits are grouped by reporting month, even if the arrival date differs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitmart.functions.dates import month_number
from visitmart.functions.measures import coalesce_zero, per_thousand, share_of_total
from visitmart.operators.dimensions import STATE_MONTH_KEY, state_populations
from visitmart.operators.visits import PERIOD_KEY, STATE_PERIOD_KEY, count_visits

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def monthly_totals(visits: DataFrame) -> DataFrame:
    """Count visits by state, year and month."""
    return count_visits(visits, *STATE_PERIOD_KEY)


def combined_totals(visits: DataFrame) -> DataFrame:
    """Count visits by state, year and month, adding the monthly total across input states as ``combined_visits``."""
    return monthly_totals(visits).withColumn(
        "combined_visits", F.sum("visits").over(Window.partitionBy(*PERIOD_KEY))
    )


def average_traffic(visits: DataFrame) -> DataFrame:
    """Compute mean visits by state and calendar month, excluding years with no visits in that month."""
    return (
        monthly_totals(visits)
        .groupBy(*STATE_MONTH_KEY)
        .agg(F.sum("visits").alias("visits"), F.count("*").alias("year_count"))
        .withColumn("avg_visits", F.col("visits") / F.col("year_count"))
    )


def top_states(visits: DataFrame, states: DataFrame, top: int = 10) -> DataFrame:
    """Return the top states by visits with their share and alphabetically first name, breaking ties by state code."""
    state_names = states.groupBy(F.col("state_code").alias("state")).agg(
        F.min("state").alias("state_name")
    )
    rank = F.row_number().over(Window.orderBy(F.desc("visits"), "state"))
    return (
        count_visits(visits, "state")
        .join(state_names, "state", "left")
        .select(
            rank.alias("place"),
            "state",
            "state_name",
            "visits",
            share_of_total("visits").alias("share"),
        )
        .filter(F.col("place") <= top)
        .orderBy("place")
    )


def top_periods(visits: DataFrame, top: int = 10) -> DataFrame:
    """Return the top months by visits with their ratio to the monthly mean, breaking ties by earliest month."""
    rank = F.row_number().over(Window.orderBy(F.desc("visits"), *PERIOD_KEY))
    ratio_to_mean = F.col("visits") / F.avg("visits").over(Window.partitionBy())
    return (
        count_visits(visits, *PERIOD_KEY)
        .select(
            rank.alias("place"),
            *PERIOD_KEY,
            "visits",
            ratio_to_mean.alias("ratio_to_mean"),
        )
        .filter(F.col("place") <= top)
        .orderBy("place")
    )


def arrival_rates(visits: DataFrame, states: DataFrame) -> DataFrame:
    """Compute visits per 1,000 residents and per 1,000 foreign-born residents, including states with no visits."""
    return (
        state_populations(states)
        .join(count_visits(visits, "state"), "state", "left")
        .select(
            "state",
            coalesce_zero("visits").alias("visits"),
            "population",
            "foreign_born",
        )
        .withColumns(
            {
                "visits_per_1000": per_thousand("visits", "population"),
                "visits_per_1000_foreign_born": per_thousand("visits", "foreign_born"),
            }
        )
    )


def month_crosstab(visits: DataFrame) -> DataFrame:
    """Pivot visits to one row per state and year, with 12 monthly counts, their total and the earliest peak month."""
    month_cols = [f"visits_{name}" for name in MONTH_NAMES]
    month_aggs = [
        coalesce_zero(
            F.sum(F.when(F.col("arrival_month") == month, F.col("visits")))
        ).alias(column)
        for month, column in enumerate(month_cols, start=1)
    ]
    return (
        monthly_totals(visits)
        .groupBy("state", "arrival_year")
        .agg(*month_aggs, F.sum("visits").alias("visits_total"))
        .withColumn(
            "peak_month",
            F.array_position(F.array(*month_cols), F.greatest(*month_cols)).cast("int"),
        )
    )


def monthly_ranking(visits: DataFrame, top: int = 5) -> DataFrame:
    """Return each month's top states by visits, with their rank in the previous month. Ties share a rank."""
    rank = F.rank().over(Window.partitionBy(*PERIOD_KEY).orderBy(F.desc("visits")))
    return (
        monthly_totals(visits)
        .select(
            *PERIOD_KEY,
            "state",
            rank.alias("place"),
            "visits",
            share_of_total("visits", *PERIOD_KEY).alias("share"),
        )
        .withColumn("previous_place", _lag_by_months("place", 1))
        .filter(F.col("place") <= top)
    )


def monthly_growth(visits: DataFrame) -> DataFrame:
    """Compute month-over-month growth, year-over-year growth and year-to-date visits by state."""

    def growth_rate(baseline_col: str) -> Column:
        return F.try_divide(F.col("visits") - F.col(baseline_col), F.col(baseline_col))

    ytd_window = Window.partitionBy("state", "arrival_year").orderBy("arrival_month")
    return (
        monthly_totals(visits)
        .withColumns(
            {
                "previous_month": coalesce_zero(_lag_by_months("visits", 1)),
                "previous_year": coalesce_zero(_lag_by_months("visits", 12)),
            }
        )
        .withColumns(
            {
                "month_growth": growth_rate("previous_month"),
                "year_growth": growth_rate("previous_year"),
                "year_to_date": F.sum("visits").over(ytd_window),
            }
        )
    )


def _lag_by_months(column: str, months: int) -> Column:
    """Return the state's value exactly ``months`` months earlier, or null. ``lag`` would skip months with no visits."""
    month_window = Window.partitionBy("state").orderBy(
        month_number(F.col("arrival_year"), F.col("arrival_month"))
    )
    return F.first(column).over(month_window.rangeBetween(-months, -months))
