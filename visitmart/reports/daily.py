"""Daily time series reports by state.

All states share one date range, from the earliest to the latest arrival date. Both that range and the
series values are derived from the daily counts, which are checkpointed so visits are scanned only once.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitmart.operators.series import global_date_range, fill_missing_dates
from visitmart.operators.visits import count_visits, drop_negative_stays
from visitmart.session import checkpoint_to_shared_folder


def daily_arrivals(visits: DataFrame) -> DataFrame:
    """Count visits by state and arrival date, omitting dates with no visits."""
    counts = checkpoint_to_shared_folder(count_visits(visits, "state", "arrival_date"))
    return counts.filter(F.col("arrival_date").isNotNull())


def moving_averages(visits: DataFrame) -> DataFrame:
    """Return gap-filled daily visit counts with trailing 7-day and 28-day moving averages."""
    daily_counts = daily_arrivals(visits)
    series = fill_missing_dates(
        daily_counts,
        global_date_range(daily_counts, "arrival_date"),
        "arrival_date",
        ["visits"],
    )
    date_window = Window.partitionBy("state").orderBy("arrival_date")
    return series.withColumns(
        {
            f"avg_{days}": F.avg("visits").over(date_window.rowsBetween(1 - days, 0))
            for days in (7, 28)
        }
    )


def busy_streaks(
    visits: DataFrame, factor: Fraction = Fraction(3, 2), min_days: int = 3
) -> DataFrame:
    """Find streaks of ``min_days`` or more days with visits at least ``factor`` times the state's daily mean."""
    daily_counts = daily_arrivals(visits)
    state_window = Window.partitionBy("state")
    calendar_days = F.datediff("last_day", "first_day") + 1
    # Cross-multiply to stay in integer arithmetic and avoid rounding errors at the threshold.
    is_busy = (
        F.col("visits") * calendar_days * factor.denominator
        >= F.sum("visits").over(state_window) * factor.numerator
    )
    epoch_day = F.unix_date("arrival_date")
    return (
        daily_counts.join(global_date_range(daily_counts, "arrival_date"), "state")
        .withColumn("busy", is_busy)
        .filter("busy")
        .withColumn(
            "streak",
            epoch_day - F.row_number().over(state_window.orderBy("arrival_date")),
        )
        .groupBy("state", "streak")
        .agg(
            F.min("arrival_date").alias("first_date"),
            F.max("arrival_date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("visits").alias("visits"),
            F.max_by("arrival_date", F.struct("visits", -epoch_day)).alias("peak_date"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("streak")
    )


def present_visitors(visits: DataFrame) -> DataFrame:
    """Count daily arrivals, departures and visitors present at end of day for each state.

    ``present`` counts visitors with a later departure date, and ``present_open`` those with a null one. Each visit
    is exploded into an arrival and a departure event that feed running sums, which avoids one row per night.
    """
    is_arrival = F.col("leg") == 0
    event_counts = checkpoint_to_shared_folder(
        drop_negative_stays(visits)
        .filter(F.col("arrival_date").isNotNull())
        .select(
            "state",
            F.col("departure_date").isNull().alias("open"),
            F.posexplode(F.array("arrival_date", "departure_date")).alias(
                "leg", "on_date"
            ),
        )
        .groupBy("state", "on_date")
        .agg(
            F.count_if(is_arrival).alias("arrivals"),
            F.count_if(~is_arrival).alias("departures"),
            F.count_if(is_arrival & F.col("open")).alias("open_arrivals"),
        )
    )
    date_range = global_date_range(
        event_counts.filter(F.col("arrivals") > 0), "on_date"
    )
    running_window = Window.partitionBy("state").orderBy("on_date")
    return (
        fill_missing_dates(
            event_counts,
            date_range,
            "on_date",
            ["arrivals", "departures", "open_arrivals"],
        )
        .withColumns(
            {
                "present": F.sum(
                    F.col("arrivals") - F.col("open_arrivals") - F.col("departures")
                ).over(running_window),
                "present_open": F.sum("open_arrivals").over(running_window),
            }
        )
        .drop("open_arrivals")
    )
