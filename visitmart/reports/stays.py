"""Length-of-stay reports. Stay length is null without a departure, and is used as recorded even if negative."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitmart.operators.visits import count_visits, drop_negative_stays


def stay_summary(visits: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum of non-null stay lengths by state."""
    return visits.groupBy("state").agg(
        F.count("*").alias("visits"),
        F.count("stayed_days").alias("known_stays"),
        F.avg("stayed_days").alias("avg_stay"),
        F.min("stayed_days").alias("min_stay"),
        F.max("stayed_days").alias("max_stay"),
    )


def exact_percentiles(
    visits: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute nearest-rank stay length percentiles by state and visa category, without interpolation.

    Stay lengths are integer days, so a histogram gives exact ranks without sorting each group's visits.
    """
    keys = ["state", "visa_categories"]
    window = Window.partitionBy(*keys)
    histogram = count_visits(
        visits.filter(F.col("stayed_days").isNotNull()), *keys, "stayed_days"
    ).withColumns(
        {
            "so_far": F.sum("visits").over(window.orderBy("stayed_days")),
            "known_stays": F.sum("visits").over(window),
        }
    )
    rank_reached = {
        pct: F.col("so_far") * 100 >= F.col("known_stays") * pct for pct in percentiles
    }
    return histogram.groupBy(*keys, "known_stays").agg(
        *(
            F.min(F.when(rank_reached[pct], F.col("stayed_days"))).alias(f"p{pct}")
            for pct in percentiles
        )
    )


def survival_curve(visits: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of visitors still present, by visa category and stay length.

    Observation ends on the latest arrival date. Visitors who have not departed by then are right-censored and
    count as at risk for the days observed; dropping them would bias stay lengths downward.
    """
    cutoff = visits.agg(F.max("arrival_date")).scalar()
    has_departed = F.col("departure_date") <= F.col("cutoff")
    observed_days = F.when(has_departed, F.col("stayed_days")).otherwise(
        F.datediff("cutoff", "arrival_date")
    )
    category_window = Window.partitionBy("visa_categories")
    conditional_survival = 1 - F.col("departures") / F.col("at_risk")
    return (
        drop_negative_stays(visits)
        .withColumn("cutoff", cutoff)
        .groupBy("visa_categories", observed_days.alias("stay_day"))
        .agg(F.count("*").alias("visits"), F.count_if(has_departed).alias("departures"))
        .withColumn(
            "at_risk", F.sum("visits").over(category_window.orderBy(F.desc("stay_day")))
        )
        .filter(F.col("departures") > 0)
        .select("visa_categories", "stay_day", "at_risk", "departures")
        .withColumn(
            "still_present",
            F.product(conditional_survival).over(category_window.orderBy("stay_day")),
        )
    )
