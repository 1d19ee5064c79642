"""Audit the states and temperature dimensions against the assumptions made by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.functions.measures import coalesce_zero
from visitmart.operators.dimensions import (
    DEFAULT_SCOPE,
    STATE_MONTH_KEY,
    month_temperatures,
)
from visitmart.operators.joins import attach_array_column
from visitmart.operators.visits import count_visits


def find_coverage_gaps(visits: DataFrame, temperature: DataFrame) -> DataFrame:
    """Find state and calendar month pairs that have visits but a missing, null or duplicate temperature reading."""
    problem = (
        F.when(F.col("readings").isNull(), "missing")
        .when(F.col("temperature").isNull(), "null_reading")
        .when(F.col("readings") > 1, "ambiguous")
    )
    return (
        count_visits(visits, *STATE_MONTH_KEY)
        .join(month_temperatures(temperature), STATE_MONTH_KEY, "left")
        .select(
            *STATE_MONTH_KEY,
            problem.alias("problem"),
            "visits",
            coalesce_zero("readings").alias("readings")
        )
        .filter(F.col("problem").isNotNull())
    )


def find_unmatched_names(temperature: DataFrame, states: DataFrame) -> DataFrame:
    """Find unmatched state names in the temperature dimension and suggest the closest state for each.

    Candidates are ranked by case-insensitive Levenshtein distance with no cutoff, breaking ties by name
    and then by code. Distances are computed per distinct unmatched name, not per reading.
    """
    candidates = states.select(
        F.col("state").alias("suggested_name"),
        F.col("state_code").alias("suggested_code"),
    )
    unmatched = (
        temperature.filter(F.col("state_code").isNull())
        .groupBy(F.col("State").alias("state_name"))
        .agg(F.count("*").alias("readings"))
    )

    def score_candidate(candidate: Column) -> Column:
        distance = F.levenshtein(
            F.lower("state_name"), F.lower(candidate["suggested_name"])
        )
        return F.when(
            distance.isNotNull(),
            F.struct(distance.alias("distance"), candidate.alias("state")),
        )

    return (
        attach_array_column(unmatched, candidates, "candidates")
        .groupBy("state_name", "readings")
        .agg(
            F.min(F.array_min(F.transform("candidates", score_candidate))).alias(
                "nearest"
            )
        )
        .select("state_name", "readings", "nearest.state.*", "nearest.distance")
    )


def check_city_grain(cities: DataFrame, race: str = DEFAULT_SCOPE.race) -> DataFrame:
    """Count the cities per state that the states dimension drops or double-counts by filtering on one race.

    A city's size is the maximum population across its rows.
    """
    matches_race = F.col("race") == race
    population = F.col("total_population")
    per_city = cities.groupBy("state_code", "city").agg(
        F.count_if(matches_race).alias("kept_rows"),
        coalesce_zero(F.sum(F.when(matches_race, population))).alias("kept_population"),
        coalesce_zero(F.max(population)).alias("size"),
        (F.min(population) != F.max(population)).alias("conflicting"),
    )
    is_dropped = F.col("kept_rows") == 0
    return per_city.groupBy("state_code").agg(
        F.count("*").alias("cities"),
        F.count_if(is_dropped).alias("lost_cities"),
        F.count_if(F.col("kept_rows") > 1).alias("repeated_cities"),
        F.count_if("conflicting").alias("conflicting_cities"),
        F.sum("kept_population").alias("dimension_population"),
        F.sum("size").alias("city_population"),
        coalesce_zero(F.sum(F.when(is_dropped, F.col("size")))).alias(
            "lost_population"
        ),
    )
