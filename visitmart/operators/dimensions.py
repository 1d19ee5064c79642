"""Build the state and temperature dimensions, and the lookups by state code that reports join to.

A dimension can list one code under two names, or hold two readings for one month. The lookups have
exactly one row per join key, so joining them never duplicates visits.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.functions.dates import in_years
from visitmart.operators.joins import broadcast_if_small

# Maps each total in the states dimension to the census column it sums.
STATE_TOTALS = {
    "total_male_population": "male_population",
    "total_female_population": "female_population",
    "total_population": "total_population",
    "total_foreign_born": "foreign_born",
}
STATE_MONTH_KEY = ["state", "arrival_month"]


@dataclass(frozen=True)
class Scope:
    """Filters applied to the source data when building the dimensions.

    The census repeats a city's populations in one row per race, so filtering to one race avoids double
    counting. Temperature data ends before the arrivals begin, so one reference year is used for all years.
    """

    race: str = "White"
    country: str = "United States"
    temperature_year: int = 2012


DEFAULT_SCOPE = Scope()


def build_states(cities: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Build the states dimension: population totals per state name and code. Nulls count as 0."""
    return (
        cities.filter(F.col("race") == scope.race)
        .groupBy("state_name", "state_code")
        .agg(
            *(
                F.expr(f"sum(coalesce({source}, 0)) AS {total}")
                for total, source in STATE_TOTALS.items()
            )
        )
        .withColumnRenamed("state_name", "state")
    )


def filter_readings_by_scope(
    readings: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter readings to the country and year in ``scope``."""
    in_year = in_years(F.col("dt"), scope.temperature_year, scope.temperature_year)
    return readings.filter(in_year & (F.col("country") == scope.country))


def with_state_codes(readings: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``state_code`` by joining on the exact state name. Unmatched readings are kept with a null code."""
    return readings.join(
        states.selectExpr("state AS state_name", "state_code"), "state_name", "left"
    )


def build_temperature(
    readings: DataFrame, states: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Build the temperature dimension: one year of monthly readings with their state codes."""
    return with_state_codes(
        filter_readings_by_scope(readings, scope), states
    ).selectExpr(
        "year(dt) AS year",
        "month(dt) AS month",
        "average_temperature AS AverageTemperature",
        "state_name AS State",
        "state_code",
    )


def state_codes(states: DataFrame) -> DataFrame:
    """Return the distinct valid state codes in a column named ``state``."""
    return states.selectExpr("state_code AS state").distinct()


def state_populations(states: DataFrame) -> DataFrame:
    """Return population totals per state code, summed across all spellings of the state name."""
    return (
        states.groupBy("state_code")
        .sum(
            "total_population",
            "total_male_population",
            "total_female_population",
            "total_foreign_born",
        )
        .toDF(
            "state",
            "population",
            "male_population",
            "female_population",
            "foreign_born",
        )
    )


def month_temperatures(temperature: DataFrame) -> DataFrame:
    """Return the number of ``readings`` and the mean ``temperature`` per state code and calendar month."""
    return (
        temperature.filter("state_code IS NOT NULL")
        .groupBy("state_code", "month")
        .agg(F.count("*"), F.avg("AverageTemperature"))
        .toDF(*STATE_MONTH_KEY, "readings", "temperature")
    )


def with_temperature(visits: DataFrame, temperature: DataFrame) -> DataFrame:
    """Add each visit's ``temperature`` by state and calendar month, without shuffling the visits."""
    lookup = month_temperatures(temperature).drop("readings")
    return visits.join(broadcast_if_small(lookup), STATE_MONTH_KEY, "left")
