"""Report entry points, each reading from a single ``location``.

The location can be a stored warehouse, a folder of published releases, a landing area or a folder of source
tables. Reports that call ``open_sources`` need columns that are not stored in the warehouse.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from visitmart.operators.dimensions import DEFAULT_SCOPE
from visitmart.plans.star import open_star
from visitmart.reports import climate, daily, sketches, stays, traffic, visitors
from visitmart.session import create_scratch_folder
from visitmart.sources.delimited import CITY_CSV
from visitmart.sources.inputs import SourceTables, open_sources
from visitmart.sources.tables import overwrite_table


def total_arrivals_by_state_month(
    spark: SparkSession, location: str, states: Collection[str] | None = None
) -> DataFrame:
    """Count visits by state, year and month, optionally filtered to ``states``."""
    return traffic.monthly_totals(_read_visits(spark, location, states))


def avg_traffic_by_state_month(
    spark: SparkSession, location: str, states: Collection[str] | None = None
) -> DataFrame:
    """Compute mean visits across years by state and calendar month, optionally filtered to ``states``."""
    return traffic.average_traffic(_read_visits(spark, location, states))


def most_visited_states(spark: SparkSession, location: str, top: int = 10) -> DataFrame:
    """Return the most visited states with their names and shares of total visits."""
    star = open_star(spark, location)
    return traffic.top_states(star.visits, star.states, top)


def peak_periods(spark: SparkSession, location: str, top: int = 10) -> DataFrame:
    """Return the months with the most visits nationwide."""
    return traffic.top_periods(open_star(spark, location).visits, top)


def arrival_rate_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Compute each state's visits relative to its total and foreign-born populations."""
    star = open_star(spark, location)
    return traffic.arrival_rates(star.visits, star.states)


def state_month_crosstab(spark: SparkSession, location: str) -> DataFrame:
    """Pivot visit counts to one row per state and year, with one column per month."""
    return traffic.month_crosstab(open_star(spark, location).visits)


def monthly_state_ranking(
    spark: SparkSession, location: str, top: int = 5
) -> DataFrame:
    """Return each month's top states by visits, with their rank in the previous month."""
    return traffic.monthly_ranking(open_star(spark, location).visits, top)


def arrivals_growth(spark: SparkSession, location: str) -> DataFrame:
    """Compute month-over-month growth, year-over-year growth and year-to-date visits by state."""
    return traffic.monthly_growth(open_star(spark, location).visits)


def avg_age_by_state_month(
    spark: SparkSession, location: str, states: Collection[str] | None = None
) -> DataFrame:
    """Compute mean visitor age by state and calendar month, optionally filtered to ``states``."""
    return visitors.average_age(_read_visits(spark, location, states))


def visa_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the distribution of visits by visa category."""
    return visitors.visa_shares(open_star(spark, location).visits)


def common_visa_types_by_state(
    spark: SparkSession, location: str, top: int = 3
) -> DataFrame:
    """Return the detailed visa classes with the most admissions in each state."""
    records = open_sources(spark, location).records
    return visitors.top_visa_classes(records, open_star(spark, location).states, top)


def travel_mode_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Break down each state's admissions by air, sea and land, showing what the air-only fact table excludes."""
    return visitors.travel_modes(
        open_sources(spark, location).records, open_star(spark, location).states
    )


def gender_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Return each state's visits by gender, with its male and female populations."""
    star = open_star(spark, location)
    return visitors.gender_split(star.visits, star.states)


def age_gender_pyramid(spark: SparkSession, location: str) -> DataFrame:
    """Return each state's visits by age band and gender, compared with the national distribution."""
    return visitors.age_pyramid(open_star(spark, location).visits)


def stay_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Compute the mean, minimum and maximum stay length by state."""
    return stays.stay_summary(open_star(spark, location).visits)


def stay_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact stay length percentiles by state and visa category."""
    return stays.exact_percentiles(open_star(spark, location).visits)


def stay_survival_curve(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the share of visitors still present by visa category and days since arrival."""
    return stays.survival_curve(open_star(spark, location).visits)


def daily_arrivals_moving_average(spark: SparkSession, location: str) -> DataFrame:
    """Return each state's daily visits with 7-day and 28-day moving averages."""
    return daily.moving_averages(open_star(spark, location).visits)


def peak_day_streaks(spark: SparkSession, location: str) -> DataFrame:
    """Find each state's streaks of consecutive days with unusually high visit counts."""
    return daily.busy_streaks(open_star(spark, location).visits)


def visitors_present_daily(spark: SparkSession, location: str) -> DataFrame:
    """Count the visitors present in each state on each day."""
    return daily.present_visitors(open_star(spark, location).visits)


def temperature_vs_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Return visits and temperature by state and calendar month."""
    star = open_star(spark, location)
    return climate.visits_and_temperature(star.visits, star.temperature)


def temperature_arrivals_correlation(spark: SparkSession, location: str) -> DataFrame:
    """Compute the correlation between monthly visits and temperature for each state."""
    star = open_star(spark, location)
    return climate.visits_correlation(star.visits, star.temperature)


def temperature_vs_population(spark: SparkSession, location: str) -> DataFrame:
    """Return each state's population with its temperature over the year."""
    star = open_star(spark, location)
    return climate.population_and_temperature(star.states, star.temperature)


def population_growth_vs_temperature(
    spark: SparkSession, location: str, next_census: str | None = None
) -> DataFrame:
    """Return each state's population growth up to the next census, with its temperature.

    ``next_census`` is the path to that census's CSV file. If omitted, the source table of census lines is used.
    """
    if next_census:
        later_census = CITY_CSV.read(spark, next_census)
    else:
        parsed_lines = CITY_CSV.split_lines(SourceTables(spark, location).city_lines)
        later_census = CITY_CSV.typed(parsed_lines.filter("complete"))
    base_census = open_sources(spark, location).cities
    return climate.growth_and_temperature(
        base_census, later_census, open_star(spark, location).temperature
    )


def stay_vs_temperature(spark: SparkSession, location: str) -> DataFrame:
    """Return mean stay length and temperature by state and arrival month."""
    star = open_star(spark, location)
    return climate.stay_and_temperature(star.visits, star.temperature)


def arrival_rate_vs_temperature(spark: SparkSession, location: str) -> DataFrame:
    """Return each state's monthly visits per 1,000 residents, with its temperature."""
    star = open_star(spark, location)
    return climate.rate_and_temperature(star.visits, star.states, star.temperature)


def city_arrival_rate_vs_temperature(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly admissions per 1,000 residents for each city of entry, with its state's temperature."""
    sources = open_sources(spark, location)
    temperature = open_star(spark, location).temperature
    return climate.city_rate_and_temperature(
        sources.records, sources.ports, sources.cities, temperature
    )


def temperature_bands_by_gender(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate visits and stays by state, gender and five-degree temperature band."""
    star = open_star(spark, location)
    return climate.bands_by_gender(star.visits, star.temperature)


def temperature_during_stay(spark: SparkSession, location: str) -> DataFrame:
    """Compute nights stayed and the mean temperature over those nights, by state and visa category."""
    star = open_star(spark, location)
    return climate.nights_and_temperature(star.visits, star.temperature)


def latest_temperature_for_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly visits by state with the latest available temperature for that calendar month."""
    star = open_star(spark, location)
    return climate.latest_temperatures(
        star.visits, open_sources(spark, location).readings, star.states
    )


def temperature_year_vs_normal(
    spark: SparkSession, location: str, year: int = DEFAULT_SCOPE.temperature_year
) -> DataFrame:
    """Compute monthly temperature anomalies for ``year`` against the preceding 30-year baseline."""
    return climate.temperature_anomalies(open_sources(spark, location).readings, year)


def approx_distinct_admissions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write admission sketches by state and month, then roll them up into approximate distinct counts."""
    records = open_sources(spark, location).records
    monthly_sketches = sketches.build_admission_sketches(
        records, open_star(spark, location).states
    )
    output = output or create_scratch_folder(spark, "sketches")
    return sketches.estimate_distinct_admissions(
        overwrite_table(monthly_sketches, f"{output}/admission_sketches.parquet")
    )


def approx_stay_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute approximate stay length quantiles by state and calendar month."""
    return sketches.stay_quantiles(open_star(spark, location).visits)


def approx_frequent_routes(spark: SparkSession, location: str) -> DataFrame:
    """Find the most frequent (country of residence, port of entry, state) routes using bounded memory."""
    return sketches.frequent_routes(open_sources(spark, location).records)


def _read_visits(
    spark: SparkSession, location: str, states: Collection[str] | None
) -> DataFrame:
    star = open_star(spark, location)
    return star.visits if states is None else star.visits_to(states)
