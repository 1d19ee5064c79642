"""Reports relating visits, length of stay and population to temperature.

The temperature dimension covers a single year that predates the arrivals, so joins use the calendar
month and ignore the year. A state's monthly temperature is the mean of its readings for that month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitmart.functions.dates import days_of_month_before, in_years
from visitmart.functions.measures import coalesce_zero, per_thousand, share_of_total
from visitmart.operators.dimensions import (
    DEFAULT_SCOPE,
    STATE_MONTH_KEY,
    month_temperatures,
    state_populations,
    with_state_codes,
)
from visitmart.operators.joins import broadcast_if_small
from visitmart.operators.visits import (
    STATE_PERIOD_KEY,
    filter_air_arrivals,
    count_visits,
)

# Means of identical readings can differ due to floating-point error. Treat temperatures within this tolerance as equal.
TEMPERATURE_TOLERANCE = 1e-9


def visits_and_temperature(visits: DataFrame, temperature: DataFrame) -> DataFrame:
    """Count visits per state and calendar month across all years, inner-joined to the monthly temperature."""
    return (
        count_visits(visits, *STATE_MONTH_KEY)
        .join(month_temperatures(temperature), STATE_MONTH_KEY)
        .drop("readings")
    )


def visits_correlation(visits: DataFrame, temperature: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and regression slope of monthly visits against temperature for each state.

    Both are null if the temperature is constant. If only the visit count is constant, the slope is 0.
    """
    temperature_varies = (
        F.max("temperature") - F.min("temperature") > TEMPERATURE_TOLERANCE
    )
    covariance = F.when(temperature_varies, F.covar_pop("temperature", "visits"))
    return (
        visits_and_temperature(visits, temperature)
        .filter(F.col("temperature").isNotNull())
        .groupBy("state")
        .agg(
            F.count("*").alias("points"),
            F.try_divide(
                covariance, F.stddev_pop("temperature") * F.stddev_pop("visits")
            ).alias("correlation"),
            F.try_divide(covariance, F.var_pop("temperature")).alias("slope"),
        )
    )


def population_and_temperature(states: DataFrame, temperature: DataFrame) -> DataFrame:
    """Return each state's mean, minimum and maximum monthly temperature with its population."""
    return (
        month_temperatures(temperature)
        .groupBy("state")
        .agg(
            F.count("temperature").alias("known_months"),
            F.avg("temperature").alias("avg_temperature"),
            F.min("temperature").alias("coldest"),
            F.max("temperature").alias("warmest"),
        )
        .join(state_populations(states), "state")
    )


def growth_and_temperature(
    cities: DataFrame, later_cities: DataFrame, temperature: DataFrame
) -> DataFrame:
    """Return each state's total, male and female population growth between two censuses, with its mean temperature.

    A census repeats a city's metrics for every race, so the median is used to tolerate a bad or missing row.
    Growth is a fraction of the earlier total and includes only ``cities`` where the metric is non-null in both
    censuses. ``new_cities`` and ``lost_cities`` count those present in only one. States with no city in both
    censuses are excluded.
    """
    growth_metrics = {
        "growth": "total_population",
        "male_growth": "male_population",
        "female_growth": "female_population",
    }

    def aggregate_by_city(census: DataFrame, alias: str) -> DataFrame:
        distinct_rows = census.select(
            F.col("state_code").alias("state"), "city", "race", *growth_metrics.values()
        ).distinct()
        medians = F.struct(
            *(
                F.percentile_approx(metric, 0.5).alias(metric)
                for metric in growth_metrics.values()
            )
        )
        return (
            distinct_rows.dropna(subset=["state", "city"])
            .groupBy("state", "city")
            .agg(medians.alias(alias))
        )

    earlier, later = F.col("earlier"), F.col("later")

    def sum_comparable(census: Column, metric: str) -> Column:
        return F.sum(
            F.when(
                earlier[metric].isNotNull() & later[metric].isNotNull(), census[metric]
            )
        )

    annual_temperatures = (
        month_temperatures(temperature)
        .groupBy("state")
        .agg(F.avg("temperature").alias("avg_temperature"))
    )
    return (
        aggregate_by_city(cities, "earlier")
        .join(aggregate_by_city(later_cities, "later"), ["state", "city"], "full")
        .groupBy("state")
        .agg(
            F.count_if(earlier.isNotNull() & later.isNotNull()).alias("cities"),
            F.count_if(earlier.isNull()).alias("new_cities"),
            F.count_if(later.isNull()).alias("lost_cities"),
            sum_comparable(earlier, "total_population").alias("population"),
            sum_comparable(later, "total_population").alias("next_population"),
            *(
                (
                    F.try_divide(
                        sum_comparable(later, metric), sum_comparable(earlier, metric)
                    )
                    - 1
                ).alias(name)
                for name, metric in growth_metrics.items()
            ),
        )
        .filter(F.col("cities") > 0)
        .join(annual_temperatures, "state", "left")
    )


def stay_and_temperature(visits: DataFrame, temperature: DataFrame) -> DataFrame:
    """Average the non-null stay lengths per state and calendar month, inner-joined to the monthly temperature."""
    return (
        visits.groupBy(*STATE_MONTH_KEY)
        .agg(
            F.count("stayed_days").alias("known_stays"),
            F.avg("stayed_days").alias("avg_stay"),
        )
        .join(month_temperatures(temperature), STATE_MONTH_KEY)
        .drop("readings")
    )


def rate_and_temperature(
    visits: DataFrame, states: DataFrame, temperature: DataFrame
) -> DataFrame:
    """Return visits per 1,000 residents by state and calendar month across all years, with the temperature."""
    rate = per_thousand("visits", "population")
    return (
        visits_and_temperature(visits, temperature)
        .join(state_populations(states), "state")
        .select(
            *STATE_MONTH_KEY, "population", rate.alias("visits_per_1000"), "temperature"
        )
    )


def city_rate_and_temperature(
    records: DataFrame, ports: DataFrame, cities: DataFrame, temperature: DataFrame
) -> DataFrame:
    """Return air admissions per 1,000 residents by city of entry and calendar month, with the temperature.

    The fact table has no city column, so source records are mapped to cities by port of entry. A city's
    population is the maximum value across its census rows.
    """
    city_key = ["state_code", "city"]
    port_cities = broadcast_if_small(ports.dropna(subset=city_key))
    admissions = (
        filter_air_arrivals(records)
        .filter(F.col("admnum").isNotNull())
        .join(port_cities, F.col("i94port") == F.col("port_code"))
        .groupBy(*city_key, F.col("i94mon").try_cast("int").alias("arrival_month"))
        .agg(F.count_distinct("admnum").alias("admissions"))
    )
    populations = (
        cities.join(port_cities, city_key, "left_semi")
        .groupBy(*city_key)
        .agg(F.max("total_population").cast("long").alias("population"))
    )
    temperatures = month_temperatures(temperature).withColumnRenamed(
        "state", "state_code"
    )
    return (
        admissions.join(populations, city_key, "left")
        .join(temperatures, ["state_code", "arrival_month"], "left")
        .withColumn("admissions_per_1000", per_thousand("admissions", "population"))
        .select(
            *city_key,
            "arrival_month",
            "admissions",
            "population",
            "admissions_per_1000",
            "temperature",
        )
    )


def bands_by_gender(
    visits: DataFrame, temperature: DataFrame, width: int = 5
) -> DataFrame:
    """Return visit counts and mean stay per state, gender and ``width``-degree temperature band (null if unknown)."""
    # Round to six decimals so a mean such as 9.999999999999998 falls in the band that starts at 10.
    band_start = (F.floor(F.round("temperature", 6) / width) * width).cast("int")
    return (
        visits.groupBy(*STATE_MONTH_KEY, "gender")
        .agg(
            F.count("*").alias("visits"),
            F.sum("stayed_days").alias("stay_sum"),
            F.count("stayed_days").alias("known_stays"),
        )
        .join(month_temperatures(temperature), STATE_MONTH_KEY, "left")
        .groupBy("state", "gender", band_start.alias("band_start"))
        .agg(
            F.sum("visits").alias("visits"),
            F.try_divide(F.sum("stay_sum"), F.sum("known_stays")).alias("avg_stay"),
        )
        .withColumn("share", share_of_total("visits", "state", "gender"))
        .select("state", "gender", "band_start", "visits", "share", "avg_stay")
    )


def nights_and_temperature(visits: DataFrame, temperature: DataFrame) -> DataFrame:
    """Return nights stayed per state and visa category, with the mean monthly temperature weighted by nights.

    Stays are not exploded into one row per night. A stay's nights in a calendar month equal that month's days
    before departure minus those before arrival, so only net departures per date are needed.
    """
    group_keys = ["state", "visa_categories"]
    is_arrival = F.col("leg") == 0
    daily_counts = (
        visits.filter(F.col("stayed_days") > 0)
        .select(
            *group_keys,
            F.posexplode(F.array("arrival_date", "departure_date")).alias(
                "leg", "on_date"
            ),
        )
        .groupBy(*group_keys, "on_date")
        .agg(
            F.count_if(is_arrival).alias("arrivals"),
            F.count_if(~is_arrival).alias("departures"),
        )
    )
    days_before = days_of_month_before(F.col("month"), F.col("on_date"))
    monthly_nights = (
        daily_counts.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .groupBy(*group_keys, "month")
        .agg(
            F.sum("arrivals").alias("visits"),
            F.sum((F.col("departures") - F.col("arrivals")) * days_before).alias(
                "nights"
            ),
        )
    )
    temperatures = month_temperatures(temperature).withColumnRenamed(
        "arrival_month", "month"
    )
    measured_nights = coalesce_zero(
        F.sum(F.when(F.col("temperature").isNotNull(), F.col("nights")))
    )
    return (
        monthly_nights.join(temperatures, ["state", "month"], "left")
        .groupBy(*group_keys)
        .agg(
            F.max("visits").alias("visits"),
            F.sum("nights").alias("nights"),
            measured_nights.alias("measured_nights"),
            F.try_divide(
                F.sum(F.col("nights") * F.col("temperature")), measured_nights
            ).alias("avg_temperature"),
        )
    )


def latest_temperatures(
    visits: DataFrame,
    readings: DataFrame,
    states: DataFrame,
    country: str = DEFAULT_SCOPE.country,
) -> DataFrame:
    """Return monthly visits per state with the latest temperature for that calendar month as of the arrival year.

    This is an as-of join: readings and visit counts are unioned and ordered by year, and each count is
    forward-filled with the last reading in or before its year.
    """
    valid_readings = readings.filter(
        (F.col("country") == country) & F.col("average_temperature").isNotNull()
    )
    temperature_history = (
        with_state_codes(valid_readings, states)
        .filter(F.col("state_code").isNotNull())
        .groupBy(
            F.col("state_code").alias("state"),
            F.year("dt").alias("arrival_year"),
            F.month("dt").alias("arrival_month"),
        )
        .agg(F.avg("average_temperature").alias("temperature"))
        .withColumn("temperature_year", F.col("arrival_year"))
    )
    as_of_window = Window.partitionBy(*STATE_MONTH_KEY).orderBy("arrival_year")
    forward_filled_columns = [
        F.last(name, ignorenulls=True).over(as_of_window).alias(name)
        for name in ("temperature_year", "temperature")
    ]
    return (
        count_visits(visits, *STATE_PERIOD_KEY)
        .unionByName(temperature_history, allowMissingColumns=True)
        .select(*STATE_PERIOD_KEY, "visits", *forward_filled_columns)
        .filter(F.col("visits").isNotNull())
    )


def temperature_anomalies(
    readings: DataFrame,
    year: int = DEFAULT_SCOPE.temperature_year,
    baseline_years: int = 30,
) -> DataFrame:
    """Compare each region's monthly temperatures in ``year`` with the mean and stddev of the prior ``baseline_years``."""
    group_keys = ["country", "state_name", "month"]
    baseline_temperature = F.when(F.col("year") < year, F.col("value"))
    return (
        readings.filter(in_years(F.col("dt"), year - baseline_years, year))
        .groupBy(
            "country",
            "state_name",
            F.month("dt").alias("month"),
            F.year("dt").alias("year"),
        )
        .agg(F.avg("average_temperature").alias("value"))
        .groupBy(*group_keys)
        .agg(
            F.max(F.when(F.col("year") == year, F.col("value"))).alias("temperature"),
            F.count(baseline_temperature).alias("normal_years"),
            F.avg(baseline_temperature).alias("normal"),
            F.stddev_samp(baseline_temperature).alias("normal_stddev"),
        )
        .filter(F.col("temperature").isNotNull())
        .withColumn("anomaly", F.col("temperature") - F.col("normal"))
        .select(
            *group_keys,
            "temperature",
            "normal_years",
            "normal",
            "anomaly",
            "normal_stddev",
        )
    )
