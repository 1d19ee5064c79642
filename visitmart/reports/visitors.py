"""Visitor reports by age, gender, visa and travel mode. Genders and visa classes are compared without normalisation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitmart.functions.codes import age_band, is_defaulted_visa, travel_mode
from visitmart.functions.measures import per_thousand, share_of_total
from visitmart.operators.dimensions import (
    STATE_MONTH_KEY,
    state_codes,
    state_populations,
)
from visitmart.operators.joins import filter_by_membership
from visitmart.operators.visits import count_visits, filter_eligible_records


def average_age(visits: DataFrame) -> DataFrame:
    """Compute the mean of non-null ages by state and calendar month. Implausible ages are not filtered out."""
    return visits.groupBy(*STATE_MONTH_KEY).agg(
        F.count("*").alias("visits"),
        F.count("age").alias("known_ages"),
        F.avg("age").alias("avg_age"),
    )


def visa_shares(visits: DataFrame) -> DataFrame:
    """Return visits and share by visa category, with the number defaulted to it because of an unknown visa code."""
    defaulted_count = F.count_if(is_defaulted_visa(F.col("visa_code")))
    return (
        visits.groupBy("visa_categories")
        .agg(F.count("*").alias("visits"), defaulted_count.alias("defaulted_visits"))
        .select(
            "visa_categories",
            "visits",
            share_of_total("visits").alias("share"),
            "defaulted_visits",
        )
    )


def top_visa_classes(records: DataFrame, states: DataFrame, top: int = 3) -> DataFrame:
    """Return each state's most common detailed visa classes, breaking ties by name.

    Reads the source records because the fact table has neither the visa class nor the admission number.
    Counts distinct admissions, so duplicate and follow-up records are not double-counted.
    """
    rank = F.row_number().over(
        Window.partitionBy("state").orderBy(F.desc("admissions"), "visatype")
    )
    return (
        filter_eligible_records(records, states)
        .filter(F.col("admnum").isNotNull() & F.col("visatype").isNotNull())
        .groupBy("state", "visatype")
        .agg(F.count_distinct("admnum").alias("admissions"))
        .select("state", rank.alias("place"), "visatype", "admissions")
        .withColumn("share", share_of_total("admissions", "state"))
        .filter(F.col("place") <= top)
    )


def travel_modes(records: DataFrame, states: DataFrame) -> DataFrame:
    """Count each state's distinct admissions by air, sea and land. The fact table covers only air arrivals."""
    admission_records = records.filter(F.col("admnum").isNotNull()).withColumnRenamed(
        "i94addr", "state"
    )
    return (
        filter_by_membership(admission_records, state_codes(states))
        .groupBy("state", travel_mode(F.col("i94mode")).alias("travel_mode"))
        .agg(F.count_distinct("admnum").alias("admissions"))
        .withColumn("share", share_of_total("admissions", "state"))
    )


def gender_split(visits: DataFrame, states: DataFrame) -> DataFrame:
    """Count visits by state and gender, with male and female rates per 1,000 residents of the same gender."""
    gender = F.col("gender")
    gender_population = F.when(gender == "M", F.col("male_population")).when(
        gender == "F", F.col("female_population")
    )
    return (
        count_visits(visits, "state", "gender")
        .join(state_populations(states), "state", "left")
        .select(
            "state",
            "gender",
            "visits",
            share_of_total("visits", "state").alias("share"),
            F.col("male_population").alias("total_male_population"),
            F.col("female_population").alias("total_female_population"),
            per_thousand("visits", gender_population).alias("visits_per_1000"),
        )
    )


def age_pyramid(visits: DataFrame) -> DataFrame:
    """Count visits by state, ten-year age band and gender, with each band's state and national share."""
    male_count = F.count_if(F.col("gender") == "M")
    female_count = F.count_if(F.col("gender") == "F")
    total_visits = F.sum("visits")
    national_share = total_visits.over(
        Window.partitionBy("age_band")
    ) / total_visits.over(Window.partitionBy())
    return (
        visits.groupBy("state", age_band(F.col("age")).alias("age_band"))
        .agg(
            male_count.alias("male"),
            female_count.alias("female"),
            F.count("*").alias("visits"),
        )
        .withColumns(
            {
                "other": F.col("visits") - F.col("male") - F.col("female"),
                "share": share_of_total("visits", "state"),
                "national_share": national_share,
            }
        )
        .drop("visits")
    )
