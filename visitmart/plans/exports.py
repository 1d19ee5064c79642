"""Denormalized and pre-aggregated exports of the star schema, for tools that cannot join or aggregate at its scale."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from visitmart.operators.dimensions import state_populations, with_temperature
from visitmart.operators.joins import broadcast_if_small
from visitmart.operators.visits import STATE_PERIOD_KEY
from visitmart.plans.gates import GateError
from visitmart.plans.star import Star
from visitmart.sources.schemas import FACT_SCHEMA, drop_fields
from visitmart.sources.tables import overwrite_table

CUBE_DIMENSIONS = [*STATE_PERIOD_KEY, "visa_categories", "gender"]


def widen(visits: DataFrame, states: DataFrame, temperature: DataFrame) -> DataFrame:
    """Return one denormalized row per visit, with its month's temperature and its state's population."""
    populations = broadcast_if_small(
        state_populations(states).select("state", "population")
    )
    fact_columns = [
        F.col(field.name).cast(field.dataType)
        for field in drop_fields(FACT_SCHEMA, "person_id")
    ]
    return (
        with_temperature(visits, temperature)
        .join(populations, "state", "left")
        .select(*fact_columns, "temperature", "population")
    )


def export_wide(star: Star, path: str) -> DataFrame:
    """Overwrite the wide table at ``path``, and verify that the joins preserved the row count."""
    observation = Observation()
    visits = star.visits.observe(observation, F.count("*").alias("visits"))
    exported = overwrite_table(widen(visits, star.states, star.temperature), path)
    row_count = exported.count()
    # The observed count needs no extra scan, but a rerun stage can inflate it. Confirm a mismatch with a full count.
    if row_count != observation.get.get("visits") and row_count != star.visits.count():
        raise GateError(
            f"{path} has {row_count} rows, which is not the size of the fact"
        )
    return exported


def cube(visits: DataFrame) -> DataFrame:
    """Compute the visit count, mean age and mean stay for all 32 grouping sets of the five dimensions.

    ``rolled_up`` has one bit per rolled-up dimension, the first being the most significant, which distinguishes a
    subtotal from a null gender. Visits are pre-aggregated, so only the finest-grain groups are expanded 32 times.
    """
    pre_aggregated = visits.groupBy(*CUBE_DIMENSIONS).agg(
        F.count("*").alias("visits"),
        F.sum("age").alias("age_sum"),
        F.count("age").alias("known_ages"),
        F.sum("stayed_days").alias("stay_sum"),
        F.count("stayed_days").alias("known_stays"),
    )
    subtotals = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("visits").alias("visits"),
        F.try_divide(F.sum("age_sum"), F.sum("known_ages")).alias("avg_age"),
        F.try_divide(F.sum("stay_sum"), F.sum("known_stays")).alias("avg_stay"),
    )
    return subtotals.select(
        "rolled_up", *CUBE_DIMENSIONS, "visits", "avg_age", "avg_stay"
    )


def export_cube(star: Star, path: str) -> DataFrame:
    """Overwrite the cube at ``path`` and read it back."""
    return overwrite_table(cube(star.visits).sortWithinPartitions("rolled_up"), path)
