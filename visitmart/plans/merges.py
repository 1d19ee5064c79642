"""Upsert a newer release of a dimension source into the stored table. Rows are never deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitmart.operators.dimensions import (
    DEFAULT_SCOPE,
    STATE_TOTALS,
    Scope,
    build_states,
)
from visitmart.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    STATES_DIMENSION_SCHEMA,
    TEXT,
    schema_of,
)
from visitmart.sources.versions import SnapshotTable

MERGED_STATES_SCHEMA = StructType(
    [*STATES_DIMENSION_SCHEMA, *schema_of(change=TEXT, previous_population=LONG)]
)
TEMPERATURE_HISTORY_SCHEMA = schema_of(
    country=TEXT,
    state_name=TEXT,
    dt=DATE,
    average_temperature=DOUBLE,
    previous_temperature=DOUBLE,
    change=TEXT,
)
REGION_MONTH_KEY = ["country", "state_name", "dt"]


def open_merged_states(spark: SparkSession, root: str) -> SnapshotTable:
    """Open the states dimension that census releases are merged into."""
    return SnapshotTable(spark, f"{root}/merged_states", MERGED_STATES_SCHEMA)


def merge_census(
    table: SnapshotTable, cities: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> None:
    """Upsert census totals into the states table.

    ``change`` records the outcome for each row: 'inserted', 'updated', 'unchanged', or 'kept'
    for a state that is missing from this census.
    """

    def to_key_value_structs(states: DataFrame, value_alias: str) -> DataFrame:
        # Wrapping the join key in a struct makes the comparison null-safe for both name and code.
        return states.select(
            F.struct("state", "state_code").alias("key"),
            F.struct(*STATE_TOTALS).alias(value_alias),
        )

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    joined = to_key_value_structs(table.read(), "old").join(
        to_key_value_structs(build_states(cities, scope), "new"), "key", "full"
    )
    table.write(
        joined.withColumn("totals", F.coalesce(new, old)).select(
            "key.*",
            "totals.*",
            change_type.alias("change"),
            old["total_population"].alias("previous_population"),
        )
    )


def open_temperature_history(spark: SparkSession, root: str) -> SnapshotTable:
    """Open the worldwide temperature history, which has one reading per region and month."""
    return SnapshotTable(
        spark, f"{root}/temperature_history", TEMPERATURE_HISTORY_SCHEMA
    )


def mean_readings(readings: DataFrame) -> DataFrame:
    """Return the mean temperature per region and month, or null where all readings are null."""
    return readings.groupBy(*REGION_MONTH_KEY).agg(
        F.avg("average_temperature").alias("average_temperature")
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the last reading by line order per region and month, since corrections follow the original lines."""
    return readings.groupBy(*REGION_MONTH_KEY).agg(
        F.max_by("average_temperature", "line_id").alias("average_temperature")
    )


def upsert_readings(table: SnapshotTable, readings: DataFrame) -> None:
    """Upsert readings, which must be unique per region and month, into the temperature history.

    ``change`` records the outcome for each row: 'inserted', 'replaced' (even by an equal value) or 'kept'.
    """
    existing = table.read().select(
        *REGION_MONTH_KEY,
        F.col("average_temperature").alias("previous_temperature"),
        F.lit(True).alias("stored"),
    )
    joined = existing.join(
        readings.withColumn("released", F.lit(True)), REGION_MONTH_KEY, "full"
    )
    change_type = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("released"), "kept")
        .otherwise("replaced")
    )
    table.write(
        joined.withColumns(
            {
                "average_temperature": F.coalesce(
                    "average_temperature", "previous_temperature"
                ),
                "change": change_type,
            }
        )
    )
