"""Storage paths and partitioning for the three tables of the star schema."""

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitmart.sources import files, schemas
from visitmart.sources.tables import Table
from visitmart.sources.versions import VersionStore

# For queries that filter by state or season. Each partition holds one calendar month across all years.
PARTITION_BY_STATE = ("state", "arrival_month")
# For monthly incremental loads. Each load touches only the partitions for the months it contains.
PARTITION_BY_PERIOD = ("arrival_year", "arrival_month")


@dataclass(frozen=True)
class FactTable(Table):
    """The visits fact table."""

    schema: StructType = field(default_factory=lambda: schemas.STORED_FACT_SCHEMA)
    partition_by: tuple[str, ...] = PARTITION_BY_STATE

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read visits from the given folders, including all stored columns."""
        # Empty partition values are read back as null. A visit's state is never null, so restore the empty string.
        return super().read_folders(folders).fillna({"state": ""})

    def read_published(self, *extra_columns: str) -> DataFrame:
        """Read visits with the analyst-facing columns and any ``extra_columns``."""
        return self.read().select(*schemas.FACT_SCHEMA.names, *extra_columns)


class Warehouse:
    """Two dimension tables and one fact table under a common root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fact_layout: tuple[str, ...] = PARTITION_BY_STATE,
    ):
        self.spark = spark
        self.root = root
        self.states = Table(
            spark,
            f"{root}/dimension_tables/us_states.parquet",
            schemas.STATES_DIMENSION_SCHEMA,
        )
        self.temperature = Table(
            spark,
            f"{root}/dimension_tables/temperature_us_states.parquet",
            schemas.TEMPERATURE_DIMENSION_SCHEMA,
            ("State", "year"),
        )
        self.fact = FactTable(
            spark,
            f"{root}/fact_tables/immigration_data.parquet",
            partition_by=fact_layout,
        )
        self.dimensions = (self.states, self.temperature)
        self.tables = (*self.dimensions, self.fact)


def open_warehouse(
    spark: SparkSession,
    location: str,
    fact_layout: tuple[str, ...] = PARTITION_BY_STATE,
) -> Warehouse:
    """Open the warehouse at ``location``, using the current release if releases are published there.

    A non-empty fact table keeps its existing partition layout; ``fact_layout`` applies to a new or empty one.
    """
    root = VersionStore(spark, location).current() or location
    folders = files.list_visible_names(spark, Warehouse(spark, root).fact.path)
    top_level_partition_columns = {name.partition("=")[0] for name in folders}
    matching_layouts = (
        layout
        for layout in (PARTITION_BY_STATE, PARTITION_BY_PERIOD)
        if layout[0] in top_level_partition_columns
    )
    return Warehouse(spark, root, next(matching_layouts, fact_layout))
