"""A common star schema interface for reports, backed by stored tables or derived from the sources on demand."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from visitmart.functions.keys import is_in_null_safe
from visitmart.operators.dimensions import (
    DEFAULT_SCOPE,
    Scope,
    build_states,
    build_temperature,
)
from visitmart.operators.visits import build_visits, cast_integer_columns
from visitmart.sizing import compute_with_scaled_parallelism
from visitmart.sources.inputs import Sources, open_sources
from visitmart.sources.warehouse import Warehouse, open_warehouse


class DerivedStar:
    """A star schema derived lazily from the sources. Only the required sources are read.

    Nothing is written, except that visits from large sources are materialised once in a scratch table.
    """

    def __init__(self, sources: Sources, scope: Scope = DEFAULT_SCOPE):
        self.sources = sources
        self.scope = scope

    @cached_property
    def states(self) -> DataFrame:
        return build_states(self.sources.cities, self.scope)

    @cached_property
    def temperature(self) -> DataFrame:
        return build_temperature(self.sources.readings, self.states, self.scope)

    @cached_property
    def visits(self) -> DataFrame:
        return self._visits_among(self.sources.fact_records)

    def visits_to(self, states: Collection[str]) -> DataFrame:
        return self._visits_among(
            self.sources.fact_records.filter(is_in_null_safe("i94addr", states))
        )

    def _visits_among(self, records: DataFrame) -> DataFrame:
        return compute_with_scaled_parallelism(
            cast_integer_columns(build_visits(records, self.states)),
            self.sources.record_estimate,
        )


class StoredStar:
    """A star schema read from the warehouse. Visits are already deduplicated, so reports avoid their largest shuffle."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @cached_property
    def states(self) -> DataFrame:
        return self.warehouse.states.read()

    @cached_property
    def temperature(self) -> DataFrame:
        return self.warehouse.temperature.read()

    @cached_property
    def visits(self) -> DataFrame:
        return cast_integer_columns(self.warehouse.fact.read())

    def visits_to(self, states: Collection[str]) -> DataFrame:
        return self.visits.filter(is_in_null_safe("state", states))


Star = DerivedStar | StoredStar


def open_star(spark: SparkSession, location: str) -> Star:
    """Return the stored star schema at ``location`` if it exists, otherwise derive it from the sources there."""
    warehouse = open_warehouse(spark, location)
    return (
        StoredStar(warehouse)
        if warehouse.fact.exists()
        else DerivedStar(open_sources(spark, location))
    )
