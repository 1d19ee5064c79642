"""Post-load data quality checks that catch empty or inconsistent tables before they reach analysts."""

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.functions.measures import coalesce_zero
from visitmart.operators.dimensions import state_codes
from visitmart.operators.visits import VISIT_KEY
from visitmart.sizing import compute_with_scaled_parallelism
from visitmart.sources.tables import Table
from visitmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class GateError(RuntimeError):
    """Raised when a stored table fails a data quality check and the job must stop."""


def require_non_empty(tables: Iterable[Table]) -> None:
    """Raise ``GateError`` listing every table that is missing or empty. One row is enough to pass."""
    failures = []
    for table in tables:
        log.info("checking %s at %s", table.name, table.path)
        if not table.exists():
            failures.append(f"{table.name} is missing at {table.path}")
        elif table.read().isEmpty():
            failures.append(f"{table.name} is empty at {table.path}")
    if failures:
        raise GateError("; ".join(failures))


def dimension_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per dimension with its row count, null state code count and pass/fail status."""
    null_code_count = F.count_if(F.col("state_code").isNull()).alias("null_code_rows")
    return _table_report(warehouse.states, null_code_count).union(
        _table_report(warehouse.temperature, null_code_count)
    )


def fact_report(warehouse: Warehouse) -> DataFrame:
    """Return one row with the fact table's row count, partition count and pass/fail status."""
    partition_count = F.count_distinct(F.struct(*warehouse.fact.partition_by)).alias(
        "partition_count"
    )
    return _table_report(warehouse.fact, partition_count)


def _table_report(table: Table, extra_metric: Column) -> DataFrame:
    log.info("checking %s at %s", table.name, table.path)
    row_count = F.count("*")
    return table.read_or_empty().agg(
        F.lit(table.name).alias("dataset"),
        row_count.alias("row_count"),
        extra_metric,
        (row_count > 0).alias("passed"),
    )


def integrity_report(warehouse: Warehouse) -> DataFrame:
    """Count the rows violating each unique or foreign key of the star schema. For a duplicate key, all but one count.

    Violations in the fact table are ``fatal``. Those in the dimensions come from the source data; the built-in
    reports handle them, but they can duplicate or drop rows in ad hoc joins.
    """
    states, temperature, fact = (table.read() for table in warehouse.tables)

    def count_duplicates(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg((F.count("*") - 1).alias("count"))

    has_state_code = F.col("state_code").isNotNull()
    fact_checks = {
        "repeated_person_id": count_duplicates(fact, "person_id"),
        "repeated_visit": count_duplicates(fact, *VISIT_KEY),
        "visit_to_unknown_state": fact.groupBy("state")
        .count()
        .join(state_codes(states), "state", "left_anti"),
    }
    dimension_checks = {
        "repeated_state_code": count_duplicates(states, "state_code"),
        "repeated_state_name": count_duplicates(states, "state"),
        "repeated_reading": count_duplicates(
            temperature.filter(has_state_code), "state_code", "year", "month"
        ),
        "reading_without_state_code": temperature.filter(~has_state_code)
        .groupBy()
        .count(),
    }
    totals = (
        counts.agg(
            F.lit(check_name).alias("fault"),
            coalesce_zero(F.sum("count")).alias("row_count"),
            F.lit(check_name in fact_checks).alias("fatal"),
        )
        for check_name, counts in (fact_checks | dimension_checks).items()
    )
    # Every visit is shuffled twice, by ID and by visit key, and the two shuffles share the tasks.
    return compute_with_scaled_parallelism(
        reduce(DataFrame.union, totals), 2 * fact.count()
    )


def require_integrity(warehouse: Warehouse) -> None:
    """Raise ``GateError`` listing any fatal violations found by ``integrity_report``."""
    violations = (
        integrity_report(warehouse)
        .filter(F.col("fatal") & (F.col("row_count") > 0))
        .collect()
    )
    if violations:
        raise GateError(
            "; ".join(
                f"{row.fault}: {row.row_count} rows in {warehouse.fact.path}"
                for row in violations
            )
        )
