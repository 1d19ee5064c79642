"""Helpers for building small test inputs and comparing results with DuckDB reference queries."""

import math
from collections.abc import Callable
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from visitmart.operators.dimensions import build_states, build_temperature
from visitmart.operators.visits import build_visits, cast_integer_columns
from visitmart.sources.schemas import SOURCE_SCHEMAS
from visitmart.statements import load_statement


def sas_day(iso_date: str) -> float:
    """Convert an ISO date to a SAS date value (days since 1960-01-01)."""
    return float((date.fromisoformat(iso_date) - date(1960, 1, 1)).days)


def record(arrival_iso: str = "2016-04-30", stay: int | None = 8, **overrides) -> dict:
    """Build a synthetic air arrival record for state AA, filed on the arrival date in that month's delivery."""
    arrival_date = date.fromisoformat(arrival_iso)
    return {
        "cicid": 1,
        "source_file": f"entries_{arrival_date:%Y_%m}.sas7bdat",
        "admnum": 100,
        "i94yr": arrival_date.year,
        "i94mon": arrival_date.month,
        "i94res": 111,
        "i94port": "PA1",
        "arrdate": sas_day(arrival_iso),
        "i94mode": 1,
        "i94addr": "AA",
        "depdate": None if stay is None else sas_day(arrival_iso) + stay,
        "i94bir": 30,
        "i94visa": 2,
        "dtadfile": f"{arrival_date:%Y%m%d}",
        "gender": "F",
        "visatype": "PL1",
    } | overrides


def make_city_row(
    state_name: str = "Alpha", state_code: str = "AA", **overrides
) -> dict:
    """Build a synthetic census row."""
    populations = {
        "male_population": 40,
        "female_population": 60,
        "total_population": 100,
        "foreign_born": 10,
    }
    return (
        {
            "city": "Town",
            "state_name": state_name,
            "state_code": state_code,
            "race": "White",
        }
        | populations
        | overrides
    )


def make_temperature_row(
    month: str = "2012-04", degrees: float | None = 10.0, **overrides
) -> dict:
    """Build a synthetic monthly temperature row."""
    location = {"state_name": "Alpha", "country": "United States"}
    return (
        {"dt": date.fromisoformat(f"{month}-01"), "average_temperature": degrees}
        | location
        | overrides
    )


def make_line_rows(lines: list[str], **overrides) -> list[dict]:
    """Build one row per text line, with sequential line IDs."""
    return [
        {"line_id": line_id, "line_text": line} | overrides
        for line_id, line in enumerate(lines)
    ]


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named source table's schema; missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SOURCE_SCHEMAS[name])


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all source tables to a folder as Parquet; unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_SCHEMAS[name]))


def make_records_df(spark: SparkSession, *records: dict) -> DataFrame:
    return table(spark, "arrival_records", list(records))


def make_states_df(spark: SparkSession) -> DataFrame:
    """Build a states dimension containing Alpha (AA) and Beta (BB)."""
    return build_states(
        table(
            spark, "city_demographics", [make_city_row(), make_city_row("Beta", "BB")]
        )
    )


def make_visits_df(spark: SparkSession, *records: dict) -> DataFrame:
    return cast_integer_columns(
        build_visits(make_records_df(spark, *records), make_states_df(spark))
    )


def make_temperature_df(spark: SparkSession, *readings: dict) -> DataFrame:
    return build_temperature(
        table(spark, "state_temperatures", list(readings)), make_states_df(spark)
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    row_tuples = zip(
        *(arrow_table[name].to_pylist() for name in columns or arrow_table.column_names)
    )
    return sorted(
        row_tuples,
        key=lambda row: [(value is not None, _sort_key(value)) for value in row],
    )


def values(result: DataFrame | pa.Table, column: str) -> list:
    """Return the sorted values of one column."""
    return [value for (value,) in rows(result, column)]


def _sort_key(value):
    """Round floats for sorting so that floating-point error does not reorder rows."""
    return round(value + math.pi * 1e-9, 6) if isinstance(value, float) else value


def run_reference_query(name: str, location: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the source tables at ``location``."""
    return run_sql(load_statement(name), location)


def run_sql(sql: str, location: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.read_parquet(f"{location}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and allowing for floating-point error."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(one, other) -> bool:
    both_floats = isinstance(one, float) and isinstance(other, float)
    return (
        math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else one == other
    )


def list_data_files(folder: str) -> dict[str, int]:
    """Map each Parquet file visible to readers of a local folder to its modification time."""
    mtimes = {
        path.relative_to(folder): path.stat().st_mtime_ns
        for path in Path(folder).rglob("part-*.parquet")
    }
    return {
        str(path): mtime
        for path, mtime in mtimes.items()
        if not any(part.startswith("_") for part in path.parts)
    }


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by an action in a local session."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
