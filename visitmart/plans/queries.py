"""End-to-end load and maintenance jobs over the source tables in ``location``.

Each function returns its result as a DataFrame. Tables are written to ``output`` if given, otherwise to
a scratch folder that exists for the lifetime of the application. Maintenance jobs start from an empty
warehouse and process deliveries in arrival order; ``visitmart.commands`` applies the same steps to an
existing warehouse.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.operators.deliveries import split_into_loads
from visitmart.operators.dimensions import DEFAULT_SCOPE, Scope
from visitmart.operators.visits import (
    PERIOD_KEY,
    build_visits,
    filter_eligible_records,
    with_stable_keys,
)
from visitmart.plans import (
    compaction,
    exports,
    fact,
    gates,
    incremental,
    merges,
    monthly,
    publishing,
    revisions,
)
from visitmart.plans.admissions import AdmissionsTable
from visitmart.plans.change_feed import export_changes
from visitmart.plans.named_tables import partition_report, register_star
from visitmart.plans.star import open_star
from visitmart.reports import traffic
from visitmart.session import create_scratch_folder
from visitmart.sizing import scaled_parallelism
from visitmart.sources import landing
from visitmart.sources.delimited import CITY_CSV, TEMPERATURE_CSV, CsvFormat
from visitmart.sources.inputs import LandingArea, SourceTables, read_source
from visitmart.sources.versions import VersionStore
from visitmart.sources.warehouse import (
    PARTITION_BY_PERIOD,
    PARTITION_BY_STATE,
    Warehouse,
)


def load_states_dimension(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    race: str = DEFAULT_SCOPE.race,
) -> DataFrame:
    """Load the states dimension from the census CSV and return it sorted by state."""
    warehouse = Warehouse(spark, output or create_scratch_folder(spark, "warehouse"))
    monthly.load_states(
        _read_as_csv(spark, location, "city_csv_lines", CITY_CSV),
        warehouse,
        Scope(race),
    )
    return warehouse.states.read().orderBy("state", "state_code")


def load_temperature_dimension(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    country: str = DEFAULT_SCOPE.country,
    year: int = DEFAULT_SCOPE.temperature_year,
) -> DataFrame:
    """Load the temperature dimension from the global temperature CSV, enriched with state codes."""
    warehouse = _warehouse_with_states(spark, location, output)
    readings = _read_as_csv(spark, location, "temperature_csv_lines", TEMPERATURE_CSV)
    monthly.load_temperature(
        readings, warehouse, Scope(country=country, temperature_year=year)
    )
    return warehouse.temperature.read()


def load_arrivals_fact(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Load the fact table from all JSON Lines delivery folders, skipping malformed lines."""
    warehouse = _warehouse_with_states(spark, location, output)
    landing_area = LandingArea(spark, create_scratch_folder(spark, "landing"))
    landing.land_lines(
        read_source(spark, location, "arrival_json_lines"), landing_area.arrivals_path
    )
    monthly.load_fact(
        landing_area.fact_records, warehouse, landing_area.record_estimate
    )
    return warehouse.fact.read_published()


def gate_dimensions_not_empty(
    spark: SparkSession, location: str, enforce: bool = False
) -> DataFrame:
    """Load both dimensions and report whether they are non-empty. With ``enforce``, raise if either is empty."""
    warehouse = _warehouse_with_states(spark, location)
    monthly.load_temperature(
        read_source(spark, location, "state_temperatures"), warehouse
    )
    if enforce:
        gates.require_non_empty(warehouse.dimensions)
    return gates.dimension_report(warehouse)


def gate_fact_not_empty(
    spark: SparkSession, location: str, enforce: bool = False
) -> DataFrame:
    """Load the fact table and report whether it is non-empty. With ``enforce``, raise if it is empty."""
    warehouse = _warehouse_with_states(spark, location)
    monthly.load_fact(read_source(spark, location, "arrival_records"), warehouse)
    if enforce:
        gates.require_non_empty([warehouse.fact])
    return gates.fact_report(warehouse)


def star_integrity(spark: SparkSession, location: str) -> DataFrame:
    """Load the star schema and count the rows that violate unique or foreign key constraints."""
    warehouse = Warehouse(
        spark, create_scratch_folder(spark, "warehouse"), PARTITION_BY_PERIOD
    )
    monthly.run_steps(monthly.build_steps(SourceTables(spark, location), warehouse))
    return gates.integrity_report(warehouse)


def run_monthly_load(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    race: str = DEFAULT_SCOPE.race,
    country: str = DEFAULT_SCOPE.country,
    temperature_year: int = DEFAULT_SCOPE.temperature_year,
) -> DataFrame:
    """Land the sources as JSON and CSV, run a full load with quality gates on those files, and return a summary."""
    sources = SourceTables(spark, location)
    landing_area = LandingArea(spark, create_scratch_folder(spark, "landing"))
    landing.land_records(sources.records, landing_area.arrivals_path)
    CITY_CSV.write(sources.cities, landing_area.cities_path)
    TEMPERATURE_CSV.write(sources.readings, landing_area.temperatures_path)
    landing_area.declare_multi_line()

    warehouse = Warehouse(spark, output or create_scratch_folder(spark, "warehouse"))
    monthly.run_steps(
        monthly.load_steps(
            landing_area, warehouse, Scope(race, country, temperature_year)
        )
    )
    return monthly.load_summary(warehouse)


def publish_after_gates(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    temperature_years: Collection[int] = (2012, 1700),
) -> DataFrame:
    """Build one release per temperature year, publish those that pass the quality gates, and return the run log.

    There are no readings for 1700, so by default the second release is not published.
    """
    releases = VersionStore(spark, output or create_scratch_folder(spark, "releases"))
    for year in temperature_years:
        publishing.build_and_publish(
            SourceTables(spark, location), releases, Scope(temperature_year=year)
        )
    return publishing.read_run_log(releases)


def fact_month_reload(
    spark: SparkSession,
    location: str,
    year: int = 2016,
    month: int = 4,
    first_late_file: str = "entries_2016_05",
) -> DataFrame:
    """Load the fact table from deliveries before ``first_late_file``, then reload one month from all deliveries."""
    warehouse = _warehouse_with_states(spark, location, fact_layout=PARTITION_BY_PERIOD)
    records = read_source(spark, location, "arrival_records")
    monthly.load_fact(records.filter(F.col("source_file") < first_late_file), warehouse)
    with scaled_parallelism(spark, records.count()):
        fact.reload_month(
            warehouse.fact, build_visits(records, warehouse.states.read()), year, month
        )
    return warehouse.fact.read_published()


def fact_incremental_append(
    spark: SparkSession, location: str, loads: int = 3
) -> DataFrame:
    """Load the fact table incrementally. The last batch is replayed to simulate a retry and adds no rows."""
    warehouse = _warehouse_with_states(spark, location, fact_layout=PARTITION_BY_PERIOD)
    batches = split_into_loads(read_source(spark, location, "arrival_records"), loads)
    for batch in [*batches, batches[-1]]:
        incremental.append_deliveries(batch, warehouse)
    return warehouse.fact.read_published("first_file")


def fact_retract_delivery(
    spark: SparkSession, location: str, delivery: str = "entries_2016_07.sas7bdat"
) -> DataFrame:
    """Load the full fact table, then retract one delivery, keeping visits that also appear in other deliveries."""
    warehouse = _warehouse_with_states(spark, location)
    records = read_source(spark, location, "arrival_records")
    monthly.load_fact(records, warehouse)
    revisions.retract_delivery(records, warehouse, delivery)
    return warehouse.fact.read_published()


def star_survey_rollover(spark: SparkSession, location: str) -> DataFrame:
    """Load the star schema, roll it over to the next census, and report row counts per state before and after."""
    sources = SourceTables(spark, location)
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    monthly.run_steps(monthly.build_steps(sources, warehouse))
    cities = _read_as_csv(spark, location, "city_csv_lines", CITY_CSV)
    return revisions.roll_over_census(cities, sources.fact_records, warehouse)


def monthly_summary_refresh(
    spark: SparkSession, location: str, first_new_file: str = "entries_2016_07"
) -> DataFrame:
    """Summarise the deliveries before ``first_new_file``, then refresh the months affected by the remaining ones."""
    warehouse = _warehouse_with_states(spark, location, fact_layout=PARTITION_BY_PERIOD)
    records = read_source(spark, location, "arrival_records")
    is_new = F.col("source_file") >= first_new_file
    for batch in (records.filter(~is_new), records.filter(is_new)):
        fact.append_new_visits(
            warehouse.fact, filter_eligible_records(batch, warehouse.states.read())
        )
        incremental.refresh_summary(warehouse)
    return incremental.monthly_summary(warehouse).read().drop("last_person_id")


def fact_compact_files(spark: SparkSession, location: str, loads: int = 3) -> DataFrame:
    """Load the fact table incrementally, compact it into a new release, and return a per-partition report."""
    warehouse = _warehouse_with_states(spark, location)
    for batch in split_into_loads(
        read_source(spark, location, "arrival_records"), loads
    ):
        fact.append_new_visits(
            warehouse.fact, filter_eligible_records(batch, warehouse.states.read())
        )
    report = compaction.compact_warehouse(VersionStore(spark, warehouse.root))
    return report.withColumn("arrival_month", F.col("arrival_month").cast("int"))


def admissions_upsert(
    spark: SparkSession, location: str, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert all deliveries in batches into a table that holds the current record for each admission."""
    table = AdmissionsTable(spark, output or create_scratch_folder(spark, "admissions"))
    for batch in split_into_loads(
        read_source(spark, location, "arrival_records"), loads
    ):
        table.apply(batch)
    return table.current.read()


def states_dimension_merge(spark: SparkSession, location: str) -> DataFrame:
    """Load the states dimension from the current census, merge in the next census, and report the changes."""
    table = merges.open_merged_states(spark, create_scratch_folder(spark, "states"))
    merges.merge_census(table, read_source(spark, location, "city_demographics"))
    merges.merge_census(
        table, _read_as_csv(spark, location, "city_csv_lines", CITY_CSV)
    )
    return table.read()


def stored_fact_state_lookup(
    spark: SparkSession,
    location: str,
    states: Collection[str] = ("QV",),
    months: Collection[int] = (6, 7, 8),
) -> DataFrame:
    """Load the full fact table, then look up visits for the given states and months using partition pruning."""
    warehouse = _warehouse_with_states(spark, location)
    monthly.load_fact(read_source(spark, location, "arrival_records"), warehouse)
    return fact.lookup_visits(warehouse.fact, states, months).drop("person_id")


def given_states_monthly_totals(
    spark: SparkSession,
    location: str,
    states: Collection[str] = ("QV", "BM", "NA", "12", "QV", "ZZ"),
) -> DataFrame:
    """Load the full fact table, then count monthly visits per state and combined, from the partitions of ``states``."""
    warehouse = _warehouse_with_states(spark, location)
    monthly.load_fact(read_source(spark, location, "arrival_records"), warehouse)
    totals = traffic.combined_totals(fact.lookup_visits(warehouse.fact, states))
    return totals.withColumns({name: F.col(name).cast("int") for name in PERIOD_KEY})


def star_catalog_tables(
    spark: SparkSession, location: str, database: str | None = None
) -> DataFrame:
    """Load January to June, register the catalog tables, append the other months, and count rows per partition.

    If ``database`` is omitted, the tables are registered in a new database.
    """
    warehouse = _warehouse_with_states(spark, location)
    database = database or f"star_{uuid.uuid4().hex}"
    monthly.load_temperature(
        read_source(spark, location, "state_temperatures"), warehouse
    )
    records = read_source(spark, location, "arrival_records")
    is_second_half = F.col("i94mon") > 6
    monthly.load_fact(records.filter(~is_second_half), warehouse)
    register_star(warehouse, database)
    fact.append_new_visits(
        warehouse.fact,
        filter_eligible_records(
            records.filter(is_second_half), warehouse.states.read()
        ),
    )
    register_star(warehouse, database)
    return partition_report(spark, database)


def fact_change_feed(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    old_before: str = "entries_2016_07",
    new_from: str = "entries_2014_07",
) -> DataFrame:
    """Export the changes between fact tables built from deliveries before ``old_before`` and since ``new_from``."""
    old_warehouse, new_warehouse = (
        _warehouse_with_states(spark, location, fact_layout=PARTITION_BY_PERIOD)
        for _ in range(2)
    )
    records = read_source(spark, location, "arrival_records")
    source_file = F.col("source_file")
    monthly.load_fact(records.filter(source_file < old_before), old_warehouse)
    monthly.load_fact(records.filter(source_file >= new_from), new_warehouse)
    return export_changes(
        old_warehouse.fact,
        new_warehouse.fact,
        f"{output or create_scratch_folder(spark, 'export')}/fact_changes.parquet",
    )


def star_wide_export(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export a denormalised table of visits with temperature and population."""
    output = output or create_scratch_folder(spark, "export")
    return exports.export_wide(
        open_star(spark, location), f"{output}/visits_wide.parquet"
    )


def arrivals_cube(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export a cube of visits by state, year, month, visa category and gender."""
    output = output or create_scratch_folder(spark, "export")
    return exports.export_cube(
        open_star(spark, location), f"{output}/arrivals_cube.parquet"
    )


def fact_stable_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return all visits with a deterministic SHA-256 key that is stable across runs, reloads and clusters."""
    return with_stable_keys(open_star(spark, location).visits)


def _warehouse_with_states(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    fact_layout: tuple[str, ...] = PARTITION_BY_STATE,
) -> Warehouse:
    warehouse = Warehouse(
        spark, output or create_scratch_folder(spark, "warehouse"), fact_layout
    )
    monthly.load_states(read_source(spark, location, "city_demographics"), warehouse)
    return warehouse


def _read_as_csv(
    spark: SparkSession, location: str, lines_table: str, csv: CsvFormat
) -> DataFrame:
    path = f"{create_scratch_folder(spark, 'landing')}/{lines_table}.csv"
    landing.land_text(read_source(spark, location, lines_table), path, csv.header)
    return csv.read(spark, path).replace("", None)
