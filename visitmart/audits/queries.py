"""Data quality reports. Each reads the landing area or the source tables at ``location``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitmart.audits import deliveries, dimensions, fact
from visitmart.plans.star import open_star
from visitmart.session import create_scratch_folder
from visitmart.sizing import compute_with_scaled_parallelism
from visitmart.sources.inputs import open_sources
from visitmart.sources.tables import overwrite_table


def arrivals_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile nulls, distinct values and min/max of the fact table's nine source fields, per delivery."""
    return deliveries.profile_columns(open_sources(spark, location).fact_records)


def filing_delay_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Report filing delays, which determine how many past months a run has to reload."""
    return deliveries.compute_filing_delays(open_sources(spark, location).records)


def resent_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Find deliveries that duplicate records from earlier ones, and measure the overlap."""
    return deliveries.find_resent_deliveries(open_sources(spark, location).records)


def monthly_volume_check(
    spark: SparkSession,
    location: str,
    first_month: date = date(2014, 1, 1),
    last_month: date = date(2016, 12, 1),
    max_ratio: float = 2.0,
) -> DataFrame:
    """Compare record counts of neighbouring months to detect missing, partial, duplicated or unexpected months."""
    return deliveries.check_monthly_volumes(
        open_sources(spark, location).fact_records, first_month, last_month, max_ratio
    )


def arrival_json_schema_drift(spark: SparkSession, location: str) -> DataFrame:
    """Detect JSON fields that are added, are removed or change type between consecutive deliveries."""
    return deliveries.detect_schema_drift(open_sources(spark, location).arrival_lines)


def fact_row_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each delivery's row count with the rows loaded and the rows dropped for each reason."""
    records = open_sources(spark, location).fact_records
    return fact.reconcile_row_counts(records, open_star(spark, location).states)


def fact_rule_violations(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write out the visits that violate plausibility rules, and return counts per month and rule."""
    visits = open_star(spark, location).visits
    output = output or create_scratch_folder(spark, "audit")
    overwrite_table(
        fact.find_rule_violations(visits), f"{output}/offending_visits.parquet"
    )
    return fact.count_rule_violations(visits)


def unknown_state_codes(spark: SparkSession, location: str) -> DataFrame:
    """List the address codes that cause air records to be dropped, and which of them normalisation would fix."""
    records = open_sources(spark, location).records
    return fact.find_unknown_addresses(records, open_star(spark, location).states)


def dedup_undercount(spark: SparkSession, location: str) -> DataFrame:
    """Compare deduplicated visit counts with admission counts, per state and month."""
    sources = open_sources(spark, location)
    counts = fact.reconcile_visits_with_admissions(
        sources.records, open_star(spark, location).states
    )
    return compute_with_scaled_parallelism(counts, sources.record_estimate)


def temperature_coverage_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find the states and months whose visits match no temperature, or more than one."""
    star = open_star(spark, location)
    return dimensions.find_coverage_gaps(star.visits, star.temperature)


def unmatched_state_names(spark: SparkSession, location: str) -> DataFrame:
    """List state names in the temperature data that match no state code, each with the closest known name."""
    star = open_star(spark, location)
    return dimensions.find_unmatched_names(star.temperature, star.states)


def city_grain_audit(spark: SparkSession, location: str) -> DataFrame:
    """Measure the population that the states dimension omits or double-counts by filtering city rows to one race."""
    return dimensions.check_city_grain(open_sources(spark, location).cities)
