"""Transform raw arrival records into visits, the rows of the fact table.

A visit is a distinct combination of eight key columns among the air arrivals to a known state. Deduplication
collapses repeated records into one visit, and also merges different people who match on all eight columns.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.functions.codes import AIR_MODE, visa_category
from visitmart.functions.dates import sas_date
from visitmart.functions.keys import content_key
from visitmart.operators.dimensions import state_codes
from visitmart.operators.joins import filter_by_membership

# The eight source fields that identify a visit, mapped to their fact table column names.
VISIT_FIELDS = {
    "i94yr": "arrival_year",
    "i94mon": "arrival_month",
    "i94addr": "state",
    "arrdate": "arrival_day",
    "depdate": "departure_day",
    "i94bir": "age",
    "i94visa": "visa_code",
    "gender": "gender",
}
VISIT_KEY = list(VISIT_FIELDS.values())
# Spark uses a sort aggregate for the minimum of a string column, which is fastest with a high-cardinality key first.
VISIT_KEY_BY_DAY = sorted(VISIT_KEY, key=lambda name: name != "arrival_day")
PERIOD_KEY = ["arrival_year", "arrival_month"]
STATE_PERIOD_KEY = ["state", *PERIOD_KEY]
# The visit key columns, with dates in place of SAS day numbers.
VISIT_VALUE_COLUMNS = [
    *PERIOD_KEY,
    "state",
    "arrival_date",
    "departure_date",
    "age",
    "visa_code",
    "gender",
]


def filter_air_arrivals(records: DataFrame) -> DataFrame:
    """Keep only arrivals by air. Records with an unknown travel mode are dropped."""
    return records.filter(F.col("i94mode") == AIR_MODE)


def filter_eligible_records(records: DataFrame, states: DataFrame) -> DataFrame:
    """Keep air arrivals to a state in the dimension, and rename the visit fields to their fact table names."""
    return filter_by_membership(
        filter_air_arrivals(records).withColumnsRenamed(VISIT_FIELDS),
        state_codes(states),
    )


def decode(visits: DataFrame) -> DataFrame:
    """Add arrival and departure dates, the visa category and the stay in days, which may be negative or null."""
    return visits.withColumns(_decoded_columns()).withColumn(
        "stayed_days", F.datediff("departure_date", "arrival_date")
    )


@cache
def _decoded_columns() -> dict[str, Column]:
    return {
        "arrival_date": sas_date(F.col("arrival_day")),
        "departure_date": sas_date(F.col("departure_day")),
        "visa_categories": visa_category(F.col("visa_code")),
    }


def deduplicate_visits(eligible_records: DataFrame) -> DataFrame:
    """Deduplicate eligible records on the visit key and decode the result.

    This is the only large shuffle in most jobs. It hashes all eight columns, so a dominant state causes no skew,
    and duplicates are combined map-side. Decoding runs afterwards and does not merge any more rows.
    """
    return decode(eligible_records.select(*VISIT_KEY).distinct())


def build_visits(records: DataFrame, states: DataFrame) -> DataFrame:
    """Filter, deduplicate and decode raw arrival records into visits."""
    return deduplicate_visits(filter_eligible_records(records, states))


def visits_with_first_file(eligible_records: DataFrame) -> DataFrame:
    """Deduplicate and decode eligible records, tagging each visit with the first delivery that contains it."""
    return decode(
        eligible_records.groupBy(*VISIT_KEY_BY_DAY).agg(
            F.min("source_file").alias("first_file")
        )
    )


def cast_integer_columns(visits: DataFrame) -> DataFrame:
    """Cast year, month, age and visa code, which SAS files store as doubles, to integers."""
    return visits.withColumns(
        {
            name: F.expr(f"try_cast({name} AS int)")
            for name in [*PERIOD_KEY, "age", "visa_code"]
        }
    )


def with_stable_keys(visits: DataFrame) -> DataFrame:
    """Return the eight visit columns and a deterministic ``person_id`` derived only from them."""
    return cast_integer_columns(visits).select(
        content_key(VISIT_VALUE_COLUMNS).alias("person_id"), *VISIT_VALUE_COLUMNS
    )


def count_visits(visits: DataFrame, *keys: str) -> DataFrame:
    """Count ``visits`` grouped by ``keys``."""
    return visits.groupBy(*keys).agg(F.count("*").alias("visits"))


def drop_negative_stays(visits: DataFrame) -> DataFrame:
    """Drop visits whose departure precedes their arrival. Visits with a null departure are kept."""
    return visits.filter(
        F.col("departure_day").isNull()
        | (F.col("departure_day") >= F.col("arrival_day"))
    )
