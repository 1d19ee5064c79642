"""Maintain the latest record per admission as follow-up deliveries add departures and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.functions.dates import sas_date
from visitmart.operators.changes import find_new_keys
from visitmart.operators.joins import filter_by_membership
from visitmart.session import cached, checkpoint_to_shared_folder
from visitmart.sources.schemas import (
    ARRIVAL_RECORDS_SCHEMA,
    DATE,
    DELIVERIES_SCHEMA,
    INT,
    LONG,
    TEXT,
    schema_of,
)
from visitmart.sources.tables import Table
from visitmart.sources.versions import LogTable

ADMISSIONS_SCHEMA = schema_of(
    admnum=LONG,
    source_file=TEXT,
    cicid=LONG,
    state=TEXT,
    visa_code=INT,
    arrival_date=DATE,
    departure_date=DATE,
    first_file=TEXT,
)
# The first two columns order an admission's records and uniquely determine the remaining columns.
_RECORD_COLUMNS = [
    "source_file",
    "cicid",
    "state",
    "visa_code",
    "arrival_date",
    "departure_date",
]


def current_records(versions: DataFrame) -> DataFrame:
    """Reduce ``ADMISSIONS_SCHEMA`` rows to the latest record per admission, kept in full including its nulls.

    Max and min are unaffected by order and duplicates, so loads can arrive out of order or be
    replayed. Unlike a ranking window, they also allow partial aggregation before the shuffle.
    """
    return (
        versions.groupBy("admnum")
        .agg(
            F.max(F.struct(*_RECORD_COLUMNS)).alias("latest"),
            F.min("first_file").alias("first_file"),
        )
        .select("admnum", "latest.*", "first_file")
    )


class AdmissionsTable:
    """The ``current`` record per admission, with records that lack an admission number quarantined in ``set_aside``.

    The table is merge-on-read: a load writes only its own latest records, regardless of the table's size.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.current = LogTable(
            spark,
            f"{root}/admissions",
            ADMISSIONS_SCHEMA,
            sort_by=("admnum",),
            combine=current_records,
        )
        self.set_aside = Table(
            spark, f"{root}/without_admission_number.parquet", ARRIVAL_RECORDS_SCHEMA
        )
        self.applied = Table(
            spark, f"{root}/admissions/_applied_files.parquet", DELIVERIES_SCHEMA
        )

    def apply_deliveries(self, records: DataFrame, deliveries: DataFrame) -> None:
        """Apply any new ``deliveries``. New files are parsed once, and already applied files are not opened."""
        pending_files = checkpoint_to_shared_folder(
            find_new_keys(deliveries, self.applied.read_or_empty(), ["source_file"])
        )
        if pending_files.isEmpty():
            return
        with cached(filter_by_membership(records, pending_files)) as new_records:
            self.apply(new_records)
        self.applied.save(pending_files, "append")

    def apply(self, records: DataFrame) -> None:
        """Upsert ``records`` by admission number, quarantining those without one."""
        has_admission_number = F.col("admnum").isNotNull()
        self._set_aside(records.filter(~has_admission_number))
        updates = records.filter(has_admission_number).select(
            "admnum",
            "source_file",
            "cicid",
            F.col("i94addr").alias("state"),
            F.col("i94visa").try_cast("int").alias("visa_code"),
            sas_date(F.col("arrdate")).alias("arrival_date"),
            sas_date(F.col("depdate")).alias("departure_date"),
            F.col("source_file").alias("first_file"),
        )
        self.current.write(current_records(updates))

    def _set_aside(self, records: DataFrame) -> None:
        """Quarantine records, deduplicating only against stored records from the same deliveries."""
        existing = self.set_aside.read_or_empty()
        if self.set_aside.exists():
            existing = filter_by_membership(existing, records.select("source_file"))
        self.set_aside.save(
            find_new_keys(records, existing, ARRIVAL_RECORDS_SCHEMA.names), "append"
        )
