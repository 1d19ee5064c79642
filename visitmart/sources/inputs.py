"""Source readers for Parquet tables and landed files. Both expose the same interface to jobs and reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.functions.measures import coalesce_zero
from visitmart.sources import files, json_lines
from visitmart.sources.delimited import CITY_CSV, PORT_CSV, TEMPERATURE_CSV, CsvFormat
from visitmart.sources.json_lines import FACT_FIELDS
from visitmart.sources.schemas import SOURCE_SCHEMAS

# Approximate size of a JSON line containing only the fact fields. Longer lines inflate the record count estimate.
SHORT_LINE_BYTES = 150


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the source table ``<location>/<name>.parquet``. Fails if the table is missing."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{location}/{name}.parquet")


@dataclass(frozen=True)
class SourceTables:
    """Sources stored as typed Parquet tables in one folder."""

    spark: SparkSession
    root: str

    @property
    def records(self) -> DataFrame:
        """The arrival records from all deliveries."""
        return read_source(self.spark, self.root, "arrival_records")

    @property
    def fact_records(self) -> DataFrame:
        """The arrival records projected to ``source_file`` and the fields used to build the fact table."""
        return self.records.select("source_file", *FACT_FIELDS)

    @property
    def record_estimate(self) -> int:
        """The estimated record count, computed without parsing records."""
        return self.records.count()

    @property
    def deliveries(self) -> DataFrame:
        """The ``source_file`` of each delivery, listed without parsing records."""
        return self.records.select("source_file").distinct()

    @property
    def arrival_lines(self) -> DataFrame:
        """The raw JSON lines from all deliveries."""
        return self._lines("arrival_json_lines")

    @property
    def city_lines(self) -> DataFrame:
        """The raw CSV lines from the latest census."""
        return self._lines("city_csv_lines")

    @property
    def temperature_lines(self) -> DataFrame:
        """The raw CSV lines from the latest temperature release."""
        return self._lines("temperature_csv_lines")

    @property
    def cities(self) -> DataFrame:
        """The city census, one row per city and race."""
        return read_source(self.spark, self.root, "city_demographics")

    @property
    def readings(self) -> DataFrame:
        """The monthly temperature readings for all regions worldwide."""
        return read_source(self.spark, self.root, "state_temperatures")

    @property
    def ports(self) -> DataFrame:
        """The city and state of each port of entry."""
        return read_source(self.spark, self.root, "entry_ports")

    def _lines(self, name: str) -> DataFrame:
        # Raw lines compress well but are slow to parse, so repartition across all cores when the input splits
        # would leave at least half of them idle. Large tables are not shuffled.
        lines = read_source(self.spark, self.root, name)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            lines.repartition(parallelism, "line_id")
            if 2 * lines.rdd.getNumPartitions() <= parallelism
            else lines
        )


class LandingArea:
    """Sources stored as raw files: one folder of JSON lines per delivery, and CSV for the dimension data.

    Exposes the same tables as ``SourceTables``. A record's ``source_file`` is its folder name,
    and corrupt lines are dropped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.arrivals_path = f"{root}/immigration-data"
        self.cities_path = f"{root}/dimension-data/us-cities-demographics.csv"
        self.temperatures_path = (
            f"{root}/dimension-data/GlobalLandTemperaturesByState.csv"
        )
        self.ports_path = f"{root}/dimension-data/entry-ports.csv"
        self._multi_line_marker = f"{root}/dimension-data/_multi_line"

    def declare_multi_line(self) -> None:
        """Write a marker telling all readers of this landing area that quoted CSV fields may contain line breaks."""
        files.write_marker(self.spark, self._multi_line_marker)

    @property
    def records(self) -> DataFrame:
        return json_lines.arrival_records(self.arrival_lines)

    @property
    def fact_records(self) -> DataFrame:
        return json_lines.fact_records(self.arrival_lines)

    @property
    def record_estimate(self) -> int:
        (total_bytes,) = (
            self._arrival_files().agg(coalesce_zero(F.sum("length"))).first()
        )
        return total_bytes // SHORT_LINE_BYTES

    @property
    def deliveries(self) -> DataFrame:
        return (
            self._arrival_files()
            .select(files.containing_folder_name().alias("source_file"))
            .distinct()
        )

    @property
    def arrival_lines(self) -> DataFrame:
        return json_lines.read_lines(self.spark, self.arrivals_path)

    @property
    def city_lines(self) -> DataFrame:
        return self.spark.read.text(self.cities_path).toDF("line_text")

    @property
    def temperature_lines(self) -> DataFrame:
        return self.spark.read.text(self.temperatures_path).toDF("line_text")

    @property
    def cities(self) -> DataFrame:
        return self._csv(CITY_CSV, self.cities_path)

    @property
    def readings(self) -> DataFrame:
        return self._csv(TEMPERATURE_CSV, self.temperatures_path)

    @property
    def ports(self) -> DataFrame:
        return self._csv(PORT_CSV, self.ports_path)

    def _arrival_files(self) -> DataFrame:
        return self.spark.read.load(
            self.arrivals_path, "binaryFile", recursiveFileLookup=True
        )

    def _csv(self, csv_format: CsvFormat, path: str) -> DataFrame:
        return csv_format.read(
            self.spark,
            path,
            multi_line=files.exists(self.spark, self._multi_line_marker),
        )


Sources = SourceTables | LandingArea


def open_sources(spark: SparkSession, location: str) -> Sources:
    """Return a ``LandingArea`` if ``location`` contains an arrivals folder, otherwise ``SourceTables``."""
    landing_area = LandingArea(spark, location)
    return (
        landing_area
        if files.exists(spark, landing_area.arrivals_path)
        else SourceTables(spark, location)
    )
