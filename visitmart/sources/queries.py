"""Queries that land source tables and ingest raw lines from source tables or a landing area.

Results are written to ``output``, which defaults to a scratch folder kept for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession

from visitmart.session import create_scratch_folder
from visitmart.sources import json_lines, landing
from visitmart.sources.inputs import open_sources, read_source


def land_arrivals_json(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write each source file's arrival records to a separate folder of JSON lines, then read them back."""
    output = output or create_scratch_folder(spark, "landing")
    landing.land_records(read_source(spark, location, "arrival_records"), output)
    return landing.read_landed_records(spark, output)
