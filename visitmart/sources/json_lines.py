"""Strict parsing of landed arrival JSON.

Spark's JSON source is too permissive for a feed with known corrupt records: it ignores text after the
first object, unpacks arrays, and coerces numbers to strings. Instead, lines are read as text and parsed with
``from_json`` inside an envelope that is valid only if the line contains exactly one object.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from visitmart.functions.keys import all_of
from visitmart.functions.parsing import is_blank
from visitmart.sources.files import containing_folder_name
from visitmart.sources.schemas import ARRIVAL_RECORDS_SCHEMA, LONG, drop_fields

# Source fields used to build the fact table. All are numeric except the two text fields.
FACT_FIELDS = (
    "i94yr",
    "i94mon",
    "i94mode",
    "i94addr",
    "arrdate",
    "depdate",
    "i94bir",
    "i94visa",
    "gender",
)
TEXT_FIELDS = ("i94addr", "gender")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
# The envelope's last key. It is random so that a line cannot pass validation by closing the envelope itself.
_SENTINEL_KEY = uuid.uuid4().hex


def read_lines(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read all delivery folders under ``landing_path`` as ``folder`` and ``line_text``, one row per line."""
    return _with_folder(spark.read.text(landing_path, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, landing_path: str, **options: str) -> DataFrame:
    """Streaming version of ``read_lines``. ``options`` are passed to Spark's file source."""
    # By default the source skips files over a week older than the latest one, which could exclude restored files.
    reader = spark.readStream.option("maxFileAge", "36500d").options(**options)
    return _with_folder(reader.text(landing_path, recursiveFileLookup=True))


def _with_folder(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        containing_folder_name().alias("folder"), F.col("value").alias("line_text")
    )


def fact_records(lines: DataFrame) -> DataFrame:
    """Parse the fact fields from valid lines, which contain exactly one object with the declared types.

    Missing fields are null, and a record's ``source_file`` is its folder name.
    """
    return _parse_valid_lines(lines).select(
        F.col("folder").alias("source_file"), *FACT_FIELDS
    )


def arrival_records(lines: DataFrame) -> DataFrame:
    """Like ``fact_records``, but parse all fields. A mistyped non-fact field becomes null and the line is kept."""
    extra_schema = drop_fields(ARRIVAL_RECORDS_SCHEMA, "source_file", *FACT_FIELDS)

    def cast_field(field: StructField) -> Column:
        text = F.col("record")[field.name]
        # SAS has no integer type, so a record number may be written as 6.0 or as 5.5E10.
        return (
            text.try_cast("decimal(19, 0)") if field.dataType == LONG else text
        ).try_cast(field.dataType)

    columns = {field.name: cast_field(field) for field in extra_schema} | {
        "source_file": F.col("folder")
    }
    return (
        _parse_valid_lines(lines, extra_schema.names)
        .withColumns(columns)
        .select(*ARRIVAL_RECORDS_SCHEMA.names)
    )


def _parse_valid_lines(lines: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    parsed_df = with_parsed_json(
        lines, "record", F.col("line_text"), _record_type(extra_fields)
    )
    return parsed_df.filter(_is_valid_record()).withColumns(_fact_values())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` column ('ok', 'blank', 'malformed' or 'bad_type') and the fact fields for 'ok' lines.

    Only invalid lines are parsed a second time, without types, to distinguish 'malformed' from 'bad_type'.
    """
    line = F.col("line_text")
    status = (
        F.when(_is_valid_record(), "ok")
        .when(is_blank(line), "blank")
        .when(
            _unwrap_envelope(_parse_envelope(line, "map<string, string>")).isNull(),
            "malformed",
        )
        .otherwise("bad_type")
    )
    return (
        with_parsed_json(lines, "record", line, _record_type())
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == "ok", value)
                for name, value in _fact_values().items()
            }
        )
        .drop("record")
    )


def with_parsed_json(
    lines: DataFrame, output_column: str, line: Column, ddl_type: str
) -> DataFrame:
    """Parse ``line`` into a struct or map column, null unless the line is exactly one object matching ``ddl_type``."""
    # The generator blocks predicate pushdown, so each line is parsed once rather than once per filter condition.
    parsed_df = lines.withColumn(
        output_column, F.explode(F.array(_parse_envelope(line, ddl_type)))
    )
    return parsed_df.withColumn(output_column, _unwrap_envelope(F.col(output_column)))


def _parse_envelope(line: Column, ddl_type: str) -> Column:
    return F.from_json(
        F.concat(
            F.lit('{"parts":{"line":['), line, F.lit(f'],"{_SENTINEL_KEY}":null}}}}')
        ),
        f"parts map<string, array<{ddl_type}>>, error string",
        _STRICT_JSON_OPTIONS,
    )


def _unwrap_envelope(envelope: Column) -> Column:
    parts = envelope["parts"]
    is_valid = envelope["error"].isNull() & (
        F.map_keys(parts) == F.lit(["line", _SENTINEL_KEY])
    )
    return F.when(is_valid & (F.size(parts["line"]) == 1), parts["line"][0])


def _record_type(extra_fields: Sequence[str] = ()) -> str:
    # Parse the fact's text fields as variants, which preserve the JSON type, so non-string values can be detected.
    field_types = {
        name: "variant" if name in TEXT_FIELDS else "double" for name in FACT_FIELDS
    }
    fields_ddl = ", ".join(
        f"{name}: {field_types.get(name, 'string')}"
        for name in [*FACT_FIELDS, *extra_fields]
    )
    return f"struct<{fields_ddl}>"


def _is_valid_record() -> Column:
    record = F.col("record")
    return record.isNotNull() & all_of(
        record[name].isNull() | F.schema_of_variant(record[name]).isin("STRING", "VOID")
        for name in TEXT_FIELDS
    )


def _fact_values() -> dict[str, Column]:
    return {
        name: F.col("record")[name].cast("string" if name in TEXT_FIELDS else "double")
        for name in FACT_FIELDS
    }
