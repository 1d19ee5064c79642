"""Profile and audit raw deliveries before filtering. Counts include duplicate rows unless stated otherwise."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitmart.functions.dates import filing_date, month_number, sas_date
from visitmart.functions.measures import coalesce_zero, share_of_total
from visitmart.operators.joins import attach_array_column
from visitmart.operators.visits import PERIOD_KEY
from visitmart.session import checkpoint_to_shared_folder
from visitmart.sources.json_lines import FACT_FIELDS, TEXT_FIELDS, with_parsed_json

# Maps each JSON value type to the name of its count column.
TYPE_COUNT_COLUMNS = {
    "number": "numbers",
    "string": "strings",
    "boolean": "booleans",
    "nested": "nested",
}


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts, plus numeric min and max, per delivery and fact field."""
    # Each grouping set counts the values of one field, so all nine fields are profiled in a single scan.
    value_counts = records.groupingSets(
        [["source_file", name] for name in FACT_FIELDS], "source_file", *FACT_FIELDS
    ).agg(
        F.coalesce(
            *(F.when(F.grouping(name) == 0, name) for name in FACT_FIELDS)
        ).alias("column_name"),
        F.count("*").alias("records"),
    )
    numeric_value = F.coalesce(
        *(name for name in FACT_FIELDS if name not in TEXT_FIELDS)
    )
    is_null = numeric_value.isNull() & F.coalesce(*TEXT_FIELDS).isNull()
    return value_counts.groupBy("source_file", "column_name").agg(
        F.sum("records").alias("row_count"),
        coalesce_zero(F.sum(F.when(is_null, F.col("records")))).alias("null_rows"),
        F.count_if(~is_null).alias("distinct_values"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )


def compute_filing_delays(records: DataFrame) -> DataFrame:
    """Summarise the delay in days between arrival and filing for each reporting month."""
    delay = F.col("delay")
    return (
        records.select(
            F.col("i94yr").try_cast("int").alias("arrival_year"),
            F.col("i94mon").try_cast("int").alias("arrival_month"),
            F.datediff(
                filing_date(F.col("dtadfile")), sas_date(F.col("arrdate"))
            ).alias("delay"),
        )
        .groupBy("arrival_year", "arrival_month")
        .agg(
            F.count("*").alias("records"),
            F.count_if(delay.isNull()).alias("undated"),
            F.count_if(delay <= 1).alias("prompt"),
            F.count_if(delay.between(2, 7)).alias("within_week"),
            F.count_if(delay.between(8, 31)).alias("within_month"),
            F.count_if(delay > 31).alias("later"),
            F.avg(delay).alias("avg_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def find_resent_deliveries(records: DataFrame) -> DataFrame:
    """Find deliveries containing exact duplicates of records from an earlier delivery, such as a resent file.

    Returns one row per delivery and ``first_file``, the file where the duplicated records first appeared.
    ``share`` is their fraction of the delivery's distinct records; near 1, the delivery is redundant.
    """
    fields = [name for name in records.columns if name != "source_file"]
    # Hash each record to avoid shuffling long free text. After the distinct, each window partition
    # holds one row per delivery, regardless of the number of duplicates.
    record_hash = F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
    return (
        records.select("source_file", record_hash.alias("content"))
        .distinct()
        .withColumn(
            "first_file", F.min("source_file").over(Window.partitionBy("content"))
        )
        .groupBy("source_file", "first_file")
        .agg(F.count("*").alias("records"))
        .withColumn("share", share_of_total("records", "source_file"))
        .filter(F.col("first_file") != F.col("source_file"))
    )


def check_monthly_volumes(
    records: DataFrame, first_month: date, last_month: date, max_ratio: float = 2.0
) -> DataFrame:
    """Compare each month's record count with its neighbours, from ``first_month`` to ``last_month`` inclusive.

    This catches partial or duplicated loads that would pass a non-empty check. ``expected`` is the median
    count of the two preceding and two following months, using only those in range that have records.
    ``verdict`` is 'missing' for an empty month, 'thin' or 'swollen' if the count is too low or too high by
    more than a factor of ``max_ratio``, and 'ok' otherwise. Each out-of-range period in the records, even
    an invalid one, is reported once as 'unexpected'.
    """
    month_index = F.col("number")
    count = F.col("records")
    expected = F.col("expected")
    start, end = (
        month_number(day.year, day.month) for day in (first_month, last_month)
    )
    calendar = records.sparkSession.range(start, end + 1, numPartitions=1).toDF(
        "number"
    )
    expected_months = calendar.select(
        month_index,
        F.floor((month_index - 1) / 12).cast("int").alias("arrival_year"),
        ((month_index - 1) % 12 + 1).cast("int").alias("arrival_month"),
    )
    periods = records.select(
        F.col("i94yr").try_cast("int"), F.col("i94mon").try_cast("int")
    ).toDF(*PERIOD_KEY)
    counts = checkpoint_to_shared_folder(
        periods.groupBy(*PERIOD_KEY)
        .agg(F.count("*").alias("records"))
        .join(expected_months, PERIOD_KEY, "full")
    )
    neighbours = F.array(*(month_index + offset for offset in (-2, -1, 1, 2)))
    expected_counts = (
        counts.withColumn("number", F.explode(neighbours))
        .groupBy("number")
        .agg(F.median(count).alias("expected"))
    )
    verdict = (
        F.when(month_index.isNull(), "unexpected")
        .when(count == 0, "missing")
        .when(count * max_ratio < expected, "thin")
        .when(count > expected * max_ratio, "swollen")
        .otherwise("ok")
    )
    comparison = counts.join(expected_counts, "number", "left").fillna({"records": 0})
    return comparison.select(*PERIOD_KEY, count, expected, verdict.alias("verdict"))


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count JSON value types per delivery folder for every top-level field found in any folder.

    Only lines that are exactly one JSON object are counted. A field missing from a folder still gets
    a row, with ``inferred_type`` 'absent'.
    """
    shapes = _count_json_shapes(lines)
    field_name = F.col("field")
    position = F.col("position")
    # If a line has duplicate keys, only the last occurrence is counted.
    is_last = (
        F.array_position(F.reverse("names"), field_name) == F.size("names") - position
    )
    value_type = F.when(is_last, F.get("kinds", position))
    type_counts = checkpoint_to_shared_folder(
        shapes.select("*", F.posexplode_outer("names").alias("position", "field"))
        .groupBy("folder", F.substr(field_name, F.lit(2)).alias("field"))
        .agg(
            F.sum(F.when(coalesce_zero(position) == 0, F.col("lines"))).alias(
                "objects_begun"
            ),
            *(
                F.sum(F.when(value_type == json_type, F.col("lines"))).alias(column)
                for json_type, column in TYPE_COUNT_COLUMNS.items()
            ),
        )
    )
    object_counts = type_counts.groupBy("folder").agg(
        F.sum("objects_begun").alias("objects")
    )
    folder_fields = attach_array_column(
        object_counts, type_counts.select("field").dropna().distinct(), "fields"
    )

    observed_types = F.array_compact(
        F.array(
            *(
                F.when(F.col(column) > 0, json_type)
                for json_type, column in TYPE_COUNT_COLUMNS.items()
            )
        )
    )
    inferred_type = F.when(F.size(observed_types) > 1, "mixed").otherwise(
        F.coalesce(F.get(observed_types, 0), F.lit("absent"))
    )
    return (
        folder_fields.select("folder", F.inline("fields"), "objects")
        .join(type_counts, ["folder", "field"], "left")
        .select(
            "folder",
            "field",
            "objects",
            *(
                coalesce_zero(column).alias(column)
                for column in TYPE_COUNT_COLUMNS.values()
            ),
        )
        .withColumn(
            "missing",
            F.col("objects")
            - sum(F.col(column) for column in TYPE_COUNT_COLUMNS.values()),
        )
        .withColumn("inferred_type", inferred_type)
    )


def _count_json_shapes(lines: DataFrame) -> DataFrame:
    """Count lines grouped by folder, field names (``names``) and value types (``kinds``).

    Parsing as a map of strings makes 1 and "1" indistinguishable. Every JSON string, including keys, is
    therefore prefixed with "s" before parsing, so the first character of a value identifies its type.
    """

    def infer_json_type(value: Column) -> Column:
        first_char = value.substr(1, 1)
        return (
            F.when(first_char == "s", "string")
            .when(first_char.isin("t", "f"), "boolean")
            .when(first_char.isin("{", "["), "nested")
            .when(value.isNotNull(), "number")
        )

    prefixed_json = F.regexp_replace("line_text", r'"((?:[^"\\]++|\\.)*+")', '"s$1')
    return (
        with_parsed_json(lines, "fields", prefixed_json, "map<string, string>")
        .filter(F.col("fields").isNotNull())
        .groupBy(
            "folder",
            F.map_keys("fields").alias("names"),
            F.transform(F.map_values("fields"), infer_json_type).alias("kinds"),
        )
        .agg(F.count("*").alias("lines"))
    )
