"""Compute the inserts and deletes that sync a fact table replica after a full rebuild, which reassigns all IDs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.operators.visits import PERIOD_KEY
from visitmart.plans.gates import GateError
from visitmart.sources.tables import overwrite_table
from visitmart.sources.warehouse import FactTable

# Several visa codes share one category, so these columns are not a unique key.
COMPARE_COLUMNS = [
    *PERIOD_KEY,
    "state",
    "arrival_date",
    "departure_date",
    "age",
    "visa_categories",
    "gender",
]


def diff_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each value combination whose row count differs, with its ``change`` ('insert' or 'delete') and ``copies``."""
    change_type = F.when(F.col("balance") > 0, "insert").otherwise("delete")
    differences = _nonzero_net_counts((new, F.lit(1)), (old, F.lit(-1)))
    return differences.select(
        *COMPARE_COLUMNS, change_type.alias("change"), F.abs("balance").alias("copies")
    )


def export_changes(old: FactTable, new: FactTable, path: str) -> DataFrame:
    """Write the diff of two fact tables. Raise ``GateError`` unless applying it to ``old`` yields ``new``."""
    changes = overwrite_table(diff_facts(old.read(), new.read()), path)
    count_delta = F.when(F.col("change") == "insert", F.col("copies")).otherwise(
        -F.col("copies")
    )
    if not _nonzero_net_counts(
        (old.read(), F.lit(1)), (changes, count_delta), (new.read(), F.lit(-1))
    ).isEmpty():
        raise GateError(f"the changes at {path} do not turn {old.path} into {new.path}")
    return changes


def _nonzero_net_counts(*weighted_dfs: tuple[DataFrame, Column]) -> DataFrame:
    """Return value combinations with a nonzero total weight, using one aggregation that treats nulls as equal."""
    combined = reduce(
        DataFrame.union,
        (
            df.select(*COMPARE_COLUMNS, weight.alias("weight"))
            for df, weight in weighted_dfs
        ),
    )
    return (
        combined.groupBy(*COMPARE_COLUMNS)
        .agg(F.sum("weight").alias("balance"))
        .filter(F.col("balance") != 0)
    )
