"""Split a backlog of deliveries (source files) into consecutive loads."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def delivery_range_filters(records: DataFrame, num_loads: int = 3) -> list[Column]:
    """Return up to ``num_loads`` filters, each selecting a range of complete deliveries, in ``source_file`` order.

    Every record matches exactly one filter. Each is a range predicate on the file name, so a scan skips the
    files and row groups of the other loads.
    """
    source_file = F.col("source_file")
    ranges = (
        records.select(source_file)
        .distinct()
        .withColumn("load", F.ntile(num_loads).over(Window.orderBy(source_file)))
        .groupBy("load")
        .agg(F.min(source_file), F.max(source_file))
        .take(num_loads)
    )
    return [source_file.between(first, last) for _, first, last in sorted(ranges)]


def numeric_range_filters(
    df: DataFrame, column: str, num_loads: int = 3
) -> list[Column]:
    """Return ascending range filters with similar distinct counts of ``column``. Every row matches exactly one."""
    value = F.coalesce(column, F.lit(0))
    quantiles = [load / num_loads for load in range(1, num_loads + 1)]
    (bounds,) = (
        df.select(value.alias("number"))
        .distinct()
        .agg(F.percentile_approx("number", quantiles))
        .first()
    )
    cumulative_filters = [
        F.lit(False),
        *(value <= bound for bound in (bounds or [])[:-1]),
        F.lit(True),
    ]
    return [~previous & current for previous, current in pairwise(cumulative_filters)]


def split_into_loads(records: DataFrame, num_loads: int = 3) -> list[DataFrame]:
    """Split ``records`` into ``num_loads`` loads of complete deliveries, padding with empty loads at the end."""
    filters = delivery_range_filters(records, num_loads)
    return [
        records.filter(condition)
        for condition in filters + [F.lit(False)] * (num_loads - len(filters))
    ]
