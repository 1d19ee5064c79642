"""Ratios and totals that several reports share."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def per_thousand(count_col: str, population: Column | str) -> Column:
    """Return the count per thousand inhabitants, or null if the population is 0 or null."""
    return F.try_divide(F.col(count_col) * 1000.0, population)


def share_of_total(count_col: str, *partition_cols: str) -> Column:
    """Return each row's share of its group total, or of the grand total if no partition columns are given.

    This is a window function, meant for rows that are already aggregated.
    """
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition_cols))
