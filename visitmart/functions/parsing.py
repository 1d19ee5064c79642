"""Strict parsers for text fields. Spark's casts alone would accept padding, 'NaN' or '12d'."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return F.trim(text) == ""


def whole_number(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer. Return null on invalid input or overflow."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def plain_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and fractional part as a double. Return null on invalid input."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def finite_number(text: Column) -> Column:
    """Parse a finite double with '.' as the decimal separator, including '.5' and '1e3'. Return null otherwise."""
    is_number = text.rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    value = text.try_cast("double")
    return F.when(is_number & (F.abs(value) < math.inf), value)
