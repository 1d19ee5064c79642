"""Parsers for the source date formats, and date arithmetic. Invalid dates become null instead of raising."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAS counts days from this date.
SAS_EPOCH = date(1960, 1, 1)
# Travel or filing dates outside this range are treated as data entry errors.
FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2199, 12, 31)


def sas_date(day_number: Column) -> Column:
    """Convert a SAS day number to a date, truncating any fraction. Return null outside the years 1900 to 2199."""
    min_day = (FIRST_DATE - SAS_EPOCH).days
    max_day = (LAST_DATE - SAS_EPOCH).days
    in_range = (day_number > min_day - 1) & (day_number < max_day + 1)
    return F.when(in_range, F.date_add(F.lit(SAS_EPOCH), day_number.cast("int")))


def iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date. A plain cast would also accept '2012' or '2012-1-5'."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def filing_date(text: Column) -> Column:
    """Parse a strict yyyyMMdd date. Return null outside the years 1900 to 2199."""
    iso_text = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A(19|20|21)[0-9]{6}\z"), iso_text.try_cast("date"))


def in_years(date_col: Column, first_year: int, last_year: int) -> Column:
    """Check whether a date is in an inclusive year range, using a range predicate so Parquet can skip row groups."""
    return date_col.between(date(first_year, 1, 1), date(last_year, 12, 31))


def month_number(year: Column, month: Column) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return year * 12 + month


def days_of_month_before(month: Column, end_date: Column) -> Column:
    """Count the days in calendar month ``month`` from year 1 up to, but excluding, ``end_date``.

    Subtracting the results for two dates gives that month's days between them, however far apart they are.
    """
    whole_years = F.year(end_date) - F.when(F.month(end_date) > month, 0).otherwise(1)
    non_leap_month_days = F.dayofmonth(
        F.last_day(F.make_date(F.lit(2001), month, F.lit(1)))
    )
    leap_days = (
        F.floor(whole_years / 4)
        - F.floor(whole_years / 100)
        + F.floor(whole_years / 400)
    )
    partial_month_days = F.when(
        F.month(end_date) == month, F.dayofmonth(end_date) - 1
    ).otherwise(0)
    return (
        whole_years * non_leap_month_days
        + F.when(month == 2, leap_days).otherwise(0)
        + partial_month_days
    )
