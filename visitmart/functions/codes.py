"""Constants and column expressions for the coded fields of an arrival record."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Travel mode codes in the I-94 files.
AIR_MODE = 1
TRAVEL_MODES = {AIR_MODE: "air", 2: "sea", 3: "land"}
# Visa codes in the I-94 files and their published names.
BUSINESS, PLEASURE, STUDENT = 1, 2, 3
VISA_CATEGORIES = {BUSINESS: "Business", PLEASURE: "Pleasure", STUDENT: "Student"}
# Valid gender codes in the I-94 files.
GENDERS = ("M", "F", "X", "U")
# Ages and stays above these limits are treated as data entry errors.
MAX_AGE = 120
MAX_STAY_DAYS = 365


def travel_mode(code: Column) -> Column:
    """Map a travel mode code to its name, or 'unknown'."""
    return F.coalesce(
        *(F.when(code == mode, name) for mode, name in TRAVEL_MODES.items()),
        F.lit("unknown")
    )


def visa_category(code: Column) -> Column:
    """Map a visa code to its published category. Unknown and null codes default to 'Student'."""
    return (
        F.when(code == BUSINESS, VISA_CATEGORIES[BUSINESS])
        .when(code == PLEASURE, VISA_CATEGORIES[PLEASURE])
        .otherwise(VISA_CATEGORIES[STUDENT])
    )


def is_defaulted_visa(code: Column) -> Column:
    """Check whether a visa code is null or unknown and therefore defaults to 'Student'."""
    return code.isNull() | ~code.isin(*VISA_CATEGORIES)


def age_band(age: Column, width: int = 10, last_band: int = 80) -> Column:
    """Return the lower bound of the band containing ``age``, or null if the age is null or out of range."""
    band = F.least(F.floor(age / width) * width, F.lit(last_band))
    return F.when(age.between(0, MAX_AGE), band.cast("int"))


def tidy_code(code: Column) -> Column:
    """Trim a code and upper-case only its ASCII letters. ``upper`` would turn the German sharp s into 'SS'."""
    return F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)
