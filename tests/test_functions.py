"""Tests for column expressions on individual input values."""

import hashlib
from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import rows, values
from visitmart.functions.codes import (
    age_band,
    is_defaulted_visa,
    tidy_code,
    visa_category,
)
from visitmart.functions.dates import (
    days_of_month_before,
    filing_date,
    iso_date,
    sas_date,
)
from visitmart.functions.keys import content_key
from visitmart.functions.parsing import finite_number, plain_decimal, whole_number

# Maps each function to (input type, expected output by input, inputs that return null).
CASES = {
    sas_date: (
        "double",
        {
            0.0: date(1960, 1, 1),
            20574.9: date(2016, 4, 30),
            -0.5: date(1960, 1, 1),
            -21914.5: date(1900, 1, 1),
            87658.0: date(2199, 12, 31),
        },
        [None, -21915.0, 87659.0, 1e300, float("inf")],
    ),
    iso_date: (
        "string",
        {"2012-02-29": date(2012, 2, 29)},
        [
            None,
            "2013-02-29",
            "2012",
            "2012-1-5",
            " 2012-01-05",
            "2012-01-05\n",
            "0000-01-01",
        ],
    ),
    filing_date: (
        "string",
        {"20160229": date(2016, 2, 29), "19000101": date(1900, 1, 1)},
        [None, "", "20150229", "18991231", "22000101", "2016041", "2016-04-01"],
    ),
    whole_number: (
        "string",
        {"+7": 7, "-007": -7, "2147483647": 2**31 - 1},
        [None, "", " 1", "1.0", "1e3", "2147483648", "١٢"],
    ),
    plain_decimal: (
        "string",
        {"-1.50": -1.5, "3": 3.0},
        [None, ".5", "5.", "1e3", "NaN", "1,5"],
    ),
    finite_number: (
        "string",
        {".5": 0.5, "5.": 5.0, "1e3": 1000.0},
        [None, "NaN", "Infinity", "1e999", "12d", "1,5"],
    ),
    visa_category: (
        "double",
        {
            1.0: "Business",
            2.0: "Pleasure",
            3.0: "Student",
            9.0: "Student",
            None: "Student",
        },
        [],
    ),
    is_defaulted_visa: ("double", {1.0: False, 3.0: False, 1.5: True, None: True}, []),
    age_band: ("int", {0: 0, 9: 0, 10: 10, 79: 70, 80: 80, 120: 80}, [None, -1, 121]),
    tidy_code: ("string", {" qv ": "QV", "ß": "ß", "\tqv": "\tQV"}, [None]),
}


@pytest.mark.parametrize("function", CASES)
def test_function_returns_expected_values(spark, function):
    data_type, expected_outputs, invalid_inputs = CASES[function]
    expected = expected_outputs | dict.fromkeys(invalid_inputs)
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {data_type}"
    )
    assert (
        dict(input_df.select("value", function(F.col("value"))).collect()) == expected
    )


def test_content_key_distinguishes_null_positions(spark):
    pairs_df = spark.createDataFrame([(1, None), (None, 1)], "a int, b int")
    expected = sorted(hashlib.sha256(text).hexdigest() for text in (b"1|~", b"~|1"))
    assert (
        values(pairs_df.select(content_key(["a", "b"]).alias("key")), "key") == expected
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.dates(date(1899, 1, 1), date(2101, 1, 1)), st.integers(0, 45_000))
def test_days_per_month_in_date_range_match_brute_force(spark, start, num_days):
    month = F.col("id").cast("int")
    end = start + timedelta(num_days)
    days = days_of_month_before(month, F.lit(end)) - days_of_month_before(
        month, F.lit(start)
    )
    expected = Counter((start + timedelta(offset)).month for offset in range(num_days))
    assert rows(spark.range(1, 13).withColumn("days", days)) == [
        (month_num, expected[month_num]) for month_num in range(1, 13)
    ]
