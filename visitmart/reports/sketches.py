"""Approximate aggregations using bounded-size sketches, for when an exact result is not worth the shuffle cost."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.operators.dimensions import STATE_MONTH_KEY
from visitmart.operators.visits import (
    STATE_PERIOD_KEY,
    filter_air_arrivals,
    filter_eligible_records,
    cast_integer_columns,
)

# 2^14 registers: at most 16 kB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# The quantile rank error is at most 1/2000 of the group size.
QUANTILE_ACCURACY = 2000
# A frequent-items sketch tracking n items overcounts by at most (this factor / n) * total rows.
FREQUENT_ITEMS_ERROR = 2.625


def build_admission_sketches(records: DataFrame, states: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of air admission numbers per state and month."""
    return (
        cast_integer_columns(filter_eligible_records(records, states))
        .filter(F.col("admnum").isNotNull())
        .groupBy(*STATE_PERIOD_KEY)
        .agg(F.hll_sketch_agg("admnum", HLL_PRECISION).alias("sketch"))
    )


def estimate_distinct_admissions(sketches: DataFrame) -> DataFrame:
    """Estimate distinct admissions at the state-month, state-year, state and overall grains.

    Sketches are unioned rather than summed, so an admission recorded in multiple months or states counts once.
    """
    grain = F.lit(["month", "year", "state", "all"])[F.bit_count(F.grouping_id())]
    return (
        sketches.rollup(*STATE_PERIOD_KEY)
        .agg(
            grain.alias("grain"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("admissions"),
        )
        .select("grain", *STATE_PERIOD_KEY, "admissions")
    )


def stay_quantiles(visits: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of non-null stay lengths by state and calendar month."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "stayed_days", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        visits.filter(F.col("stayed_days").isNotNull())
        .groupBy(*STATE_MONTH_KEY)
        .agg(
            F.count("*").alias("known_stays"),
            *(
                quantiles[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def frequent_routes(
    records: DataFrame, inverse_support: int = 1000, merge_tasks: int = 256
) -> DataFrame:
    """Find (country, port, state) routes that account for at least ``1 / inverse_support`` of air records.

    Each task keeps one frequent-items sketch regardless of route cardinality. There are no false negatives,
    and the ``records`` column overcounts by at most 20% of the threshold. Sketches are merged in two stages,
    so the final task receives at most ``merge_tasks`` of them.
    """
    max_items_tracked = math.ceil(5 * inverse_support * FREQUENT_ITEMS_ERROR)
    # The sketch needs one string key per route. Length-prefix the port so codes containing the separator still decode.
    route_key = F.concat_ws(
        ":", "residence", F.length("i94port"), F.concat("i94port", "i94addr")
    )
    merged_sketch = (
        filter_air_arrivals(records)
        .withColumn("residence", F.col("i94res").try_cast("int"))
        .dropna(subset=["residence", "i94port", "i94addr"])
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(merge_tasks)))
        .agg(
            F.call_function(
                "approx_top_k_accumulate", route_key, F.lit(max_items_tracked)
            ).alias("sketch"),
            F.count("*").alias("records"),
        )
        # Without a grouping key, an empty partition would emit an empty partial aggregate that Spark cannot serialise.
        .groupBy(F.lit(True))
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
            ).alias("sketch"),
            F.sum("records").alias("total_records"),
        )
    )
    candidates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
    )
    residence, port_length, port_and_state = (
        F.split("item", ":", 3)[index] for index in range(3)
    )
    return (
        merged_sketch.select(F.inline(candidates), "total_records")
        .filter(F.col("count") * inverse_support >= F.col("total_records"))
        .select(
            residence.cast("int").alias("residence"),
            F.left(port_and_state, port_length.cast("int")).alias("port"),
            F.substr(port_and_state, port_length.cast("int") + 1).alias("state"),
            F.col("count").alias("records"),
            "total_records",
        )
    )
