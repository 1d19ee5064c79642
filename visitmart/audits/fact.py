"""Fact table audits: dropped records, rule violations, and visit counts compared with admission counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitmart.functions.codes import (
    AIR_MODE,
    GENDERS,
    MAX_AGE,
    MAX_STAY_DAYS,
    is_defaulted_visa,
    tidy_code,
)
from visitmart.functions.keys import any_of
from visitmart.functions.measures import coalesce_zero
from visitmart.operators.dimensions import state_codes
from visitmart.operators.joins import broadcast_if_small
from visitmart.operators.visits import (
    PERIOD_KEY,
    STATE_PERIOD_KEY,
    VISIT_KEY,
    VISIT_VALUE_COLUMNS,
    filter_air_arrivals,
    filter_eligible_records,
    visits_with_first_file,
)


def reconcile_row_counts(records: DataFrame, states: DataFrame) -> DataFrame:
    """Count the records dropped for each reason and the new visits loaded, per delivery."""
    is_air = F.col("i94mode").eqNullSafe(AIR_MODE)
    has_address = F.col("i94addr").isNotNull()
    is_known_state = F.col("state").isNotNull()
    reason_counts = (
        records.join(
            broadcast_if_small(state_codes(states)),
            F.col("i94addr") == F.col("state"),
            "left",
        )
        .groupBy("source_file")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~is_air).alias("not_air"),
            F.count_if(is_air & ~has_address).alias("no_state"),
            F.count_if(is_air & has_address & ~is_known_state).alias("unknown_state"),
            F.count_if(is_air & is_known_state).alias("eligible"),
        )
    )
    new_visit_counts = (
        visits_with_first_file(filter_eligible_records(records, states))
        .groupBy(F.col("first_file").alias("source_file"))
        .agg(F.count("*").alias("firsts"))
    )
    return (
        reason_counts.join(new_visit_counts, "source_file", "left")
        .withColumns(
            {
                "duplicates": F.col("eligible") - coalesce_zero("firsts"),
                "loaded": coalesce_zero("firsts"),
            }
        )
        .drop("eligible", "firsts")
    )


def plausibility_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. Nulls violate only the visa rule."""
    stay = F.col("stayed_days")
    arrival = F.col("arrival_date")
    return {
        "negative_stay": stay < 0,
        "stay_over_year": stay > MAX_STAY_DAYS,
        "bad_age": ~F.col("age").between(0, MAX_AGE),
        "period_mismatch": (F.year(arrival) != F.col("arrival_year"))
        | (F.month(arrival) != F.col("arrival_month")),
        "defaulted_visa": is_defaulted_visa(F.col("visa_code")),
        "bad_gender": ~F.col("gender").isin(*GENDERS),
    }


def find_rule_violations(visits: DataFrame) -> DataFrame:
    """Return one row per visit and violated ``rule``."""
    rules = plausibility_rules()
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    # The explicit filter is pushed down below the deduplication, so valid records are dropped before it.
    return visits.filter(any_of(rules.values())).select(
        *VISIT_VALUE_COLUMNS, F.explode(violated_rules).alias("rule")
    )


def count_rule_violations(visits: DataFrame) -> DataFrame:
    """Count total visits and violations per reporting month and rule, including zero counts."""
    rules = plausibility_rules()
    return (
        visits.groupBy(*PERIOD_KEY)
        .agg(
            F.count("*").alias("visits"),
            *(F.count_if(condition).alias(rule) for rule, condition in rules.items())
        )
        .unpivot([*PERIOD_KEY, "visits"], list(rules), "rule", "violations")
        .select(*PERIOD_KEY, "rule", "visits", "violations")
    )


def find_unknown_addresses(records: DataFrame, states: DataFrame) -> DataFrame:
    """Find the unknown address codes that exclude air records from the fact table.

    ``repaired_code`` is the valid code that trimming and upper-casing would give, if there is one.
    """
    valid_codes = broadcast_if_small(state_codes(states))
    address = F.col("i94addr")
    return (
        filter_air_arrivals(records)
        .filter(address.isNotNull())
        .join(valid_codes, address == F.col("state"), "left_anti")
        .groupBy("i94addr")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("admnum").alias("admissions"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .join(valid_codes, tidy_code(address) == F.col("state"), "left")
        .withColumnRenamed("state", "repaired_code")
    )


def reconcile_visits_with_admissions(
    records: DataFrame, states: DataFrame
) -> DataFrame:
    """Compare visit and admission counts per state and month, and count both causes of the difference.

    Travellers who match on all eight values are deduplicated into one visit. A follow-up record that
    changes a value splits one admission into two visits.
    """
    links = (
        filter_eligible_records(records, states)
        .groupBy(*VISIT_KEY, "admnum")
        .agg(F.count("*").alias("records"))
    )
    # Each link is a visit-admission pair. Grouping sets count them per visit and per admission in one pass.
    grouped_links = (
        links.withColumn("numbered", F.col("admnum").isNotNull())
        .groupingSets([VISIT_KEY, [*STATE_PERIOD_KEY, "admnum"]], *VISIT_KEY, "admnum")
        .agg(
            (F.grouping("admnum") == 1).alias("is_visit"),
            F.count_if("numbered").alias("links"),
            F.sum("records").alias("records"),
        )
    )
    is_visit = F.col("is_visit")
    link_count = F.col("links")
    return (
        grouped_links.groupBy(
            "state", *(F.col(name).try_cast("int").alias(name) for name in PERIOD_KEY)
        )
        .agg(
            F.sum(F.when(is_visit, F.col("records"))).alias("records"),
            F.count_if(is_visit).alias("visits"),
            F.count_if(~is_visit & (link_count > 0)).alias("admissions"),
            F.count_if(is_visit & (link_count > 1)).alias("merged_visits"),
            F.count_if(~is_visit & (link_count > 1)).alias("split_admissions"),
        )
        .withColumn("visits_per_admission", F.try_divide("visits", "admissions"))
    )
