"""In-place updates to a stored star schema without a full rebuild: delivery retraction and census rollover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitmart.operators.changes import prefilter_by_keys, find_new_keys
from visitmart.operators.dimensions import (
    DEFAULT_SCOPE,
    Scope,
    build_states,
    state_codes,
    with_state_codes,
)
from visitmart.operators.joins import filter_by_membership
from visitmart.operators.visits import (
    PERIOD_KEY,
    VISIT_KEY,
    count_visits,
    filter_eligible_records,
)
from visitmart.plans.fact import append_new_visits, delete_visits
from visitmart.plans.incremental import (
    loaded_files,
    withdrawn_files,
    exclude_retracted_deliveries,
)
from visitmart.session import checkpoint_to_shared_folder
from visitmart.sources.swaps import recover_pending_swap, swap_partitions
from visitmart.sources.tables import create_small_df
from visitmart.sources.warehouse import Warehouse


def retract_delivery(records: DataFrame, warehouse: Warehouse, delivery: str) -> None:
    """Delete the visits that appear only in ``delivery``, preserving all other visits and their IDs.

    ``records`` must still include the delivery. It is marked as retracted, so later retractions do not count it as a
    source of shared visits, and appends and reloads skip it. An unknown or already retracted delivery is a no-op.
    """
    fact = warehouse.fact
    is_in_delivery = F.col("source_file") == delivery
    prefilter_columns = [*PERIOD_KEY, "arrival_day"]
    recover_pending_swap(fact)
    if records.filter(is_in_delivery).isEmpty():
        return
    for tracking_table in (withdrawn_files(fact), loaded_files(fact)):
        entry = create_small_df(fact.spark, [(delivery,)], tracking_table.schema)
        tracking_table.save(
            find_new_keys(entry, tracking_table.read_or_empty(), ["source_file"]),
            "append",
        )

    eligible_records = filter_eligible_records(records, warehouse.states.read())
    delivery_keys = checkpoint_to_shared_folder(
        eligible_records.filter(is_in_delivery).select(*VISIT_KEY).distinct()
    )
    active_records = prefilter_by_keys(
        exclude_retracted_deliveries(eligible_records, fact),
        delivery_keys,
        VISIT_KEY,
        prefilter_columns,
    )
    keys_to_delete = checkpoint_to_shared_folder(
        find_new_keys(delivery_keys, active_records, VISIT_KEY)
    )
    candidate_visits = prefilter_by_keys(
        fact.read(), keys_to_delete, VISIT_KEY, prefilter_columns
    ).withColumn("visit", F.struct(*VISIT_KEY))
    delete_visits(
        fact,
        candidate_visits.join(
            keys_to_delete.select(F.struct(*VISIT_KEY).alias("visit")),
            "visit",
            "left_semi",
        ),
    )


def roll_over_census(
    cities: DataFrame,
    records: DataFrame,
    warehouse: Warehouse,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Apply the census in ``cities`` and return each state's ``change`` with its row counts before and after.

    Visits are backfilled from all ``records`` for added states and deleted for removed states, and the temperature
    dimension's state codes are reassigned. If the fact table is partitioned by state, other states' files are not
    rewritten. The states dimension is overwritten last, so a failed rollover is safe to rerun.
    """
    fact = warehouse.fact
    temperature = warehouse.temperature
    recover_pending_swap(fact)
    recover_pending_swap(temperature)
    counts_before = checkpoint_to_shared_folder(
        _row_counts_by_state(warehouse, "before")
    )
    old_states = warehouse.states.read()
    new_states = checkpoint_to_shared_folder(build_states(cities, scope))

    added_states = new_states.join(old_states, "state_code", "left_anti")
    removed_states = old_states.join(new_states, "state_code", "left_anti")
    append_new_visits(
        fact,
        filter_eligible_records(
            exclude_retracted_deliveries(records, fact), added_states
        ),
    )
    delete_visits(fact, filter_by_membership(fact.read(), state_codes(removed_states)))
    updated_readings = _reassign_state_codes(temperature.read(), new_states)
    swap_partitions(
        temperature,
        temperature.partitions().values(),
        temperature.gather(updated_readings),
    )
    warehouse.states.replace(new_states)

    change_type = (
        F.when(F.isnull("visits_before"), "added")
        .when(F.isnull("visits_after"), "removed")
        .otherwise("kept")
    )
    count_columns = [
        f"{metric}_{suffix}"
        for metric in ("visits", "readings")
        for suffix in ("before", "after")
    ]
    joined_counts = counts_before.join(
        _row_counts_by_state(warehouse, "after"), "state", "full"
    )
    return joined_counts.select(
        "state", change_type.alias("change"), *count_columns
    ).fillna(0, count_columns)


def _reassign_state_codes(temperature: DataFrame, states: DataFrame) -> DataFrame:
    """Replace the state codes of the stored readings with those from ``states``.

    Readings are duplicated per code when a state name has several codes, so only the lowest code's rows are used.
    """
    min_state_code = F.min("state_code").over(Window.partitionBy("State"))
    deduplicated = temperature.withColumn(
        "counts", F.col("state_code").eqNullSafe(min_state_code)
    ).filter("counts")
    readings = deduplicated.drop("state_code").withColumnRenamed("State", "state_name")
    return with_state_codes(readings, states).withColumnRenamed("state_name", "State")


def _row_counts_by_state(warehouse: Warehouse, suffix: str) -> DataFrame:
    """Count the stored visits and readings for each state code in the states dimension."""
    reading_counts = (
        warehouse.temperature.read().groupBy(F.col("state_code").alias("state")).count()
    )
    return (
        state_codes(warehouse.states.read())
        .dropna()
        .join(count_visits(warehouse.fact.read(), "state"), "state", "left")
        .join(reading_counts, "state", "left")
        .fillna(0)
        .toDF("state", f"visits_{suffix}", f"readings_{suffix}")
    )
