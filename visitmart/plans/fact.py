"""Fact table writes: full overwrite, monthly reload, and incremental append and delete.

``person_id`` is the surrogate key of a visit. A 64-bit hash would collide across billions of rows, so each
write task generates its own IDs, starting above the current maximum. IDs are assigned after the last
shuffle, so a retried task assigns the same range to the same rows, and IDs stay unique.
"""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.functions.keys import all_of
from visitmart.operators.changes import prefilter_by_keys, find_new_keys
from visitmart.operators.joins import collect_if_small
from visitmart.operators.visits import PERIOD_KEY, VISIT_KEY, VISIT_KEY_BY_DAY, decode
from visitmart.session import cached, default_settings
from visitmart.sources import files
from visitmart.sources.schemas import FACT_SCHEMA
from visitmart.sources.swaps import recover_pending_swap, swap_partitions
from visitmart.sources.tables import as_partition_value
from visitmart.sources.warehouse import FactTable

MAX_PRUNING_PERIODS = 120
# These settings let Spark get a column's maximum from the Parquet footers without scanning any rows.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def overwrite_fact(fact: FactTable, visits: DataFrame) -> None:
    """Overwrite the fact table with ``visits``."""
    fact.save(_assign_person_ids(fact, visits, first_id=0), "overwrite")


def append_new_visits(fact: FactTable, eligible_records: DataFrame) -> None:
    """Append the visits in ``eligible_records`` that are not in the fact table yet. Existing rows never change.

    Only partitions for the incoming months are listed, and only the incoming days are compared. Deduplicating
    against the table itself makes this idempotent and safe to retry after a partial write. If the records
    have a ``first_file`` column, each visit is stored with its minimum value.
    """
    recover_pending_swap(fact)
    incoming = eligible_records.select(
        *(
            name
            for name in [*VISIT_KEY, "first_file"]
            if name in eligible_records.columns
        )
    )
    with cached(incoming):
        periods = _period_filters(incoming)
        existing = fact.read_or_empty(**periods)
        if fact.exists():
            existing = prefilter_by_keys(
                existing, incoming, VISIT_KEY, [*PERIOD_KEY, "arrival_day"]
            )
        with _allocate_ids(fact, periods) as first_id:
            fact.save(
                _assign_person_ids(
                    fact,
                    decode(find_new_keys(incoming, existing, VISIT_KEY_BY_DAY)),
                    first_id,
                ),
                "append",
            )


def reload_month(fact: FactTable, visits: DataFrame, year: int, month: int) -> None:
    """Replace one reporting month with the matching rows of ``visits``. All other rows and their IDs are preserved.

    If a partition holds the same month of several years, the other years are carried over. Partitions are
    swapped only after every task has finished, and any left empty are removed.
    """
    recover_pending_swap(fact)
    period = {name: [float(value)] for name, value in zip(PERIOD_KEY, (year, month))}
    in_month = all_of(
        F.col(name).eqNullSafe(value) for name, (value,) in period.items()
    )
    partition_dirs = fact.partitions(**period).values()
    rows = visits.filter(in_month).unionByName(
        fact.read_folders(partition_dirs).filter(~in_month), allowMissingColumns=True
    )
    with _allocate_ids(fact, period) as first_id:
        swap_partitions(fact, partition_dirs, _assign_person_ids(fact, rows, first_id))


def delete_visits(fact: FactTable, to_delete: DataFrame) -> None:
    """Delete the stored rows given in ``to_delete``. Only the affected partitions are rewritten."""
    affected_partitions = {
        tuple(map(as_partition_value, row))
        for row in to_delete.select(*fact.partition_by).distinct().collect()
    }
    if not affected_partitions:
        return
    dirs_by_partition = fact.partitions(
        **dict(zip(fact.partition_by, zip(*affected_partitions)))
    )
    partition_dirs = [dirs_by_partition[values] for values in affected_partitions]
    # Force a sort-merge join: increasing IDs compress so well that Spark would try to broadcast millions of them.
    remaining = fact.read_folders(partition_dirs).join(
        to_delete.select("person_id").hint("merge"), "person_id", "left_anti"
    )
    swap_partitions(fact, partition_dirs, in_file_order(fact, fact.gather(remaining)))


def lookup_visits(
    fact: FactTable, states: Collection[str], months: Collection[int] | None = None
) -> DataFrame:
    """Read visits for ``states``, optionally limited to calendar ``months`` of any year. Other partitions are pruned."""
    month_filter = (
        {} if months is None else {"arrival_month": [float(month) for month in months]}
    )
    return fact.read(state=states, **month_filter).select(*FACT_SCHEMA.names)


def in_file_order(fact: FactTable, visits: DataFrame) -> DataFrame:
    """Sort each task's visits by partition columns and then by date, so that date range queries skip row groups."""
    return visits.sortWithinPartitions(*fact.partition_by, "arrival_day")


def _period_filters(df: DataFrame) -> dict[str, set]:
    """Return the years and months in ``df`` as filters for a table's ``read``, or no filters if there are too many."""
    periods = collect_if_small(df.select(*PERIOD_KEY).distinct(), MAX_PRUNING_PERIODS)
    return (
        {}
        if periods is None
        else {name: {period[name] for period in periods} for name in PERIOD_KEY}
    )


@contextmanager
def _allocate_ids(fact: FactTable, periods: Mapping[str, Collection]) -> Iterator[int]:
    """Yield the first available ID for the visits that the ``with`` block writes to ``periods``.

    A marker file in the table directory caches the next ID to avoid opening every data file. The marker is
    cleared while the block runs, so after a failure the ID is recomputed from the data files.
    """

    def compute_next_id(**filters: Collection) -> int:
        with default_settings(fact.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
            existing = (
                fact.read_folders(fact.partitions(**filters).values())
                if filters
                else fact.read_or_empty()
            )
            (max_id,) = existing.agg(F.max("person_id")).first()
        return 0 if max_id is None else max_id + 1

    marker_path = f"{fact.path}/_loads/next_id"
    first_id = int(files.read_marker_file(fact.spark, marker_path) or compute_next_id())
    files.write_marker_file(fact.spark, marker_path, "")
    yield first_id
    files.write_marker_file(
        fact.spark, marker_path, str(max(first_id, compute_next_id(**periods)))
    )


def _assign_person_ids(fact: FactTable, visits: DataFrame, first_id: int) -> DataFrame:
    person_id = F.monotonically_increasing_id() + first_id
    if "person_id" in visits.columns:
        person_id = F.coalesce("person_id", person_id)
    return in_file_order(fact, fact.gather(visits)).withColumn("person_id", person_id)
