"""Rebuild the star schema using write-audit-publish, so readers never see a partial or invalid release.

Each run builds a warehouse in its own versioned folder. A single commit marker then publishes all three
tables atomically. If a run fails a quality gate or crashes, the last published release stays current.
"""

import json
import logging

from pyspark.sql import DataFrame

from visitmart.operators.dimensions import DEFAULT_SCOPE, Scope
from visitmart.plans.monthly import build_steps
from visitmart.sources import files
from visitmart.sources.inputs import Sources
from visitmart.sources.schemas import BOOLEAN, INT, LONG, TEXT, schema_of
from visitmart.sources.versions import VersionStore
from visitmart.sources.warehouse import PARTITION_BY_STATE, Warehouse, open_warehouse

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = schema_of(
    run_no=INT,
    dataset=TEXT,
    row_count=LONG,
    passed=BOOLEAN,
    published=BOOLEAN,
    visible_rows=LONG,
)


def build_and_publish(
    sources: Sources,
    releases: VersionStore,
    scope: Scope = DEFAULT_SCOPE,
    fact_layout: tuple[str, ...] = PARTITION_BY_STATE,
) -> bool:
    """Build a release and publish it if every table is non-empty. Return whether it was published."""
    run_no = releases.next_number()
    candidate = Warehouse(releases.spark, releases.folder(run_no), fact_layout)
    for step in build_steps(sources, candidate, scope):
        step.run()

    candidate_counts = _row_counts(candidate)
    empty_tables = [
        name for name, row_count in candidate_counts.items() if row_count == 0
    ]
    if empty_tables:
        log.error(
            "release %d is held back because these tables are empty: %s",
            run_no,
            ", ".join(empty_tables),
        )
    else:
        releases.commit(run_no)

    published_counts = _row_counts(open_warehouse(releases.spark, releases.root))
    entries = [
        (
            run_no,
            name,
            row_count,
            row_count > 0,
            not empty_tables,
            published_counts[name],
        )
        for name, row_count in candidate_counts.items()
    ]
    lines = "".join(
        json.dumps(dict(zip(RUN_LOG_SCHEMA.names, entry))) + "\n" for entry in entries
    )
    files.write_marker(releases.spark, f"{releases.root}/runs/{run_no}.json", lines)
    return not empty_tables


def read_run_log(releases: VersionStore) -> DataFrame:
    """Return the row count, quality gate result and row count visible to readers afterwards, per run and table."""
    return releases.spark.read.json(f"{releases.root}/runs", RUN_LOG_SCHEMA)


def _row_counts(warehouse: Warehouse) -> dict[str, int]:
    return {table.name: table.read_or_empty().count() for table in warehouse.tables}
