"""Full load of the states, temperature and fact tables, followed by the quality gates, in one Spark application.

The order matters: the temperature dimension looks up its state codes in the stored states dimension,
and the fact table is filtered to addresses in those states.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.operators import dimensions
from visitmart.operators.dimensions import DEFAULT_SCOPE, STATE_MONTH_KEY, Scope
from visitmart.operators.visits import STATE_PERIOD_KEY, build_visits
from visitmart.plans.fact import overwrite_fact
from visitmart.plans.gates import require_non_empty
from visitmart.plans.incremental import loaded_files
from visitmart.plans.star import StoredStar
from visitmart.sizing import scaled_parallelism
from visitmart.sources import files
from visitmart.sources.inputs import Sources
from visitmart.sources.schemas import INT, LONG, TEXT, schema_of
from visitmart.sources.tables import Table
from visitmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FINISHED_STEPS_SCHEMA = schema_of(
    step_no=INT, step=TEXT, finished_in_attempt=INT, row_count=LONG
)


def load_states(
    cities: DataFrame, warehouse: Warehouse, scope: Scope = DEFAULT_SCOPE
) -> None:
    """Build and overwrite the states dimension."""
    warehouse.states.replace(dimensions.build_states(cities, scope))


def load_temperature(
    readings: DataFrame, warehouse: Warehouse, scope: Scope = DEFAULT_SCOPE
) -> None:
    """Build and overwrite the temperature dimension, using state codes from the stored states dimension."""
    warehouse.temperature.replace(
        dimensions.build_temperature(readings, warehouse.states.read(), scope)
    )


def load_fact(
    records: DataFrame, warehouse: Warehouse, record_estimate: int | None = None
) -> None:
    """Overwrite the fact table with visits to the states in the stored states dimension.

    Parallelism scales with the record count. Pass ``record_estimate`` if counting would require parsing the input.
    """
    with scaled_parallelism(
        records.sparkSession,
        records.count() if record_estimate is None else record_estimate,
    ):
        overwrite_fact(warehouse.fact, build_visits(records, warehouse.states.read()))


def load_deliveries(sources: Sources, warehouse: Warehouse) -> None:
    """Rebuild the fact table from all deliveries and mark them as loaded so incremental appends skip them."""
    # List deliveries before loading, so one that arrives mid-load is at worst read twice.
    deliveries = sources.deliveries
    load_fact(sources.fact_records, warehouse, sources.record_estimate)
    loaded_files(warehouse.fact).save(deliveries, "errorifexists")


@dataclass(frozen=True)
class Step:
    """An idempotent load step and the tables it writes or validates."""

    name: str
    run: Callable[[], None]
    tables: Sequence[Table]


def build_steps(
    sources: Sources, warehouse: Warehouse, scope: Scope = DEFAULT_SCOPE
) -> list[Step]:
    """Return the three steps that write the star schema, in dependency order."""
    states, temperature, fact = warehouse.tables
    return [
        Step(
            states.name, lambda: load_states(sources.cities, warehouse, scope), [states]
        ),
        Step(
            temperature.name,
            lambda: load_temperature(sources.readings, warehouse, scope),
            [temperature],
        ),
        Step(fact.name, lambda: load_deliveries(sources, warehouse), [fact]),
    ]


def load_steps(
    sources: Sources, warehouse: Warehouse, scope: Scope = DEFAULT_SCOPE
) -> list[Step]:
    """Return all steps of a full load: the three build steps followed by the two quality gates."""
    return [
        *build_steps(sources, warehouse, scope),
        Step(
            "dimension_gate",
            lambda: require_non_empty(warehouse.dimensions),
            warehouse.dimensions,
        ),
        Step(
            "fact_gate", lambda: require_non_empty([warehouse.fact]), [warehouse.fact]
        ),
    ]


def run_steps(steps: Sequence[Step]) -> None:
    """Run the steps in order, stopping at the first failure."""
    for step in steps:
        log.info("running step %s", step.name)
        step.run()


@dataclass(frozen=True)
class StepJournal:
    """Tracks the completed steps of a load in marker files that persist across application restarts."""

    spark: SparkSession
    folder: str

    def begin_attempt(self) -> int:
        """Record the start of a load attempt and return its 1-based attempt number."""
        attempt = (
            len(files.list_visible_names(self.spark, f"{self.folder}/attempts")) + 1
        )
        files.write_marker(self.spark, f"{self.folder}/attempts/{attempt}")
        return attempt

    def is_finished(self, step: Step) -> bool:
        """Return whether the step completed in any attempt."""
        return files.exists(self.spark, self._entry(step))

    def record(self, step_no: int, step: Step, attempt: int) -> None:
        """Mark a step as completed and record the total row count of its tables."""
        row_count = sum(table.read().count() for table in step.tables)
        entry = dict(
            zip(FINISHED_STEPS_SCHEMA.names, (step_no, step.name, attempt, row_count))
        )
        files.write_marker(self.spark, self._entry(step), json.dumps(entry))

    def read(self) -> DataFrame:
        """Return one row per completed step."""
        return self.spark.read.json(f"{self.folder}/steps", FINISHED_STEPS_SCHEMA)

    def _entry(self, step: Step) -> str:
        return f"{self.folder}/steps/{step.name}.json"


def open_journal(warehouse: Warehouse, run_id: str) -> StepJournal:
    """Return the step journal for ``run_id``, stored under the warehouse root."""
    return StepJournal(warehouse.spark, f"{warehouse.root}/journal/{run_id}")


def resume_load(steps: Sequence[Step], journal: StepJournal, retries: int = 1) -> None:
    """Start or resume a load, skipping steps that the journal marks as completed.

    A failed step is retried up to ``retries`` times before the load aborts. Each write overwrites its
    entire table, so a rerun leaves no partial output from an interrupted write.
    """
    attempt = journal.begin_attempt()
    for step_no, step in enumerate(steps, start=1):
        if journal.is_finished(step):
            log.info("skipping step %s, which is finished", step.name)
            continue
        log.info("running step %s in attempt %d", step.name, attempt)
        _run_with_retries(step, retries)
        journal.record(step_no, step, attempt)


def _run_with_retries(step: Step, retries: int) -> None:
    for _ in range(retries):
        try:
            return step.run()
        except Exception:
            log.warning("step %s failed and is tried again", step.name, exc_info=True)
    return step.run()


def load_summary(warehouse: Warehouse) -> DataFrame:
    """Summarise the loaded visits and days stayed per state and month, with population and temperature."""
    star = StoredStar(warehouse)
    return (
        star.visits.groupBy(*STATE_PERIOD_KEY)
        .agg(F.count("*").alias("visits"), F.sum("stayed_days").alias("stay_days"))
        .join(dimensions.state_populations(star.states), "state", "left")
        .join(dimensions.month_temperatures(star.temperature), STATE_MONTH_KEY, "left")
        .select(*STATE_PERIOD_KEY, "visits", "stay_days", "population", "temperature")
    )
