"""Streaming jobs that process landed JSON lines (``folder``, ``line_text``)."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitmart.functions.codes import AIR_MODE
from visitmart.operators.changes import merge_aggregates
from visitmart.operators.visits import VISIT_KEY, filter_eligible_records
from visitmart.plans.fact import append_new_visits
from visitmart.session import cached
from visitmart.sources import json_lines
from visitmart.sources.schemas import BOOLEAN, FACT_SCHEMA, LONG, TEXT, schema_of
from visitmart.sources.versions import LogTable, SnapshotTable
from visitmart.sources.warehouse import FactTable
from visitmart.streaming.job import StreamJob

DELIVERY_STATUS_SCHEMA = schema_of(
    folder=TEXT,
    line_count=LONG,
    blank_lines=LONG,
    bad_lines=LONG,
    usable_lines=LONG,
    passed=BOOLEAN,
)
BAD_LINES_SCHEMA = schema_of(folder=TEXT, status=TEXT, line_text=TEXT, batch=LONG)


class FactLoadJob(StreamJob):
    """Appends each visit to the fact table exactly once, even with late or duplicate deliveries.

    Visits are deduplicated against the fact table itself, so the stream is stateless, batch retries are
    idempotent, and the job can take over a table created by a batch load.
    """

    def __init__(
        self, spark: SparkSession, root: str, states: DataFrame, fact: FactTable
    ):
        super().__init__(spark, root)
        self.states = states
        self.fact = fact

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_eligible_records(
            json_lines.fact_records(stream_df), self.states
        ).select(*VISIT_KEY)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        append_new_visits(self.fact, batch_df)

    def result(self) -> DataFrame:
        return self.fact.read_or_empty().select(*FACT_SCHEMA.names)


class DeliveryValidationJob(StreamJob):
    """Tracks the validation status of each delivery folder and quarantines bad lines.

    A delivery passes if it has an air record with an address and its fraction of bad lines is at most
    ``max_bad_share``.
    """

    def __init__(self, spark: SparkSession, root: str, max_bad_share: float = 0.02):
        super().__init__(spark, root)
        self.max_bad_share = Fraction(max_bad_share).limit_denominator()
        self.verdicts = SnapshotTable(
            spark, f"{root}/delivery_status", DELIVERY_STATUS_SCHEMA
        )
        self.quarantine = LogTable(spark, f"{root}/quarantine", BAD_LINES_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_bad_line = ~F.col("status").isin("ok", "blank")
        return json_lines.classify_lines(stream_df).select(
            "folder",
            "status",
            is_bad_line.alias("bad"),
            ((F.col("i94mode") == AIR_MODE) & F.col("i94addr").isNotNull()).alias(
                "usable"
            ),
            F.when(is_bad_line, F.col("line_text")).alias("line_text"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.verdicts.is_committed(batch_id):
            return
        threshold = self.max_bad_share
        is_within_threshold = (
            F.col("bad_lines") * threshold.denominator
            <= F.col("line_count") * threshold.numerator
        )
        with cached(batch_df):
            self.quarantine.write(
                batch_df.filter("bad").withColumn(
                    "batch", F.lit(batch_id).cast("long")
                ),
                batch_id,
            )
            counts_df = batch_df.groupBy("folder").agg(
                F.count("*").alias("line_count"),
                F.count_if(F.col("status") == "blank").alias("blank_lines"),
                F.count_if("bad").alias("bad_lines"),
                F.count_if("usable").alias("usable_lines"),
            )
            totals_df = merge_aggregates(self.verdicts.read(), counts_df, ["folder"])
            self.verdicts.write(
                totals_df.withColumn(
                    "passed", (F.col("usable_lines") > 0) & is_within_threshold
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.verdicts.read()
