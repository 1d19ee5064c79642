"""Incremental aggregations over the stream of arrival records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitmart.functions.dates import month_number, sas_date
from visitmart.functions.measures import coalesce_zero, per_thousand
from visitmart.operators.changes import merge_aggregates
from visitmart.operators.dimensions import state_populations
from visitmart.operators.joins import broadcast_if_small
from visitmart.operators.visits import (
    STATE_PERIOD_KEY,
    VISIT_KEY,
    filter_air_arrivals,
    decode,
    filter_eligible_records,
    cast_integer_columns,
)
from visitmart.session import checkpoint_to_shared_folder
from visitmart.sources.schemas import (
    ARRIVAL_RECORDS_SCHEMA,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STORED_FACT_SCHEMA,
    TEXT,
    schema_of,
)
from visitmart.sources.versions import LogTable, SnapshotTable
from visitmart.streaming.job import StreamJob
from visitmart.streaming.sinks import write_new_rows

COUNTED_VISITS_SCHEMA = schema_of(
    **{name: STORED_FACT_SCHEMA[name].dataType for name in VISIT_KEY}, quarter=LONG
)
MONTHLY_TOTALS_SCHEMA = schema_of(
    state=TEXT,
    arrival_year=INT,
    arrival_month=INT,
    visits=LONG,
    avg_age=DOUBLE,
    last_arrival=DATE,
    age_sum=LONG,
    known_ages=LONG,
)
COUNTED_RECORDS_SCHEMA = schema_of(
    cicid=LONG, state=TEXT, arrival_date=DATE, quarter=DATE
)
WEEKLY_RECORDS_SCHEMA = schema_of(state=TEXT, week_start=DATE, records=LONG)
DAILY_RECORDS_SCHEMA = schema_of(
    arrival_date=DATE, on_time_records=LONG, late_records=LONG, closed=BOOLEAN
)
SEEN_DELIVERIES_SCHEMA = schema_of(
    source_file=TEXT, first_batch=LONG, last_arrival=DATE
)


class MonthlyTotalsJob(StreamJob):
    """Maintains visit count, mean age and latest arrival per state and month. Late records update their arrival month."""

    def __init__(self, spark: SparkSession, root: str, states: DataFrame):
        super().__init__(spark, root)
        self.states = states
        self.counted = LogTable(
            spark,
            f"{root}/counted_visits",
            COUNTED_VISITS_SCHEMA,
            ("quarter",),
            ("arrival_day",),
        )
        self.totals = SnapshotTable(
            spark, f"{root}/monthly_totals", MONTHLY_TOTALS_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        quarter = F.ceil(
            month_number(F.col("arrival_year"), F.col("arrival_month")) / 3
        )
        return filter_eligible_records(stream_df, self.states).select(
            *VISIT_KEY, coalesce_zero(quarter).alias("quarter")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.totals.is_committed(batch_id):
            return
        batch_totals_df = (
            cast_integer_columns(
                decode(write_new_rows(self.counted, batch_df, batch_id))
            )
            .groupBy(*STATE_PERIOD_KEY)
            .agg(
                F.count("*").alias("visits"),
                F.sum("age").alias("age_sum"),
                F.count("age").alias("known_ages"),
                F.max("arrival_date").alias("last_arrival"),
            )
        )
        totals_df = merge_aggregates(
            self.totals.read(),
            batch_totals_df,
            STATE_PERIOD_KEY,
            maxima=["last_arrival"],
        )
        self.totals.write(
            totals_df.withColumn("avg_age", F.try_divide("age_sum", "known_ages")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.totals.read().drop("age_sum", "known_ages")


class WeeklyTrafficJob(StreamJob):
    """Counts air records per state over a seven-day window that slides daily. Redelivered records are deduplicated."""

    def __init__(self, spark: SparkSession, root: str, states: DataFrame):
        super().__init__(spark, root)
        self.states = states
        self.counted = LogTable(
            spark,
            f"{root}/counted_records",
            COUNTED_RECORDS_SCHEMA,
            ("quarter",),
            ("arrival_date",),
        )
        self.weeks = SnapshotTable(
            spark, f"{root}/weekly_records", WEEKLY_RECORDS_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_eligible_records(stream_df, self.states)
            .select(
                "cicid", "state", sas_date(F.col("arrival_day")).alias("arrival_date")
            )
            .withColumn("quarter", F.trunc("arrival_date", "quarter"))
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.weeks.is_committed(batch_id):
            return
        # Aggregate by day before exploding into seven windows, to avoid replicating individual records.
        week_starts = F.sequence(F.date_sub("arrival_date", 6), "arrival_date")
        batch_totals_df = (
            write_new_rows(self.counted, batch_df, batch_id)
            .groupBy("state", "arrival_date")
            .agg(F.count("*").alias("records"))
            .select("state", F.explode(week_starts).alias("week_start"), "records")
        )
        self.weeks.write(
            merge_aggregates(
                self.weeks.read(), batch_totals_df, ["state", "week_start"]
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return (
            self.weeks.read()
            .join(state_populations(self.states), "state", "left")
            .select(
                *WEEKLY_RECORDS_SCHEMA.names,
                per_thousand("records", "population").alias("records_per_1000"),
            )
        )


class DailyCloseJob(StreamJob):
    """Finalizes daily air record counts after ``grace_days`` and routes late records to a separate table.

    A record is late if its arrival date is more than ``grace_days`` before the latest arrival in any earlier delivery.
    Spark's built-in watermark is unsuitable: it advances per batch rather than per delivery, and it drops late rows.
    Deliveries are ordered by the batch in which they first land, then by name.
    """

    needs_whole_deliveries = True

    def __init__(self, spark: SparkSession, root: str, grace_days: int = 14):
        super().__init__(spark, root)
        self.grace_days = grace_days
        self.days = SnapshotTable(spark, f"{root}/daily_records", DAILY_RECORDS_SCHEMA)
        self.deliveries = SnapshotTable(
            spark, f"{root}/seen_deliveries", SEEN_DELIVERIES_SCHEMA
        )
        self.late_records = LogTable(
            spark, f"{root}/late_records", ARRIVAL_RECORDS_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("arrival_date", sas_date(F.col("arrdate")))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.days.is_committed(batch_id):
            return
        counts_df = checkpoint_to_shared_folder(
            batch_df.groupBy("source_file", "arrival_date", "i94mode").count()
        )
        deliveries_df = self._note_deliveries(counts_df, batch_id)
        preceding_window = Window.orderBy("first_batch", "source_file").rowsBetween(
            Window.unboundedPreceding, -1
        )
        watermarks_df = broadcast_if_small(
            deliveries_df.select(
                "source_file",
                F.max("last_arrival").over(preceding_window).alias("mark"),
            )
        )
        is_late = F.datediff("mark", "arrival_date") > self.grace_days

        self.late_records.write(
            filter_air_arrivals(batch_df)
            .join(watermarks_df, "source_file")
            .filter(is_late),
            batch_id,
        )
        batch_totals_df = (
            filter_air_arrivals(counts_df)
            .join(watermarks_df, "source_file")
            .select(
                "arrival_date",
                F.when(is_late, 0).otherwise(F.col("count")).alias("on_time_records"),
                F.when(is_late, F.col("count")).otherwise(0).alias("late_records"),
            )
        )
        is_closed = (
            F.datediff(
                deliveries_df.agg(F.max("last_arrival")).scalar(), "arrival_date"
            )
            > self.grace_days
        )
        self.days.write(
            merge_aggregates(
                self.days.read(), batch_totals_df, ["arrival_date"]
            ).withColumn("closed", is_closed),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.days.read()

    def _note_deliveries(self, counts_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert each delivery's first batch ID and latest arrival date, and return one row per delivery seen so far."""
        self.deliveries.write(
            self.deliveries.read()
            .union(counts_df.select("source_file", F.lit(batch_id), "arrival_date"))
            .groupBy("source_file")
            .agg(
                F.min("first_batch").alias("first_batch"),
                F.max("last_arrival").alias("last_arrival"),
            )
        )
        return self.deliveries.read()
