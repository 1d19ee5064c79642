"""Streaming jobs that track admissions from arrival to departure."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitmart.functions.dates import filing_date, sas_date
from visitmart.operators.changes import prefilter_by_keys
from visitmart.sources.schemas import BOOLEAN, DATE, INT, LONG, TEXT, schema_of
from visitmart.sources.versions import LogTable
from visitmart.streaming.job import StreamJob
from visitmart.streaming.sinks import write_new_rows

STAYS_SCHEMA = schema_of(
    admnum=LONG,
    arrival_date=DATE,
    source_file=TEXT,
    cicid=LONG,
    state=TEXT,
    closed=BOOLEAN,
)
FILINGS_SCHEMA = schema_of(
    admnum=LONG, filed_on=DATE, closes=BOOLEAN, day=DATE, span=LONG
)
MATCHES_SCHEMA = schema_of(
    admnum=LONG, opened_on=DATE, closed_on=DATE, stayed_days=INT, span=LONG
)
CLOSING_DAYS_PER_SALT = 4


def _aggregate_by_admission(stays: DataFrame) -> DataFrame:
    """Return one ``STAYS_SCHEMA`` row per admission: earliest arrival, latest record and whether any record closed it."""
    return (
        stays.groupBy("admnum")
        .agg(
            F.min("arrival_date").alias("arrival_date"),
            F.max(F.struct("source_file", "cicid", "state")).alias("latest"),
            F.bool_or("closed").alias("closed"),
        )
        .select("admnum", "arrival_date", "latest.*", "closed")
    )


class OpenStaysJob(StreamJob):
    """Tracks admissions with no reported departure.

    Each batch writes partial aggregates for its own admissions only. Closed admissions are retained, so a departure
    closes an admission permanently, even if it is received before the arrival or retracted by a later record.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: date):
        super().__init__(spark, root)
        self.as_of = as_of
        self.stays = LogTable(
            spark,
            f"{root}/stays",
            STAYS_SCHEMA,
            sort_by=("admnum",),
            combine=_aggregate_by_admission,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("admnum").isNotNull()).select(
            "admnum",
            sas_date(F.col("arrdate")).alias("arrival_date"),
            "source_file",
            "cicid",
            F.col("i94addr").alias("state"),
            F.col("depdate").isNotNull().alias("closed"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stays.write(_aggregate_by_admission(batch_df), batch_id)

    def result(self) -> DataFrame:
        days_open = F.datediff(F.lit(self.as_of), "arrival_date").alias("days_open")
        return (
            self.stays.read()
            .filter(~F.col("closed"))
            .select("admnum", "arrival_date", "state", days_open)
        )


class DepartureMatchJob(StreamJob):
    """Matches filings without a departure to the departures filed for the same admission within ``max_days``.

    Filings may arrive out of order, and each match is written once. Filing dates are grouped into time buckets
    (``span``). A departure is stored in its own bucket and an open filing in the one or two buckets that its
    match window overlaps, so a batch joins only the affected buckets.

    New departures are joined to all open filings, and existing departures to new open filings, so no pair is joined
    twice. Placeholder admission numbers can cause heavy skew, so filings are pre-aggregated by filing date and
    admission numbers with many departure filing dates are salted.
    """

    def __init__(self, spark: SparkSession, root: str, max_days: int = 90):
        super().__init__(spark, root)
        self.max_days = max_days
        self.filings = LogTable(spark, f"{root}/filings", FILINGS_SCHEMA, ("span",))
        self.matches = LogTable(spark, f"{root}/matches", MATCHES_SCHEMA, ("span",))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        filed_on = F.col("filed_on")
        window_end = F.when(F.col("closes"), filed_on).otherwise(
            F.date_add(filed_on, self.max_days)
        )
        return (
            stream_df.select(
                "admnum",
                filing_date(F.col("dtadfile")).alias("filed_on"),
                F.col("depdate").isNotNull().alias("closes"),
                sas_date(F.coalesce("depdate", "arrdate")).alias("day"),
            ).filter(F.col("admnum").isNotNull())
            # Records with a null filing date have no time bucket, so explode drops them.
            .withColumn(
                "span",
                F.explode(F.sequence(self._span(filed_on), self._span(window_end))),
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = write_new_rows(self.filings, batch_df, batch_id)
        existing_df = prefilter_by_keys(
            self.filings.entries(before=batch_id), new_df, ["admnum", "span"], ["span"]
        )
        is_departure = F.col("closes")
        matches_df = self.match(new_df.union(existing_df.filter(~is_departure))).union(
            self.match(
                existing_df.filter(is_departure).union(new_df.filter(~is_departure))
            )
        )
        write_new_rows(self.matches, matches_df, batch_id)

    def match(self, filings_df: DataFrame) -> DataFrame:
        """Return the distinct matches among prepared filings."""
        closing_day_count = F.count_if("closes").over(
            Window.partitionBy("admnum", "span")
        )
        daily_filings_df = (
            filings_df.groupBy("admnum", "span", "closes", "filed_on")
            .agg(F.collect_set("day").alias("days"))
            .withColumn("salts", F.ceil(closing_day_count / CLOSING_DAYS_PER_SALT))
            .filter(F.col("salts") > 0)
        )
        salt = F.pmod(F.unix_date("filed_on"), "salts")
        all_salts = F.sequence(F.lit(0), F.col("salts") - 1)
        departures_df = daily_filings_df.filter("closes").select(
            "admnum", "span", salt, "filed_on", "days"
        )
        open_filings_df = daily_filings_df.filter("NOT closes").select(
            "admnum", "span", F.explode(all_salts), "filed_on", "days"
        )

        def merge_stay_durations(stays: Column, departure: Column) -> Column:
            return F.array_union(
                stays,
                F.transform("arrivals", lambda arrival: F.datediff(departure, arrival)),
            )

        join_keys = ["admnum", "span", "salt"]
        stay_durations = F.aggregate(
            "departures", F.array().cast("array<int>"), merge_stay_durations
        )
        # The aggregated rows are few but expensive. Set the partition count so AQE does not coalesce them into one task.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            departures_df.toDF(*join_keys, "closed_on", "departures")
            .repartition(num_partitions, *join_keys)
            .join(
                open_filings_df.toDF(*join_keys, "opened_on", "arrivals").hint("merge"),
                join_keys,
            )
            .filter(F.datediff("closed_on", "opened_on").between(0, self.max_days))
            .select(
                "admnum",
                "opened_on",
                "closed_on",
                F.explode(stay_durations).alias("stayed_days"),
                "span",
            )
        )

    def result(self) -> DataFrame:
        return self.matches.read().drop("span")

    def _span(self, date_col: Column) -> Column:
        return F.floor(F.unix_date(date_col) / (self.max_days + 1))
