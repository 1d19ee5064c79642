"""Base class for streaming jobs with checkpointing, idempotent micro-batch writes and a persisted result."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming query and the tables it maintains.

    The checkpoint and tables are stored under ``root``, which must be on shared storage. A job restarted
    with the same root resumes from its checkpoint without losing or duplicating rows.
    """

    needs_whole_deliveries = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Parse, filter and project the stream into the input for ``apply_batch``."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows.

        Implementations must be idempotent, because Spark retries the same batch after a failure.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the persisted result as of the last completed batch."""

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="1 minute"``."""
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all files that have landed since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
