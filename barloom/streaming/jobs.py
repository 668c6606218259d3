"""Base classes that define the streaming job lifecycle.

Spark does not support row-based window functions on streams, and its keyed state would route all rows of a
hot symbol through one task. Most jobs therefore pass each micro-batch to the batch operators, along with the
saved state for its symbols. Batch N reads its tables as they were before N and appends to each at most once,
so retries are idempotent: a batch rerun after a crash sees the same input and produces the same result.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barloom.session import configure


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output in one ``folder`` on shared storage."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = configure(spark), folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output produced so far."""

    def late_rows(self) -> DataFrame | None:
        """Return rows that arrived too late to be fully processed, or None if the job does not track them."""
        return None

    def start(
        self, stream: DataFrame, trigger_seconds: float | None = None
    ) -> StreamingQuery:
        """Start the query with the given trigger interval. If omitted, process all available data and stop."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        if trigger_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{int(trigger_seconds * 1000)} milliseconds"
        ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data and block until the query terminates."""
        self.start(stream).awaitTermination()


class MicroBatchJob(StreamJob):
    """A streaming job that applies batch operators to each micro-batch via ``foreachBatch``."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)
