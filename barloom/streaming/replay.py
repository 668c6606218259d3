"""Replay a stored table as a stream, to backfill a streaming job or test it on historical data."""

import math
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barloom.operators.pieces import BUCKET_COLUMN, with_range_buckets
from barloom.scratch import scratch_folder
from barloom.session import configure, parallelism
from barloom.sources.files import SharedPath
from barloom.sources.landing import LandingFolder
from barloom.sources.tables import repartition_small_table, write_table
from barloom.streaming.jobs import StreamJob

# Minimum number of deliveries per replay. More are used if a delivery would exceed the per-task row limit.
MIN_DELIVERIES = 3
DELIVERY_ROWS_PER_TASK = 2_000_000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream files from ``folder`` recursively, oldest first, with at most ``max_files`` per micro-batch."""
    reader = (
        configure(spark).readStream.schema(schema).option("recursiveFileLookup", True)
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).load(folder, file_format)


class Replay:
    """Stages a table as files, range-partitioned by ``order``, and delivers one partition at a time.

    Files are written as Parquet, or as text if ``as_text`` gives an expression that formats a row as a line.
    Replays in the same ``folder`` share an input directory, so a job can consume them sequentially.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        folder: str,
        deliveries: int | None = None,
        as_text: Column | None = None,
        min_deliveries: int = MIN_DELIVERIES,
    ):
        self.spark = configure(rows.sparkSession)
        self.count = deliveries or _compute_delivery_count(rows, min_deliveries)
        self._name = uuid.uuid4().hex[:12]
        self._waiting = f"{folder}/waiting-{self._name}"
        self.inbox = f"{folder}/inbox"
        bucketed_df = repartition_small_table(
            with_range_buckets(rows, order, self.count)
        )
        if as_text is not None:
            bucketed_df = bucketed_df.select(as_text.alias("value"), BUCKET_COLUMN)
        file_format = "parquet" if as_text is None else "text"
        bucketed_df.withColumnRenamed(BUCKET_COLUMN, "delivery").write.save(
            self._waiting, file_format, partitionBy="delivery"
        )
        SharedPath(self.spark.sparkContext, self.inbox).make_folder()
        self.stream = read_file_stream(
            self.spark, self.inbox, bucketed_df.drop(BUCKET_COLUMN).schema, file_format
        )

    def deliveries(self) -> Iterator[int]:
        """Move each staged partition into the input directory of ``stream``, yielding its ID after the move."""
        for delivery_id in range(self.count):
            staged_path = SharedPath(
                self.spark.sparkContext, f"{self._waiting}/delivery={delivery_id}"
            )
            if staged_path.exists():
                staged_path.move_to(f"{self.inbox}/{self._name}-{delivery_id:06d}")
                yield delivery_id

    def play(self, job: StreamJob) -> DataFrame:
        """Run ``job`` over the whole table and return its result.

        The job is restarted for each delivery so that it never reads a partial one, even on a file
        system without atomic directory renames.
        """
        for _ in self.deliveries():
            job.catch_up(self.stream)
        return job.result()


def replay_files(
    lines: DataFrame,
    landing: LandingFolder,
    job: StreamJob,
    deliveries: int | None = None,
) -> DataFrame:
    """Write the provider's files to the landing folder in path order, running ``job`` after each delivery."""
    deliveries = deliveries or _compute_delivery_count(lines, MIN_DELIVERIES)
    bucketed_df = with_range_buckets(
        lines, ["file_path"], deliveries
    ).withColumnRenamed(BUCKET_COLUMN, "delivery")
    staged_df = write_table(
        bucketed_df,
        scratch_folder(lines.sparkSession, "replay"),
        "lines",
        partition_by=["delivery"],
    )
    for delivery_id in range(deliveries):
        (error,) = (
            landing.land(staged_df.where(col("delivery") == delivery_id))
            .agg(F.min("error"))
            .first()
        )
        if error:
            raise OSError(error)
        job.catch_up(landing.arrivals())
    return job.result()


def _compute_delivery_count(rows: DataFrame, min_deliveries: int) -> int:
    return max(
        min_deliveries,
        math.ceil(
            rows.count() / (DELIVERY_ROWS_PER_TASK * parallelism(rows.sparkSession))
        ),
    )
