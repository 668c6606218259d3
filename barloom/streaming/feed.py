"""Streaming jobs that tail the signal log (a folder of text files) and serve it to the dashboard."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    split,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from barloom.functions.formulas import PRECEDING_FRAME, over, with_formulas
from barloom.operators import feed
from barloom.operators.lookup import join_summaries
from barloom.sources.batch_table import BatchTable, list_completed_ids, write_once
from barloom.sources.signal_log import to_dashboard_events, to_json_line
from barloom.streaming.jobs import MicroBatchJob

# Generated IDs for unnumbered lines are offset by the batch ID times this value.
_LINES_PER_BATCH = 2**36

_EVENT_FIELDS = """
    line_id bigint, timestamp string, symbol string, interval string, direction string, confidence_pct bigint,
    risk_blocked boolean, meta struct<reason: string, source: string>
"""
_FEED_SCHEMA = """
    feed_rank int, line_id bigint, event_key string, event_time string, symbol string, bar_interval string,
    direction string, confidence_pct bigint, risk_blocked boolean
"""


def format_numbered_line() -> Column:
    """Format ``(line_id, line)`` as one numbered log line. Line breaks become tabs, which JSON treats the same."""
    return concat_ws("\t", "line_id", regexp_replace("line", r"[\r\n]", "\t"))


class LogFollower(MicroBatchJob):
    """Base class for jobs that consume a stream of text lines and assign each a ``line_id``.

    In a ``numbered`` log, each line is prefixed with its ID and a tab. In a plain log, such as the live
    engine's, IDs are assigned by file modification time and position within the file.
    """

    def __init__(self, spark: SparkSession, folder: str, numbered: bool = False):
        super().__init__(spark, folder)
        self.numbered = numbered

    @abstractmethod
    def serve(self, lines: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of ``(line_id, line)`` rows."""

    def skip_to_end(self, stream: DataFrame) -> None:
        """Advance the checkpoint past the log's current contents without serving them."""
        self.catch_up(stream.where(lit(False)))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        file_split = struct(
            *(
                f"_metadata.{name}"
                for name in ("file_modification_time", "file_path", "file_block_start")
            )
        )
        return super().writer(
            stream
            if self.numbered
            else stream.select("value", file_split.alias("part"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.serve(
            (
                _parse_numbered_lines(batch_df)
                if self.numbered
                else _assign_line_ids(batch_df, batch_id)
            ),
            batch_id,
        )


class SignalFeed(LogFollower):
    """Normalizes log records of any format to a common schema and appends them as JSON events."""

    def serve(self, lines: DataFrame, batch_id: int) -> None:
        events = to_dashboard_events(lines).selectExpr(
            "line_id",
            "event_time AS timestamp",
            "symbol",
            "bar_interval AS `interval`",
            "direction",
            "confidence_pct",
            "risk_blocked",
            "struct(meta_reason AS reason, meta_source AS source) AS meta",
        )
        json_lines = events.select(
            to_json_line({name: col(name) for name in events.columns})
        )
        write_once(json_lines, f"{self.folder}/events/batch={batch_id}", "text")

    def result(self) -> DataFrame:
        path = f"{self.folder}/events"
        batch_paths = [
            f"{path}/batch={batch_id}"
            for batch_id in list_completed_ids(self.spark, path, "batch")
        ]
        return self.spark.read.json(batch_paths, _EVENT_FIELDS).selectExpr(
            "line_id",
            "timestamp AS event_time",
            "symbol",
            "`interval` AS bar_interval",
            "direction",
            "confidence_pct",
            "risk_blocked",
            "meta.reason AS meta_reason",
            "meta.source AS meta_source",
        )


class DashboardFeed(LogFollower):
    """Maintains the latest ``size`` events, with consecutive duplicates removed.

    The stored feed is the only state: the next event is deduplicated against its latest row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        numbered: bool = False,
        size: int = feed.FEED_ROWS,
    ):
        super().__init__(spark, folder, numbered)
        self.size = size
        self.feed = BatchTable(spark, f"{folder}/feed", _FEED_SCHEMA, ["feed_rank"])

    def serve(self, lines: DataFrame, batch_id: int) -> None:
        previous_events = self.feed.read(batch_id).drop("feed_rank")
        self.feed.write(
            feed.get_latest_events(
                feed.deduplicate_events(lines, previous_events), self.size
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.feed.read()


def _parse_numbered_lines(batch_df: DataFrame) -> DataFrame:
    parts = split("value", "\t", 2)
    lines = batch_df.select(
        get(parts, 0).try_cast("bigint").alias("line_id"), get(parts, 1).alias("line")
    )
    return lines.where("line_id IS NOT NULL")


def _assign_line_ids(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Assign sequential line IDs by file split and position within the split.

    Each split (``part``) is read in order by a single task, so only one row per split is sorted globally.
    """
    preceding_line_count = (
        f"coalesce(sum(count) {over([], ['part'], PRECEDING_FRAME)}, 0)"
    )
    split_offsets = with_formulas(
        batch_df.groupBy("part").count(),
        _start=f"{batch_id * _LINES_PER_BATCH}L + {preceding_line_count}",
    )
    indexed_lines = join_summaries(
        batch_df.withColumn("_place", monotonically_increasing_id()),
        split_offsets,
        ["part"],
    )
    return indexed_lines.selectExpr(
        f"_start + row_number() {over(['part'], ['_place'])} AS line_id",
        "value AS line",
    )
