"""Ingest the provider's daily files into minute bars and research timeframes.

Each stage writes metadata under its ``run_id`` and is safe to rerun after an interruption: landing skips
existing files, and the later stages overwrite their tables.
"""

import datetime
import logging
import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    current_timestamp,
    explode,
    expr,
    lit,
    sequence,
    struct,
    substring_index,
)

from barloom.functions.intervals import RESEARCH_INTERVALS, Interval
from barloom.functions.times import format_iso_timestamp, utc_date, utc_midnight
from barloom.operators.resample import resample
from barloom.operators.summaries import interval_summary
from barloom.schemas import BAR_COLUMNS, INTERVAL_BAR_SCHEMA
from barloom.scratch import materialize
from barloom.session import collect_bounded, run_concurrently, log_sample_warning
from barloom.sources import flatfiles, responses, run_metadata
from barloom.sources.landing import (
    LandingFolder,
    warn_about_skipped_files,
    drop_unreadable_file_lines,
)
from barloom.sources.run_metadata import document, write_stage_metadata
from barloom.sources.tables import (
    cluster_by_symbol,
    exists,
    create_literal_table,
    read_bar_table,
    write_report,
    write_table,
)

MINUTE_TABLE = "minute_bars"
TIMEFRAME_TABLE = "timeframes"
QUARANTINE_TABLE = "rejected_lines"
DAY_STATUSES = ("downloaded", "skipped", "missing", "error")

log = logging.getLogger(__name__)


class IngestRun:
    """The stages of a single ingestion run, with ``out`` as their shared output directory."""

    def __init__(self, spark: SparkSession, out: str, run_id: int | None = None):
        self.spark, self.out = spark, out
        self.run_id = time.time_ns() // 10**6 if run_id is None else run_id

    def sync(
        self,
        provider_lines: DataFrame,
        landing_dir: str,
        start: datetime.date,
        end: datetime.date,
        existing_bars: DataFrame | None = None,
    ) -> DataFrame:
        """Land the provider's files for each day from ``start`` to ``end``, and report each day's status.

        Days that already have data in ``existing_bars`` are skipped. A day whose files cannot be written
        gets the status ``error`` without failing the other days.
        """
        if end < start:
            raise ValueError(
                f"the date range ends on {end}, before its start on {start}"
            )
        started_at = time.monotonic()
        days = self.spark.range(1).select(
            explode(sequence(lit(start), lit(end))).alias("trade_date")
        )
        days = days.select(
            "trade_date",
            concat(col("trade_date").cast("string"), lit(flatfiles.RAW_SUFFIX)).alias(
                "file_name"
            ),
            col("trade_date")
            .isin(_collect_bar_dates(existing_bars, start, end))
            .alias("is_held"),
        )
        source_lines = provider_lines.withColumn(
            "file_name", substring_index("file_path", "/", -1)
        )
        pending_lines = source_lines.join(
            days.where("NOT is_held"), "file_name", "left_semi"
        )
        failures = self._land(pending_lines, landing_dir)

        file_stats = (
            pending_lines.groupBy("file_name", "file_path")
            .count()
            .join(failures, "file_path", "left")
        )
        daily_stats = file_stats.groupBy("file_name").agg(
            expr("count_if(error IS NULL) AS files"),
            expr("sum(count) FILTER (WHERE error IS NULL) AS lines"),
            expr("IF(count(error) > 0, 'error', 'downloaded') AS outcome"),
        )
        report = days.join(daily_stats, "file_name", "left").selectExpr(
            "trade_date",
            "format_string('%04d/%02d/%s', year(trade_date), month(trade_date), file_name) AS remote_key",
            "IF(is_held, 'skipped', coalesce(outcome, 'missing')) AS status",
            "coalesce(files, 0) AS files_landed",
            "coalesce(lines, 0) AS lines_landed",
        )
        report = write_table(report, self.out, "sync_report")
        counts = {status: count_if(col("status") == status) for status in DAY_STATUSES}
        date_range = {
            "start_date": lit(str(start)),
            "end_date": lit(str(end)),
            "total_dates": count("*"),
        }
        self._record(
            "download",
            report.agg(
                document({**date_range, **counts, **_timing_columns(started_at)})
            ),
        )
        return report

    def land_everything(self, provider_lines: DataFrame, landing_dir: str) -> None:
        """Land all provider files regardless of file name. The metadata counts files, not days."""
        started_at = time.monotonic()
        existing_files = LandingFolder(self.spark, landing_dir).files("")
        failures = self._land(provider_lines, landing_dir)
        files = provider_lines.select("file_path").distinct()
        files = files.join(existing_files, "file_path", "left").join(
            failures, "file_path", "left"
        )
        counts = {
            "downloaded": expr("count_if(length IS NULL AND error IS NULL)"),
            "skipped": count("length"),
            "error": count("error"),
        }
        self._record(
            "download", files.agg(document({**counts, **_timing_columns(started_at)}))
        )

    def extract(self, landing_dir: str, watchlist: DataFrame) -> DataFrame:
        """Parse landed files into one minute bar table for the watchlist symbols, and quarantine invalid lines."""
        started_at = time.monotonic()
        folder = LandingFolder(self.spark, landing_dir)
        parsed_lines = materialize(
            flatfiles.drop_unwatched_bars(folder.parse(folder.files()), watchlist),
            "parsed_lines",
        )
        parsed_lines = drop_unreadable_file_lines(parsed_lines)
        deduplicated_bars = flatfiles.deduplicate_bars(parsed_lines).select(
            *BAR_COLUMNS
        )
        bars, _ = run_concurrently(
            self.spark,
            lambda: write_table(
                cluster_by_symbol(deduplicated_bars), self.out, MINUTE_TABLE
            ),
            lambda: warn_about_skipped_files(quarantine(parsed_lines, self.out)),
        )
        totals = {
            "rows_total": count("*"),
            **_time_range_aggregates(),
            **_timing_columns(started_at),
        }
        symbol_stats = bars.groupBy("symbol").agg(count("*").alias("rows"))
        self._record(
            "extract", bars.agg(document(totals)).union(_symbol_documents(symbol_stats))
        )
        return bars

    def resample(
        self, source_path: str, intervals: Sequence[Interval] = RESEARCH_INTERVALS
    ) -> DataFrame:
        """Resample the bars at ``source_path`` into a table partitioned by interval and sorted by symbol."""
        started_at = time.monotonic()
        bars = (
            read_bar_table(self.spark, source_path)
            if exists(self.spark, source_path)
            else None
        )
        if bars is None or bars.isEmpty():
            log.warning("nothing to resample: %s is absent or empty", source_path)
            return create_literal_table(self.spark, [], INTERVAL_BAR_SCHEMA)
        sorted_bars = resample(
            bars, intervals, in_symbol_order=True
        ).sortWithinPartitions("bar_interval", "symbol", "ts")
        timeframes = write_table(
            sorted_bars, self.out, TIMEFRAME_TABLE, partition_by=["bar_interval"]
        )

        counts = struct(
            *(
                expr(f"count_if(bar_interval = '{interval.name}') AS `{interval.name}`")
                for interval in intervals
            )
        )
        source_stats = bars.groupBy("symbol").agg(
            count("*").alias("source_rows"),
            *(value.alias(name) for name, value in _time_range_aggregates().items()),
        )
        symbol_stats = source_stats.join(
            timeframes.groupBy("symbol").agg(counts.alias("freq_counts")),
            "symbol",
            "left",
        )
        timing = self.spark.range(0, 1, 1, 1).select(
            document(_timing_columns(started_at))
        )
        self._record("resample", timing.union(_symbol_documents(symbol_stats)))
        return timeframes

    def summarize(self, landing_dir: str) -> DataFrame:
        """Summarise this run from its metadata, including raw and processed file counts."""
        table_paths = [f"{self.out}/{name}" for name in (MINUTE_TABLE, TIMEFRAME_TABLE)]
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        file_counts = {
            "raw_files": LandingFolder(self.spark, landing_dir).files().count(),
            "processed_files": reader.load(
                [path for path in table_paths if exists(self.spark, path)]
            ).count(),
        }
        metadata = run_metadata.read_metadata(self.spark, self.out).where(
            col("run_id") == self.run_id
        )
        return summarize_runs(metadata, self.out, file_counts)

    def run_all(self, provider_lines: DataFrame, watchlist: DataFrame) -> DataFrame:
        """Land, extract, resample and summarise, then return a summary of the bars per symbol and interval."""
        landing_dir = f"{self.out}/landing"
        self.land_everything(provider_lines, landing_dir)
        minute_bars = self.extract(landing_dir, watchlist)
        timeframes = self.resample(f"{self.out}/{MINUTE_TABLE}")
        self.summarize(landing_dir)
        return interval_summary(
            timeframes.unionByName(minute_bars.withColumn("bar_interval", lit("1min")))
        )

    def _land(self, lines: DataFrame, landing_dir: str) -> DataFrame:
        failures = materialize(
            LandingFolder(self.spark, landing_dir).land(lines), "landing_failures"
        )
        log_sample_warning(
            log,
            failures.select(concat_ws(": ", "file_path", "error")),
            "files that could not be landed",
        )
        return failures

    def _record(self, stage: str, documents: DataFrame) -> None:
        write_stage_metadata(documents, self.out, self.run_id, stage)


def quarantine(parsed_lines: DataFrame, out: str) -> DataFrame:
    """Write rejected lines to the quarantine table with their file, line number and rejection reason."""
    return write_table(flatfiles.rejected_lines(parsed_lines), out, QUARANTINE_TABLE)


def summarize_runs(
    metadata: DataFrame, out: str, file_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Write each run's summary as JSON and as text. Missing or corrupt metadata only logs a warning."""
    counts = (file_counts or {}).items()
    summaries = run_metadata.build_run_summaries(metadata).select(
        "*", *(lit(n).alias(name) for name, n in counts)
    )
    summaries = write_report(summaries, out, "run_summary")
    text = concat_ws(
        "\n", run_metadata.report_text(), *(lit(f"  {name}: {n}") for name, n in counts)
    )
    incomplete_runs = summaries.where(
        " OR ".join(f"NOT has_{stage}" for stage in run_metadata.STAGES)
    )
    run_concurrently(
        metadata.sparkSession,
        lambda: summaries.sortWithinPartitions("run_id")
        .select(text)
        .write.mode("overwrite")
        .text(f"{out}/run_report"),
        lambda: log_sample_warning(
            log,
            incomplete_runs.select("run_id"),
            "runs with absent or unreadable metadata",
        ),
    )
    return summaries


def save_replay_bars(
    api_responses: DataFrame, watchlist: DataFrame, out: str, days: int = 5
) -> DataFrame:
    """Save the watchlist symbols' bars for the latest request date and the preceding ``days`` days."""
    recent_responses = responses.filter_recent_responses(
        api_responses, watchlist, responses.get_latest_request_date(api_responses), days
    )
    bars = write_table(
        cluster_by_symbol(responses.merge_response_bars(recent_responses)),
        out,
        "replay_bars",
    )
    missing_symbols = (
        watchlist.select("symbol")
        .distinct()
        .join(bars.select("symbol").distinct(), "symbol", "left_anti")
    )
    log_sample_warning(
        log,
        write_report(missing_symbols, out, "symbols_without_data"),
        "watched symbols without data",
    )
    return bars


def _collect_bar_dates(
    bars: DataFrame | None, start: datetime.date, end: datetime.date
) -> list[datetime.date]:
    if bars is None:
        return []
    in_range = (col("ts") >= utc_midnight(lit(start))) & (
        col("ts") < utc_midnight(lit(end) + 1)
    )
    days = bars.where(in_range).select(utc_date("ts")).distinct()
    return [row[0] for row in collect_bounded(days, (end - start).days + 1, "days")]


def _timing_columns(started_at: float) -> dict[str, Column]:
    return {
        "elapsed_seconds": lit(time.monotonic() - started_at),
        "timestamp": format_iso_timestamp(current_timestamp()),
    }


def _time_range_aggregates() -> dict[str, Column]:
    return {
        "ts_min": format_iso_timestamp(F.min("ts")),
        "ts_max": format_iso_timestamp(F.max("ts")),
    }


def _symbol_documents(symbol_stats: DataFrame) -> DataFrame:
    return symbol_stats.select(
        document({"symbols": create_map("symbol", struct(*symbol_stats.columns[1:]))})
    )
