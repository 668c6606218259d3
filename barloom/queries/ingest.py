"""Ingestion queries for daily flat files, API responses, polls, ticks and ingest run metadata."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from barloom.plans.ingest import IngestRun, quarantine, save_replay_bars, summarize_runs
from barloom.schemas import BAR_COLUMNS
from barloom.scratch import scratch_folder
from barloom.sources import flatfiles, polls, responses, run_metadata, ticks
from barloom.sources.tables import load_table, repartition_small_table

SYNC_START = datetime.date(2024, 1, 1)
SYNC_END = datetime.date(2024, 12, 31)


def flatfile_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a year of daily files, skipping dates already in the bar history, and return each date's status."""
    output_dir = scratch_folder(spark, "sync")
    lines_df, history_df = (
        load_table(spark, data_dir, name) for name in ("flatfile_lines", "minute_bars")
    )
    return IngestRun(spark, output_dir).sync(
        lines_df, f"{output_dir}/landing", SYNC_START, SYNC_END, history_df
    )


def flatfile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the daily files to the landing directory and extract cleaned minute bars for watchlist symbols."""
    run = IngestRun(spark, scratch_folder(spark, "extract"))
    landing_dir = f"{run.out}/landing"
    run.land_everything(load_table(spark, data_dir, "flatfile_lines"), landing_dir)
    return run.extract(landing_dir, load_table(spark, data_dir, "watchlist"))


def ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing, extract, resample and summary stages, and return statistics per symbol and interval."""
    lines_df, watchlist_df = (
        load_table(spark, data_dir, name) for name in ("flatfile_lines", "watchlist")
    )
    return IngestRun(spark, scratch_folder(spark, "ingest")).run_all(
        lines_df, watchlist_df
    )


def flatfile_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from each daily file's header."""
    return flatfiles.audit_headers(load_table(spark, data_dir, "flatfile_lines"))


def flatfile_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from the daily files, with a rejection reason for each."""
    parsed_df = flatfiles.parse_lines(
        flatfiles.get_data_lines_with_layout(
            load_table(spark, data_dir, "flatfile_lines")
        )
    )
    return quarantine(parsed_df, scratch_folder(spark, "quarantine"))


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, lines and bytes in the provider's store by folder and file kind."""
    return flatfiles.file_inventory(load_table(spark, data_dir, "flatfile_lines"))


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each past ingest run from its available stage metadata."""
    return summarize_runs(
        repartition_small_table(load_table(spark, data_dir, "run_metas")),
        scratch_folder(spark, "runs"),
    )


def run_resample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past run's resampled bar counts per symbol and interval."""
    return run_metadata.resample_counts(
        repartition_small_table(load_table(spark, data_dir, "run_metas"))
    )


def api_response_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all API responses into typed bars."""
    bars_df = responses.parse_response_bars(
        repartition_small_table(load_table(spark, data_dir, "api_responses"))
    )
    return bars_df.select("request_id", "element_no", "request_date", *BAR_COLUMNS)


def day_bars_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars for each requested date, falling back to the most recent earlier date with data."""
    return responses.day_bars_with_fallback(
        load_table(spark, data_dir, "api_responses")
    )


def replay_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the last five days of bars for watchlist symbols as replay files."""
    responses_df, watchlist_df = (
        load_table(spark, data_dir, name) for name in ("api_responses", "watchlist")
    )
    return save_replay_bars(responses_df, watchlist_df, scratch_folder(spark, "replay"))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed health per watchlist symbol for the latest request date, falling back to the previous day."""
    responses_df, watchlist_df = (
        load_table(spark, data_dir, name) for name in ("api_responses", "watchlist")
    )
    return responses.feed_health(
        responses_df, watchlist_df, responses.get_latest_request_date(responses_df)
    )


def poll_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each poll's bars within the lookback window and flag polls dated after the exchange's local date."""
    return polls.poll_checks(
        repartition_small_table(load_table(spark, data_dir, "live_polls"))
    )


def poll_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry backoff per mode and symbol for feeds that have stopped returning bars."""
    return polls.poll_backoff(
        repartition_small_table(load_table(spark, data_dir, "live_polls"))
    )


def tick_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log as ticks and aggregate them into hourly bars."""
    return ticks.bars_from_ticks(
        ticks.ticks_from_events(load_table(spark, data_dir, "events"))
    )
