"""Queries on the stored bar history: summaries, resampling and incremental updates."""

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.intervals import RIGHT_CLOSED_INTERVALS, WEEKLY
from barloom.operators import summaries
from barloom.operators.resample import resample, resample_and_materialize
from barloom.plans.ingest import IngestRun
from barloom.plans.store import FROM_HISTORY
from barloom.queries.inputs import open_store
from barloom.schemas import BAR_COLUMNS
from barloom.scratch import scratch_folder
from barloom.sources.flatfiles import extract_watched_bars
from barloom.sources.tables import load_table, repartition_small_table, table_path

WARM_UP_BARS = 400


def resample_timeframes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the history to the nine research timeframes and write the result."""
    return IngestRun(spark, scratch_folder(spark, "resample")).resample(
        table_path(data_dir, "minute_bars")
    )


def live_interval_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to the live engine's right-closed intervals, from two minutes to one day."""
    return resample(load_table(spark, data_dir, "minute_bars"), RIGHT_CLOSED_INTERVALS)


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to weekly bars, with weeks ending on Sunday."""
    return resample_and_materialize(
        load_table(spark, data_dir, "minute_bars"), [WEEKLY]
    )


def recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 400 bars per symbol, enough to warm up the live features."""
    return summaries.recent_bars(
        load_table(spark, data_dir, "minute_bars"), WARM_UP_BARS
    )


def bar_store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar counts and time ranges per symbol and overall, including watchlist symbols with no bars."""
    return summaries.store_summary(
        load_table(spark, data_dir, "minute_bars"),
        load_table(spark, data_dir, "watchlist"),
    )


def store_append_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the history with new bars from the daily files appended."""
    lines, watchlist = (
        load_table(spark, data_dir, name) for name in ("flatfile_lines", "watchlist")
    )
    store = open_store(spark, data_dir)
    store.append_new(extract_watched_bars(lines, watchlist))
    return store.minutes.read()


def store_upsert_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the polls into a copy of the history and return every bar with its upsert outcome."""
    store = open_store(spark, data_dir)
    store.upsert_polls(
        repartition_small_table(load_table(spark, data_dir, "live_polls"))
    )
    return store.minutes.read().selectExpr(
        *BAR_COLUMNS, f"IF(origin = '{FROM_HISTORY}', 'kept', origin) AS outcome"
    )


def resample_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the timeframes, upsert the polls into the history, and return the replaced or inserted timeframe bars."""
    store = open_store(spark, data_dir)
    store.build_timeframes()
    return store.refresh_timeframes(
        store.upsert_polls(
            repartition_small_table(load_table(spark, data_dir, "live_polls"))
        )
    )
