"""Streaming jobs, each run on a replay of a stored table with a restart between input batches."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.models.boosting import STANDARD_BOOSTING, Boosting
from barloom.plans.deploy import deploy, replay_release
from barloom.plans.ingest import IngestRun
from barloom.queries.inputs import load_engine_rules, open_store, served_model
from barloom.scratch import scratch_folder
from barloom.sources.landing import LandingFolder
from barloom.sources.polls import POLL_ORDER
from barloom.sources.tables import load_table
from barloom.streaming.cache import BarCache, LatestVectors
from barloom.streaming.daily_files import DailyFileLoader
from barloom.streaming.engine import LiveEngine
from barloom.streaming.feed import DashboardFeed, SignalFeed, format_numbered_line
from barloom.streaming.history import ClosedBars, FeatureTable
from barloom.streaming.hysteresis import ScoreHysteresis
from barloom.streaming.replay import Replay, replay_files
from barloom.streaming.revisions import BarChanges, IntervalBars, LateBars


def live_signal_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signals emitted by the live engine for each poll."""
    engine = LiveEngine(
        spark,
        _new_stream_folder(spark),
        load_engine_rules(spark, data_dir),
        served_model(spark, data_dir),
    )
    return _polls(spark, data_dir).play(engine)


def retrain_and_deploy(
    spark: SparkSession,
    data_dir: str,
    release_at: datetime.datetime | None = None,
    boosting: Boosting = STANDARD_BOOSTING,
) -> DataFrame:
    """Return the engine's decisions before and after the served model is replaced by one trained on the new files."""
    names = (
        "live_polls",
        "flatfile_lines",
        "watchlist",
        "model_registry",
        "model_trees",
    )
    (polls, lines, watchlist, registries, trees), out_dir = (
        load_table(spark, data_dir, n) for n in names
    ), _new_stream_folder(spark)
    engine = deploy(
        registries, load_engine_rules(spark, data_dir), f"{out_dir}/engine", trees
    )
    IngestRun(spark, out_dir).land_everything(lines, f"{out_dir}/landing")
    store = open_store(spark, data_dir)
    return replay_release(
        engine,
        polls,
        store,
        f"{out_dir}/landing",
        watchlist,
        registries,
        out_dir,
        release_at,
        boosting,
    )


def stream_bar_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each symbol's 5,000 most recent polled minute bars."""
    return _polls(spark, data_dir).play(BarCache(spark, _new_stream_folder(spark)))


def stream_bar_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and corrected bars from overlapping polls, dropping unchanged duplicates."""
    return _polls(spark, data_dir).play(BarChanges(spark, _new_stream_folder(spark)))


def stream_late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's polled bars that were fresh, late, duplicated, too old or missing a timestamp."""
    return _polls(spark, data_dir).play(LateBars(spark, _new_stream_folder(spark)))


def stream_interval_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live interval bars, updated as late and corrected minute bars arrive."""
    return _polls(spark, data_dir).play(IntervalBars(spark, _new_stream_folder(spark)))


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest feature vector per symbol and live interval from the cached minute bars."""
    return _polls(spark, data_dir).play(LatestVectors(spark, _new_stream_folder(spark)))


def stream_hysteresis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the hysteresis rule to scores in write order."""
    job = ScoreHysteresis(
        spark, _new_stream_folder(spark), load_engine_rules(spark, data_dir)
    )
    return _create_replay(spark, data_dir, "scored_bars", ["score_id"]).play(job)


def stream_replay_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical 10-minute bars, each emitted once the late-data lookback window has passed."""
    return _create_replay(spark, data_dir, "minute_bars", ["ts"]).play(
        ClosedBars(spark, _new_stream_folder(spark))
    )


def stream_replay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features incrementally as historical bars are replayed."""
    return _create_replay(spark, data_dir, "minute_bars", ["ts"]).play(
        FeatureTable(spark, _new_stream_folder(spark))
    )


def stream_flatfile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bars for watchlist symbols from the daily files as they land."""
    landing = LandingFolder(spark, scratch_folder(spark, "landing"))
    loader = DailyFileLoader(
        landing, _new_stream_folder(spark), load_table(spark, data_dir, "watchlist")
    )
    return replay_files(load_table(spark, data_dir, "flatfile_lines"), landing, loader)


def signal_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize signal log records into dashboard events."""
    return _create_signal_log_replay(spark, data_dir).play(
        SignalFeed(spark, _new_stream_folder(spark), numbered=True)
    )


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recent dashboard events, excluding consecutive duplicates."""
    return _create_signal_log_replay(spark, data_dir).play(
        DashboardFeed(spark, _new_stream_folder(spark), numbered=True)
    )


def _new_stream_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream")


def _create_replay(
    spark: SparkSession, data_dir: str, table: str, order: Sequence[str], **options
) -> Replay:
    return Replay(
        load_table(spark, data_dir, table),
        order,
        scratch_folder(spark, "replay"),
        **options,
    )


def _polls(spark: SparkSession, data_dir: str) -> Replay:
    return _create_replay(spark, data_dir, "live_polls", POLL_ORDER)


def _create_signal_log_replay(spark: SparkSession, data_dir: str) -> Replay:
    return _create_replay(
        spark, data_dir, "signal_lines", ["line_id"], as_text=format_numbered_line()
    )
