"""CLI entry points. Each command reads its inputs from the given paths and runs one job."""

import datetime
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom import schemas
from barloom.functions.intervals import RESEARCH_INTERVALS, Interval
from barloom.models import registry as registries
from barloom.models.boosting import STANDARD_BOOSTING, Boosting
from barloom.models.trees import TreeModel
from barloom.operators import feed
from barloom.operators.evaluation import DECISION_THRESHOLD, confusion_counts
from barloom.operators.labels import labelled_features
from barloom.operators.matrix import training_matrix
from barloom.operators.summaries import ALL_SYMBOLS
from barloom.plans import deploy, scoring, signals, training
from barloom.plans.features import build_feature_table, build_timeframe_features
from barloom.plans.health import (
    HealthCheckResult,
    check_feature_table,
    check_feed,
    check_model,
    check_parity,
    feature_parity,
)
from barloom.plans.ingest import (
    MINUTE_TABLE,
    IngestRun,
    save_replay_bars,
    summarize_runs,
)
from barloom.plans.store import BarStore
from barloom.queries.catalog import QUERIES
from barloom.queries.inputs import load_engine_rules
from barloom.sources.bar_files import read_bar_files
from barloom.sources.landing import LandingFolder
from barloom.sources.responses import feed_health, get_latest_request_date
from barloom.sources.run_metadata import read_metadata
from barloom.sources.settings import EngineSettings, Rule, read_settings
from barloom.sources.signal_log import LIVE, SHADOW
from barloom.sources.tables import (
    cluster_by_symbol,
    exists,
    create_literal_table,
    read_bar_table,
    write_table,
)
from barloom.streaming.cache import BarCache, LatestVectors
from barloom.streaming.daily_files import DailyFileLoader
from barloom.streaming.feed import DashboardFeed, SignalFeed
from barloom.streaming.history import ClosedBars, FeatureTable
from barloom.streaming.hysteresis import ScoreHysteresis
from barloom.streaming.jobs import StreamJob
from barloom.streaming.replay import read_file_stream
from barloom.streaming.revisions import BarChanges, IntervalBars, LateBars
from barloom.streaming.state import PollLedger

COMMANDS: list[Callable] = []

# Streaming jobs that need no extra configuration, as name -> (job class, input schema).
STREAMING_JOBS = {
    "cache": (BarCache, schemas.POLL_SCHEMA),
    "changes": (BarChanges, schemas.POLL_SCHEMA),
    "lateness": (LateBars, schemas.POLL_SCHEMA),
    "interval-bars": (IntervalBars, schemas.POLL_SCHEMA),
    "vectors": (LatestVectors, schemas.POLL_SCHEMA),
    "closed-bars": (ClosedBars, schemas.BAR_SCHEMA),
    "features": (FeatureTable, schemas.BAR_SCHEMA),
}

log = logging.getLogger(__name__)


def command(function: Callable) -> Callable:
    COMMANDS.append(function)
    return function


@command
def sync(
    spark: SparkSession,
    provider: str,
    landing: str,
    start: datetime.date,
    end: datetime.date,
    out: str,
    bars: str | None = None,
    run_id: int | None = None,
) -> list[HealthCheckResult]:
    """Sync daily files for a date range to the landing folder, skipping days already covered by --bars."""
    existing_df = read_bar_table(spark, bars) if bars else None
    report_df = IngestRun(spark, out, run_id).sync(
        spark.read.parquet(provider), landing, start, end, existing_df
    )
    failed_count = report_df.where("status = 'error'").count()
    return [HealthCheckResult("sync", not failed_count, f"{failed_count} days failed")]


@command
def extract(
    spark: SparkSession,
    landing: str,
    out: str,
    symbols: Sequence[str] = (),
    watchlist: str | None = None,
    run_id: int | None = None,
) -> None:
    """Load landed files into a minute-bar table and quarantine invalid lines."""
    IngestRun(spark, out, run_id).extract(
        landing, _load_watchlist(spark, symbols, watchlist)
    )


@command
def resample(
    spark: SparkSession,
    bars: str,
    out: str,
    intervals: Sequence[str] = (),
    run_id: int | None = None,
) -> None:
    """Resample minute bars to coarser timeframes."""
    IngestRun(spark, out, run_id).resample(bars, _parse_intervals(intervals))


@command
def ingest(
    spark: SparkSession,
    provider: str,
    out: str,
    symbols: Sequence[str] = (),
    watchlist: str | None = None,
) -> None:
    """Run the full ingest pipeline: land, extract, resample and summarise."""
    IngestRun(spark, out).run_all(
        spark.read.parquet(provider), _load_watchlist(spark, symbols, watchlist)
    )


@command
def run_summary(spark: SparkSession, out: str, metadata: str | None = None) -> None:
    """Write JSON and text summaries of ingest runs from their metadata."""
    summarize_runs(
        spark.read.parquet(metadata) if metadata else read_metadata(spark, out), out
    )


@command
def import_bars(
    spark: SparkSession,
    files: str,
    file_format: str,
    out: str,
    symbol: str | None = None,
) -> None:
    """Import bar files from external tools into a minute-bar table."""
    write_table(
        cluster_by_symbol(read_bar_files(spark, files, file_format, symbol)),
        out,
        MINUTE_TABLE,
    )


@command
def save_replay(
    spark: SparkSession,
    responses: str,
    out: str,
    symbols: Sequence[str] = (),
    watchlist: str | None = None,
    days: int = 5,
) -> None:
    """Save the most recent days of bars from API responses as replay files."""
    save_replay_bars(
        spark.read.parquet(responses),
        _load_watchlist(spark, symbols, watchlist),
        out,
        days,
    )


@command
def update_store(
    spark: SparkSession,
    store: str,
    history: str | None = None,
    bars: str | None = None,
    polls: str | None = None,
    compact: bool = False,
) -> None:
    """Append new --bars to the store, upsert --polls, and refresh the resampled timeframes."""
    bar_store = BarStore(spark, store)
    if history:
        bar_store.load_history(read_bar_table(spark, history))
    if not bar_store.timeframes.is_set_up():
        bar_store.build_timeframes()
    if bars:
        # Treat all incoming bars as changed: an interrupted run may have appended them without refreshing.
        incoming_df = read_bar_table(spark, bars)
        bar_store.append_new(incoming_df)
        bar_store.refresh_timeframes(incoming_df)
    if polls:
        bar_store.refresh_timeframes(bar_store.upsert_polls(spark.read.parquet(polls)))
    if compact:
        bar_store.compact()


@command
def build_features(
    spark: SparkSession, bars: str, out: str, symbols: Sequence[str] | None = None
) -> None:
    """Write the labelled feature table."""
    build_feature_table(read_bar_table(spark, bars), out, symbols)


@command
def timeframe_features(
    spark: SparkSession, bars: str, out: str, intervals: Sequence[str] = ()
) -> None:
    """Write features for coarser timeframes."""
    build_timeframe_features(
        read_bar_table(spark, bars), out, _parse_intervals(intervals)
    )


@command
def train(
    spark: SparkSession,
    bars: str,
    out: str,
    registry: str | None = None,
    symbols: Sequence[str] | None = None,
    tree_count: int = STANDARD_BOOSTING.trees,
    boosting: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> None:
    """Train, evaluate and register the next model version. Defaults to the registry in the output folder."""
    model_registry = registries.read_registry(
        spark, registry or f"{out}/{registries.REGISTRY_TABLE}"
    )
    bars_df = read_bar_table(spark, bars)
    params = _parse_boosting_params(tree_count, boosting)
    metrics_df = training.train_and_register(
        bars_df, model_registry, out, symbols, params, threshold=threshold
    )
    metrics_df.show(truncate=False, vertical=True)


@command
def train_intervals(
    spark: SparkSession,
    bars: str,
    out: str,
    tree_count: int = STANDARD_BOOSTING.trees,
    boosting: Sequence[str] = (),
) -> None:
    """Train and evaluate one model per live interval."""
    training.train_per_interval(
        read_bar_table(spark, bars),
        out,
        boosting=_parse_boosting_params(tree_count, boosting),
    ).show()


@command
def retrain(
    spark: SparkSession,
    store: str,
    landing: str,
    out: str,
    symbols: Sequence[str] = (),
    watchlist: str | None = None,
    tree_count: int = STANDARD_BOOSTING.trees,
    boosting: Sequence[str] = (),
) -> None:
    """Ingest landed files into the store and retrain. Engines started afterwards serve the new model."""
    model_registry = registries.read_registry(
        spark, f"{out}/{registries.REGISTRY_TABLE}"
    )
    watchlist_df = _load_watchlist(spark, symbols, watchlist)
    deploy.retrain(
        BarStore(spark, store),
        landing,
        watchlist_df,
        model_registry,
        out,
        _parse_boosting_params(tree_count, boosting),
    )


@command
def activate(
    spark: SparkSession,
    version: str,
    registry: str,
    out: str,
    features: str | None = None,
    trees: str | None = None,
) -> None:
    """Activate a registered model version. With --features, also rescore and show the changes per symbol."""
    model_registry = registries.read_registry(spark, registry)
    if features:
        scoring.switch_and_rescore(
            model_registry,
            version,
            spark.read.parquet(features),
            out,
            _read_optional_table(spark, trees),
        ).show()
    else:
        registries.write_registry(registries.activate(model_registry, version), out)


@command
def show_model(spark: SparkSession, registry: str) -> None:
    """Show the model each registry serves, and the saved metrics for the main registry's model."""
    model_registry = registries.read_registry(spark, registry)
    registries.resolve_all(model_registry).drop("features").show(truncate=False)
    metrics_path = registries.resolve(model_registry).metrics_path
    if metrics_path and exists(spark, metrics_path):
        spark.read.json(metrics_path, training.METRICS_SCHEMA).show(
            truncate=False, vertical=True
        )


@command
def score(
    spark: SparkSession,
    features: str,
    registry: str,
    out: str,
    trees: str | None = None,
    threshold: float = DECISION_THRESHOLD,
) -> None:
    """Score a feature table with the served model, and write its confusion matrix and per-class report."""
    scores_df = scoring.score_table(
        _load_model(spark, registry, trees),
        spark.read.parquet(features),
        out,
        threshold,
    )
    scoring.write_class_reports(
        confusion_counts(scores_df, [], threshold=threshold), out
    )


@command
def bootstrap(
    spark: SparkSession,
    features: str,
    registry: str,
    out: str,
    trees: str | None = None,
) -> None:
    """Report how the served model's profit factor and drawdown vary across bootstrap samples."""
    scoring.bootstrap_report(
        _load_model(spark, registry, trees), spark.read.parquet(features), out
    ).show()


@command
def tune(
    spark: SparkSession, bars: str, registry: str, out: str, trees: str | None = None
) -> None:
    """Tune the served model's decision threshold on historical bars, rescore with it, and show the changes."""
    matrix = training_matrix(labelled_features(read_bar_table(spark, bars)))
    scoring.tune_and_rescore(_load_model(spark, registry, trees), matrix, out).show()


@command
def backfill_signals(
    spark: SparkSession,
    bars: str,
    settings: str,
    out: str,
    registry: str | None = None,
    trees: str | None = None,
    backtest: bool = False,
) -> None:
    """Backfill every signal the engine would have emitted for historical bars."""
    config = _load_settings(spark, settings, registry)
    bars_df = read_bar_table(spark, bars)
    if config.symbols is not None:
        bars_df = bars_df.where(col("symbol").isin(list(config.symbols)))
    model = _load_model(spark, config.registry_path, trees, config.pinned_version)
    (signals.backtest if backtest else signals.backfill)(
        bars_df, config.rules, model, out
    )


@command
def engine(
    spark: SparkSession,
    inbox: str,
    settings: str,
    out: str,
    registry: str | None = None,
    trees: str | None = None,
    alert_fields: Sequence[str] = (),
    shadow: bool = False,
    once: bool = False,
    every: float | None = None,
    max_files: int | None = None,
) -> None:
    """Run the live signal engine on incoming polls. The trigger defaults to the shortest poll interval of any mode."""
    config = _load_settings(spark, settings, registry)
    run_mode = SHADOW if shadow else LIVE
    job = deploy.engine_from_settings(
        spark,
        config,
        out,
        _read_optional_table(spark, trees),
        run_mode,
        _parse_alert_fields(alert_fields),
    )
    trigger_seconds = (
        None
        if once
        else every
        or min((rule.poll_seconds for rule in config.rules), default=Rule.poll_seconds)
    )
    _run_streaming_job(
        job,
        read_file_stream(spark, inbox, schemas.POLL_SCHEMA, max_files=max_files),
        trigger_seconds,
    )


@command
def replay_release(
    spark: SparkSession,
    polls: str,
    settings: str,
    store: str,
    landing: str,
    watchlist: str,
    out: str,
    registry: str | None = None,
    trees: str | None = None,
    release_at: datetime.datetime | None = None,
    tree_count: int = STANDARD_BOOSTING.trees,
    boosting: Sequence[str] = (),
) -> None:
    """Replay polls across a release: run the engine, ingest and retrain, then restart with the new model."""
    config = _load_settings(spark, settings, registry)
    params = _parse_boosting_params(tree_count, boosting)
    job = deploy.engine_from_settings(
        spark, config, f"{out}/engine", _read_optional_table(spark, trees)
    )
    inputs = (
        spark.read.parquet(polls),
        BarStore(spark, store),
        landing,
        spark.read.parquet(watchlist),
    )
    deploy.replay_release(
        job,
        *inputs,
        registries.read_registry(spark, config.registry_path),
        out,
        release_at,
        params,
    )


@command
def follow(
    spark: SparkSession,
    job: str,
    inbox: str,
    out: str,
    every: float | None = None,
    max_files: int | None = None,
) -> None:
    """Incrementally update a table from a stream of polls or minute bars."""
    job_class, schema = STREAMING_JOBS[job]
    _run_streaming_job(
        job_class(spark, out),
        read_file_stream(spark, inbox, schema, max_files=max_files),
        every,
    )


@command
def late_rows(
    spark: SparkSession, out: str, job: str | None = None
) -> list[HealthCheckResult]:
    """Count and show late-arriving rows that a job (the engine by default) could not fully apply."""
    late_df = (
        STREAMING_JOBS[job][0](spark, out).late_rows()
        if job
        else PollLedger(spark, out).late_polls()
    )
    if late_df is None:
        raise ValueError(f"the job {job} sets no rows aside")
    late_df.show()
    count = late_df.count()
    return [HealthCheckResult("late rows", not count, f"{count} set aside")]


@command
def follow_scores(
    spark: SparkSession, inbox: str, settings: str, out: str, every: float | None = None
) -> None:
    """Convert a stream of scores to signals, using hysteresis to avoid flipping between buy and sell."""
    job = ScoreHysteresis(spark, out, _load_settings(spark, settings).rules)
    job.start(
        read_file_stream(spark, inbox, schemas.SCORE_SCHEMA), every
    ).awaitTermination()


@command
def follow_files(
    spark: SparkSession,
    landing: str,
    out: str,
    symbols: Sequence[str] = (),
    watchlist: str | None = None,
    every: float | None = None,
    max_files: int | None = None,
) -> None:
    """Stream daily files from the landing folder into a minute-bar table."""
    folder = LandingFolder(spark, landing)
    job = DailyFileLoader(folder, out, _load_watchlist(spark, symbols, watchlist))
    job.start(folder.arrivals(max_files), every).awaitTermination()


@command
def follow_log(
    spark: SparkSession,
    log: str,
    out: str,
    dashboard: bool = False,
    numbered: bool = False,
    from_end: bool = False,
    every: float | None = None,
) -> None:
    """Stream the signal log to the dashboard as normalised events."""
    job = (DashboardFeed if dashboard else SignalFeed)(spark, out, numbered)
    lines_df = read_file_stream(spark, log, "value string", "text")
    if from_end:
        job.skip_to_end(lines_df)
    job.start(lines_df, every).awaitTermination()


@command
def show_feed(spark: SparkSession, out: str, symbol: str = ALL_SYMBOLS) -> None:
    """Show the symbol menu and events of the feed written by "follow-log --dashboard"."""
    events_df = DashboardFeed(spark, out).result()
    feed.build_symbol_menu(events_df).orderBy("menu_no").show(feed.FEED_ROWS + 1)
    feed.filter_feed(events_df, symbol).orderBy("feed_rank").drop("event_key").show(
        feed.FEED_ROWS, truncate=False
    )


@command
def health(
    spark: SparkSession,
    responses: str,
    symbols: Sequence[str] = (),
    watchlist: str | None = None,
    features: str | None = None,
    registry: str | None = None,
    trees: str | None = None,
) -> list[HealthCheckResult]:
    """Check before trading that the feed responds and that the feature table and model are readable."""
    responses_df = spark.read.parquet(responses)
    checks = [
        check_feed(
            feed_health(
                responses_df,
                _load_watchlist(spark, symbols, watchlist),
                get_latest_request_date(responses_df),
            )
        )
    ]
    if features:
        checks.append(check_feature_table(spark, features))
    if registry:
        checks.append(check_model(lambda: _load_model(spark, registry, trees)))
    return checks


@command
def parity(spark: SparkSession, bars: str, out: str) -> list[HealthCheckResult]:
    """Check that the live features match the research features."""
    return [
        check_parity(
            write_table(
                feature_parity(read_bar_table(spark, bars)), out, "feature_parity"
            )
        )
    ]


@command
def query(spark: SparkSession, name: str, data: str, out: str | None = None) -> None:
    """Run a predefined query on a data folder and show the first rows, or write the full result to --out."""
    result_df = QUERIES[name](spark, data)
    if out:
        write_table(result_df, out, name)
    else:
        result_df.show(truncate=False)


def _read_optional_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None


def _load_watchlist(
    spark: SparkSession, symbols: Sequence[str], path: str | None
) -> DataFrame:
    if bool(symbols) == bool(path):
        raise ValueError("give either --symbols or --watchlist")
    return _read_optional_table(spark, path) or create_literal_table(
        spark, ({"symbol": name} for name in symbols), "symbol string"
    )


def _parse_intervals(names: Sequence[str]) -> Sequence[Interval]:
    return [
        Interval.left_closed(name) for name in dict.fromkeys(names)
    ] or RESEARCH_INTERVALS


def _load_model(
    spark: SparkSession,
    registry: str | None,
    trees: str | None,
    pinned_version: str | None = None,
) -> TreeModel:
    return registries.load_chosen_model(
        spark, registry, pinned_version, _read_optional_table(spark, trees)
    )


def _load_settings(
    spark: SparkSession, path: str, registry: str | None = None
) -> EngineSettings:
    is_file = path.endswith((".yaml", ".yml", ".json"))
    settings = (
        read_settings(spark, path)
        if is_file
        else EngineSettings(load_engine_rules(spark, path))
    )
    return replace(settings, registry_path=registry or settings.registry_path)


def _parse_boosting_params(tree_count: int, entries: Sequence[str]) -> Boosting:
    overrides = {
        name: json.loads(value)
        for name, _, value in (entry.partition("=") for entry in entries)
    }
    if unknown_keys := overrides.keys() - vars(STANDARD_BOOSTING).keys():
        raise ValueError(
            f"unknown training settings: {', '.join(sorted(unknown_keys))}"
        )
    return replace(Boosting(tree_count), **overrides)


def _parse_alert_fields(entries: Sequence[str]) -> dict[str, Column | str]:
    return {
        name: value if has_value else col(name)
        for name, has_value, value in (e.partition("=") for e in entries)
    }


def _run_streaming_job(
    job: StreamJob, stream_df: DataFrame, every: float | None
) -> None:
    job.start(stream_df, every).awaitTermination()
    if (late_df := job.late_rows()) is not None and (count := late_df.count()):
        log.warning(
            "%d rows were delivered too late to take full effect; late-rows lists them",
            count,
        )
