"""Batch trade signal queries: active rules, signal generation, signal logs and dashboard views."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barloom.functions.trading import should_trade
from barloom.operators import feed, risk, signals
from barloom.operators.signals import HYSTERESIS_COLUMNS, SIGNAL_COLUMNS, SIGNAL_SERIES
from barloom.plans.signals import backfill, backtest, export_signals
from barloom.queries.inputs import load_engine_rules, served_model
from barloom.scratch import materialize, scratch_folder
from barloom.session import run_concurrently
from barloom.sources.signal_log import (
    LIVE,
    SHADOW,
    read_written_logs,
    parse_typed_records,
)
from barloom.sources.tables import load_table, repartition_small_table, write_table


def signal_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored combination of mode, symbol and interval with its effective parameters."""
    return signals.signal_grid(
        load_table(spark, data_dir, "watchlist"), load_engine_rules(spark, data_dir)
    )


def signal_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored score's weighted probability and signal class for every mode that uses its interval."""
    classified_df = signals.classify_scores(
        load_table(spark, data_dir, "scored_bars"), load_engine_rules(spark, data_dir)
    )
    signal = col("raw_signal")
    is_tradable = should_trade(signal, col("mode_name")).alias("should_trade")
    return classified_df.select(
        "score_id", *SIGNAL_SERIES, "ts", "prob", signal.alias("signal"), is_tradable
    )


def signal_hysteresis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the stored scores with hysteresis to prevent direct reversals between buy and sell signals."""
    return _load_hysteresis_scores(spark, data_dir).select(*HYSTERESIS_COLUMNS)


def signal_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tradable signals to the logs in live and shadow modes, and read the records back."""
    tradable_df = materialize(
        signals.filter_tradable(_load_hysteresis_scores(spark, data_dir)).select(
            *SIGNAL_COLUMNS
        ),
        "signals",
    )

    def export_and_read(run_mode: str) -> DataFrame:
        output_dir = scratch_folder(spark, run_mode)
        export_signals(tradable_df, output_dir, run_mode)
        return read_written_logs(spark, output_dir).select(
            lit(run_mode).alias("run_mode"), "*"
        )

    live_df, shadow_df = run_concurrently(
        spark, partial(export_and_read, LIVE), partial(export_and_read, SHADOW)
    )
    return live_df.unionByName(shadow_df)


def risk_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each mode's volatility, ATR and time-of-day risk checks on the bars of its configured intervals."""
    return risk.risk_gates(
        load_table(spark, data_dir, "minute_bars"), load_engine_rules(spark, data_dir)
    )


def position_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position size at each bar, risking 0.5% of 100,000 in capital with a stop-loss one ATR away."""
    return risk.position_sizes(load_table(spark, data_dir, "minute_bars"))


def signal_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and store all signals the engine would have emitted over the full bar history."""
    bars_df = load_table(spark, data_dir, "minute_bars")
    output_dir = scratch_folder(spark, "backfill")
    return backfill(
        bars_df,
        load_engine_rules(spark, data_dir),
        served_model(spark, data_dir),
        output_dir,
    )


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest historical signals, counting take-profit, stop-loss and timeout outcomes per signal class."""
    bars_df = load_table(spark, data_dir, "minute_bars")
    output_dir = scratch_folder(spark, "backtest")
    return backtest(
        bars_df,
        load_engine_rules(spark, data_dir),
        served_model(spark, data_dir),
        output_dir,
    )


def signal_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse signal log records of all formats and write them to a single typed table."""
    records_df = parse_typed_records(
        repartition_small_table(load_table(spark, data_dir, "signal_lines"))
    )
    return write_table(records_df, scratch_folder(spark, "log"), "signal_records")


def symbol_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 events per symbol, after removing consecutive duplicates from the full log."""
    latest_df = feed.get_latest_events_per_symbol(
        feed.deduplicate_events(load_table(spark, data_dir, "signal_lines"))
    )
    return latest_df.select(
        "symbol",
        "feed_rank",
        "line_id",
        *(name for name in feed.DISPLAY_COLUMNS if name != "symbol")
    )


def dashboard_symbol_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's symbol filter options, each with its count among the latest 200 events."""
    return feed.build_symbol_menu(
        feed.get_latest_events(
            feed.deduplicate_events(load_table(spark, data_dir, "signal_lines"))
        )
    )


def _load_hysteresis_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.classify_with_hysteresis(
        load_table(spark, data_dir, "scored_bars"), load_engine_rules(spark, data_dir)
    )
