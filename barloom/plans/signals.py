"""Batch trade signal jobs: backfill and backtest the full history, and export signals from stored scores to logs."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from barloom.functions.trading import MIN_LIVE_BARS
from barloom.models.trees import TreeModel
from barloom.operators import risk
from barloom.operators.indicators import feature_chunks
from barloom.operators.labels import barrier_outcomes
from barloom.operators.partitions import repartition_by_keys
from barloom.operators.pieces import BUCKET_COLUMN
from barloom.operators.resample import resample_and_materialize
from barloom.operators.series import BY_INTERVAL, CHUNK, Chunks, SeriesSpec
from barloom.operators.signals import (
    DECISION_COLUMNS,
    SIGNAL_COLUMNS,
    SIGNAL_SERIES,
    classify,
    apply_hysteresis,
    filter_tradable,
    with_rules,
)
from barloom.schemas import FEATURES, INTERVAL_BAR_KEY
from barloom.scratch import materialize
from barloom.session import run_concurrently
from barloom.sources.settings import Rule, get_configured_intervals
from barloom.sources.signal_log import build_log_lines
from barloom.sources.tables import write_table


def backfill(
    bars: DataFrame,
    rules: Sequence[Rule],
    model: TreeModel,
    out: str,
    series: SeriesSpec = BY_INTERVAL,
) -> DataFrame:
    """Write every signal that the live engine's rules would have emitted over a minute bar history.

    Each bar is scored once, regardless of how many modes evaluate it. Blocked and non-tradable bars still
    update the previous signal, so they are filtered out only after hysteresis is applied.
    """
    _, chunks = _prepare_bars_and_features(bars, rules, series)
    return write_table(_generate_signals(chunks, rules, model), out, "signals")


def backtest(
    bars: DataFrame,
    rules: Sequence[Rule],
    model: TreeModel,
    out: str,
    series: SeriesSpec = BY_INTERVAL,
) -> DataFrame:
    """Write the ``backfill`` signals and report how often each class hit take-profit, stop-loss or neither.

    ``profit_rate`` excludes pending signals, and ``base_rate`` is the same rate over all evaluated bars
    in the series. Sell signals use the same barriers, so a low profit rate is better for them.
    """
    keys = ["symbol", "bar_interval"]
    resampled_bars, chunks = _prepare_bars_and_features(bars, rules, series)
    signals, outcomes = run_concurrently(
        bars.sparkSession,
        lambda: write_table(_generate_signals(chunks, rules, model), out, "signals"),
        lambda: materialize(
            barrier_outcomes(
                resampled_bars, MIN_LIVE_BARS, series, routes=chunks.routes
            ),
            "outcomes",
        ),
    )
    profit_rate = expr(
        "try_divide(count_if(outcome = 'profit'), count_if(outcome != 'pending'))"
    )
    outcome_aliases = {
        "profit": "profits",
        "stop": "stops",
        "timeout": "timeouts",
        "pending": "pending",
    }
    counts = (
        count_if(col("outcome") == outcome).alias(name)
        for outcome, name in outcome_aliases.items()
    )
    # A bar has at most one outcome, but may have one signal per mode.
    row_count = max(signals.count(), chunks.routes.bars)
    partitioned_signals, partitioned_outcomes = (
        repartition_by_keys(df, row_count, *INTERVAL_BAR_KEY)
        for df in (signals, outcomes)
    )
    class_stats = partitioned_signals.join(
        partitioned_outcomes, list(INTERVAL_BAR_KEY)
    ).groupBy(*SIGNAL_SERIES, "signal")
    class_stats = class_stats.agg(
        count("*").alias("signals"), *counts, profit_rate.alias("profit_rate")
    )
    report = class_stats.join(
        outcomes.groupBy(*keys).agg(profit_rate.alias("base_rate")), keys
    )
    return write_table(
        report.select(*class_stats.columns, "base_rate"), out, "backtest"
    )


def export_signals(signals: DataFrame, out: str, run_mode: str) -> None:
    """Append signals to the logs in ``out`` as new files, leaving existing lines unchanged."""
    logs = build_log_lines(signals, run_mode)
    writes = (
        partial(lines.write.mode("append").text, f"{out}/{name}")
        for name, lines in logs.items()
    )
    run_concurrently(signals.sparkSession, *writes)


def _prepare_bars_and_features(
    bars: DataFrame, rules: Sequence[Rule], series: SeriesSpec
) -> tuple[DataFrame, Chunks]:
    """Return materialized bars for the configured intervals, and their chunks with all features computed."""
    intervals = get_configured_intervals(rules)
    minute_count = bars.count()
    resampled_bars = resample_and_materialize(bars, intervals, minute_count)
    # Each minute belongs to one bar per interval, which gives an upper bound on the resampled row count.
    series = replace(series, expected_bars=minute_count * len(intervals))
    return resampled_bars, feature_chunks(
        resampled_bars,
        series,
        before=max(risk.get_volatility_windows(rules), default=0),
    )


def _generate_signals(
    chunks: Chunks, rules: Sequence[Rule], model: TreeModel
) -> DataFrame:
    vectors = risk.with_close_stddevs(chunks, rules).own_rows(MIN_LIVE_BARS)
    vectors = vectors.selectExpr(
        *INTERVAL_BAR_KEY,
        *FEATURES,
        "close AS price",
        "close_spreads",
        f"{CHUNK} AS {BUCKET_COLUMN}",
    )
    decisions = risk.with_risk_gates(
        classify(with_rules(model.score(vectors, FEATURES), rules))
    )
    signals = apply_hysteresis(
        decisions.select(*DECISION_COLUMNS, BUCKET_COLUMN), ["ts"], chunks.routes.bars
    )
    return filter_tradable(signals).where("passes").select(*SIGNAL_COLUMNS)
