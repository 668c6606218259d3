"""Risk gates on volatility, true range and time of day, and position sizing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from barloom.functions.formulas import with_formulas
from barloom.functions.times import utc_hour
from barloom.functions.trading import MIN_LIVE_BARS, position_size
from barloom.operators.indicators import (
    DEFAULT_FEATURE_SETTINGS,
    filter_valid_bars,
    with_atr,
)
from barloom.operators.resample import resample_and_materialize
from barloom.operators.rolling import Moments, with_rolling_moments
from barloom.operators.series import BY_INTERVAL, BY_SYMBOL, Chunks, SeriesSpec
from barloom.operators.signals import SIGNAL_SERIES, with_rules
from barloom.sources.settings import Rule, get_configured_intervals

# A comparison with a null value, limit or list evaluates to null and never blocks a trade.
_BLOCK_CONDITIONS = {
    "volatility_blocked": "(close_std > rule.std_max) IS TRUE",
    "atr_blocked": "(atr > rule.atr_max OR atr < rule.atr_min) IS TRUE",
    "hour_blocked": "array_contains(rule.blocked_hours, _hour) IS TRUE",
}


def risk_gates(
    minute_bars: DataFrame, rules: Sequence[Rule], series: SeriesSpec = BY_INTERVAL
) -> DataFrame:
    """Evaluate each rule's risk gates on every bar of its interval that has enough history."""
    bars = resample_and_materialize(minute_bars, get_configured_intervals(rules))
    chunks = series.split(
        bars,
        before=max([DEFAULT_FEATURE_SETTINGS.atr_bars, *get_volatility_windows(rules)]),
    )
    evaluated = with_risk_gates(
        with_rules(
            with_close_stddevs(with_atr(chunks), rules).own_rows(MIN_LIVE_BARS), rules
        )
    )
    return evaluated.select(
        *SIGNAL_SERIES, "ts", "close_std", "atr", *_BLOCK_CONDITIONS, "passes"
    )


def get_volatility_windows(rules: Sequence[Rule]) -> list[int]:
    """Return the volatility gates' window lengths, skipping those under 2 bars, which have no standard deviation."""
    return sorted({rule.window_bars for rule in rules if rule.window_bars >= 2})


def with_close_stddevs(chunks: Chunks, rules: Sequence[Rule]) -> Chunks:
    """Add ``close_spreads``, a map from each volatility window length to the rolling standard deviation of closes."""
    windows = [Moments("close", length) for length in get_volatility_windows(rules)]
    entries = ", ".join(f"{window.bars}, {window.deviation}" for window in windows)
    return with_rolling_moments(chunks, *windows).add(
        close_spreads=f"cast(map({entries}) AS map<int, double>)"
    )


def with_risk_gates(df: DataFrame) -> DataFrame:
    """Add each gate's blocked flag and ``passes``. Requires ``rule``, ``ts``, ``atr`` and ``close_spreads``."""
    inputs = {
        "close_std": expr("try_element_at(close_spreads, rule.window_bars)"),
        "_hour": utc_hour("ts"),
    }
    return with_formulas(
        with_formulas(df.withColumns(inputs), **_BLOCK_CONDITIONS),
        passes=f"NOT ({' OR '.join(_BLOCK_CONDITIONS)})",
    )


def position_sizes(
    bars: DataFrame,
    equity: float = 100_000,
    risk_fraction: float = 0.005,
    series: SeriesSpec = BY_SYMBOL,
) -> DataFrame:
    """Compute the position size for an entry at each bar's close, with a stop distance of one ATR."""
    chunks = with_atr(
        series.split(filter_valid_bars(bars), before=DEFAULT_FEATURE_SETTINGS.atr_bars)
    )
    return chunks.own_rows(DEFAULT_FEATURE_SETTINGS.atr_bars).select(
        *series.keys,
        "ts",
        col("close").alias("price"),
        col("atr").alias("stop_distance"),
        position_size(col("atr"), equity, risk_fraction).alias("shares"),
    )
