"""Rules for converting a predicted probability into a trading decision."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, try_divide, when

# Signal classes by side and by strength.
NEUTRAL = "NEUTRAL"
BUY_SIDE = ("BUY", "STRONG_BUY")
SELL_SIDE = ("SELL", "STRONG_SELL")
STRONG = ("STRONG_BUY", "STRONG_SELL")

# The only mode that also trades on moderate signals.
EAGER_MODE = "intraday"

# Minimum number of bars required before a series is evaluated.
MIN_LIVE_BARS = 150

# Lookback window: maximum age of a usable bar in minutes, relative to the poll time.
DEFAULT_LOOKBACK_MINUTES = 400
LOOKBACK_MINUTES = {"swing": 800}
LONGEST_LOOKBACK_MINUTES = max(DEFAULT_LOOKBACK_MINUTES, *LOOKBACK_MINUTES.values())


def lookback_minutes(mode_name: Column) -> Column:
    overrides = [
        when(mode_name == name, minutes) for name, minutes in LOOKBACK_MINUTES.items()
    ]
    return coalesce(*overrides, lit(DEFAULT_LOOKBACK_MINUTES))


def signal_class(prob: Column, thresholds: Column) -> Column:
    """Map a probability to one of five signal classes. Thresholds are inclusive; buy takes precedence on overlap."""
    return (
        when(prob >= thresholds.strong_buy, "STRONG_BUY")
        .when(prob >= thresholds.buy, "BUY")
        .when(prob <= thresholds.strong_sell, "STRONG_SELL")
        .when(prob <= thresholds.sell, "SELL")
        .otherwise(NEUTRAL)
    )


def signal_side(signal: Column) -> Column:
    """Return 1 for buy signals, -1 for sell signals and 0 otherwise."""
    return (
        when(signal.isin(*BUY_SIDE), 1).when(signal.isin(*SELL_SIDE), -1).otherwise(0)
    )


def should_trade(signal: Column, mode_name: Column) -> Column:
    return signal.isin(*STRONG) | ((signal != NEUTRAL) & (mode_name == EAGER_MODE))


def position_size(stop_distance: Column, equity: float, risk_fraction: float) -> Column:
    """Return the number of whole shares that risks ``risk_fraction`` of ``equity`` at the stop, or 0 without a stop."""
    if equity <= 0 or risk_fraction <= 0:
        return lit(0).cast("bigint")
    # Add an epsilon so floating-point error does not round the result down by a share.
    shares = floor(try_divide(lit(equity * risk_fraction), stop_distance) + 1e-6)
    return when(stop_distance > 0, shares).otherwise(0)
