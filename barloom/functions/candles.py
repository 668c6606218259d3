"""Per-bar SQL expressions over the ``open``, ``high``, ``low``, ``close`` and ``volume`` columns."""

# Replaces zero denominators in the feature formulas.
EPSILON = 1e-10


def or_epsilon(value: str) -> str:
    """Return a SQL expression that replaces a zero or null ``value`` with ``EPSILON``."""
    return f"coalesce(nullif({value}, 0), {EPSILON})"


# Fractions of the bar's range above and below its close.
REJECTION_RATIOS = {
    "bear_rejection_ratio": f"(high - close) / {or_epsilon('high - low')}",
    "bull_rejection_ratio": f"(close - low) / {or_epsilon('high - low')}",
}

_UP_DELTA = "(open - low) - (high - close)"
_DOWN_DELTA = "(high - open) - (close - low)"

# Directional pressure: lower wick length minus upper wick length.
DELTA = f"CASE WHEN {_UP_DELTA} != 0 THEN {_UP_DELTA} ELSE {_DOWN_DELTA} END"

WICK_MEASURES = {
    "uptop": "high - close",
    "upbot": "open - low",
    "dntop": "high - open",
    "dnbot": "close - low",
    "up_delta": _UP_DELTA,
    "down_delta": _DOWN_DELTA,
    "delta": DELTA,
    **REJECTION_RATIOS,
}

# Range as a fraction of the close. A zero close gives infinity with the sign of the range.
RANGE_FRACTION = "coalesce(try_divide(high - low, close), (high - low) * double('inf'))"

TYPICAL_PRICE = "(high + low + close) / 3"

# High-low range, extended to include ``prev_close`` when it is not null.
TRUE_RANGE = "greatest(high - low, abs(high - prev_close), abs(low - prev_close))"

# Per-bar contributions to the cumulative VWAP numerator and denominator.
TURNOVER = {"traded_value": f"{TYPICAL_PRICE} * volume", "traded_volume": "volume"}

# Fall back to the close when the bar's volume or the cumulative volume is zero.
VWAP = "CASE WHEN volume != 0 AND traded_volume != 0 THEN traded_value / traded_volume ELSE close END"
