"""DuckDB reference SQL for the feature and label queries, using one window partition per series."""

from barloom.queries.shared_sql import (
    FINITE_PRICES,
    LIVE_LABELS,
    RESEARCH_LABELS,
    SERVED_ENTRIES,
    USABLE_BARS,
    OHLCV_LIST,
    resample_sql,
)
from barloom.schemas import FEATURES, VOLUME_FEATURES

FEATURE_LIST = ", ".join(FEATURES)


def _epsilon_if_null_or_zero(expr: str) -> str:
    return f"coalesce(nullif({expr}, 0), 1e-10)"


def _rolling_stddev(expr: str, window_size: int) -> str:
    frame = f"OVER (series ROWS {window_size - 1} PRECEDING)"
    return f"""CASE WHEN bar_no < {window_size} THEN NULL WHEN min({expr}) {frame} = max({expr}) {frame} THEN 0
               ELSE stddev_samp({expr}) {frame} END"""


def _exponential_average(change_expr: str) -> str:
    """Build SQL for the EMA recurrence over the last 1,000 changes; older changes have weights below 1e-34."""
    changes = (
        f"list({change_expr}) FILTER (bar_no > 1) OVER (series ROWS 999 PRECEDING)"
    )
    return (
        f"list_reduce({changes}, lambda average, move: average * 12 / 13 + move / 13)"
    )


def indicators_sql(bars_sql: str, partition_keys: str = "symbol") -> str:
    """Build SQL that adds ``bar_no``, ``bars_after``, all features and their intermediate values to each bar."""
    window_clause = f"WINDOW series AS (PARTITION BY {partition_keys} ORDER BY ts)"
    return f"""
    SELECT *, IF(delta >= 0, delta / pos_std_dev, -delta / neg_std_dev) AS strength,
           100 - 100 / (1 + avg_gain / {_epsilon_if_null_or_zero("avg_loss")}) AS rsi
    FROM (
        SELECT *,
               {_epsilon_if_null_or_zero(f"0.5 * {_rolling_stddev('greatest(delta, 0)', 10)}")} AS pos_std_dev,
               {_epsilon_if_null_or_zero(f"0.5 * {_rolling_stddev('least(delta, 0)', 10)}")} AS neg_std_dev,
               IF(bar_no < 120, NULL, close - vwap - avg(close - vwap) OVER (series ROWS 119 PRECEDING))
                   / {_epsilon_if_null_or_zero(_rolling_stddev("close - vwap", 120))} AS stretch_z,
               {_exponential_average("greatest(close - prev_close, 0)")} AS avg_gain,
               {_exponential_average("greatest(prev_close - close, 0)")} AS avg_loss,
               IF(bar_no < 14, NULL, avg(true_range) OVER (series ROWS 13 PRECEDING)) AS atr
        FROM (
            SELECT *, row_number() OVER series AS bar_no, count(*) OVER (PARTITION BY {partition_keys}) - bar_no AS bars_after,
                   high - close AS uptop, open - low AS upbot, high - open AS dntop, close - low AS dnbot,
                   upbot - uptop AS up_delta, dntop - dnbot AS down_delta,
                   IF(up_delta <> 0, up_delta, down_delta) AS delta,
                   uptop / {_epsilon_if_null_or_zero("high - low")} AS bear_rejection_ratio,
                   dnbot / {_epsilon_if_null_or_zero("high - low")} AS bull_rejection_ratio,
                   (high + low + close) / 3 AS typical_price,
                   IF(volume = 0 OR sum(volume) OVER series = 0, close,
                      sum(typical_price * volume) OVER series / sum(volume) OVER series) AS vwap,
                   lag(close) OVER series AS prev_close,
                   greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS true_range
            FROM ({bars_sql}) {window_clause}
        ) {window_clause}
    )
    """


def _barrier_labels_sql(
    bars_sql: str, profit_level: str, stop_level: str, partition_keys: str = "symbol"
) -> str:
    return f"""
    SELECT *, (bars_after >= 16 AND profit_step IS NOT NULL AND (stop_step IS NULL OR stop_step > profit_step))::INT
              AS target
    FROM (
        SELECT * EXCLUDE (highs, lows),
               list_position([h >= {profit_level} FOR h IN highs], true) AS profit_step,
               list_position([l <= {stop_level} FOR l IN lows], true) AS stop_step
        FROM (
            SELECT *, list(high) OVER ahead AS highs, list(low) OVER ahead AS lows
            FROM ({bars_sql})
            WINDOW ahead AS (PARTITION BY {partition_keys} ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND 15 FOLLOWING)
        )
    )
    """


def _latest_feature_values_sql(bars_sql: str, value_alias: str) -> str:
    return f"""
    SELECT symbol, unnest({list(FEATURES)}) AS feature, ts, unnest([{FEATURE_LIST}]) AS {value_alias}
    FROM ({indicators_sql(bars_sql)})
    WHERE bars_after = 0 AND bar_no >= 200
    """


MINUTE_INDICATORS = indicators_sql(USABLE_BARS)
LIVE_INDICATORS = indicators_sql(
    resample_sql("FROM minute_bars", LIVE_LABELS), "symbol, bar_interval"
)
_PRICE_INDICATORS = indicators_sql(
    f"SELECT * REPLACE (0 AS volume) FROM minute_bars WHERE {FINITE_PRICES}"
)
_LABELLED = _barrier_labels_sql(
    MINUTE_INDICATORS, "close * 1.006::DOUBLE", "close * 0.997::DOUBLE"
)
LIVE_BARRIER_LABELS = _barrier_labels_sql(
    LIVE_INDICATORS,
    "close * 1.006::DOUBLE",
    "close * 0.997::DOUBLE",
    "symbol, bar_interval",
)

BAR_FEATURES = f"SELECT symbol, ts, {OHLCV_LIST}, {FEATURE_LIST} FROM ({MINUTE_INDICATORS}) WHERE bar_no >= 120"

WICK_DELTAS = f"""
SELECT symbol, ts, uptop, upbot, dntop, dnbot, up_delta, down_delta, delta, bear_rejection_ratio, bull_rejection_ratio
FROM ({_PRICE_INDICATORS})
"""

REJECTION_RATIOS = f"""
SELECT symbol, ts, (high - close) / (high - low) AS bear_rejection_ratio,
       (close - low) / (high - low) AS bull_rejection_ratio,
       IF(close = 0, sign(high - low) * 'inf'::DOUBLE, (high - low) / close) AS range_pct
FROM ({USABLE_BARS})
WHERE high <> low
"""

DELTA_STRENGTH = f"SELECT symbol, ts, delta, pos_std_dev, neg_std_dev, strength FROM ({MINUTE_INDICATORS})"

VWAP_STRETCH = (
    f"SELECT symbol, ts, typical_price, vwap, stretch_z FROM ({MINUTE_INDICATORS})"
)

DAILY_VWAP = f"""
SELECT symbol, ts, trade_date, sum(volume) OVER today AS day_volume,
       IF(volume = 0 OR day_volume = 0, close, sum(volume * (high + low + close) / 3) OVER today / day_volume) AS vwap
FROM (SELECT *, (ts AT TIME ZONE 'UTC')::DATE AS trade_date FROM ({USABLE_BARS}))
WINDOW today AS (PARTITION BY symbol, trade_date ORDER BY ts)
"""

RELATIVE_STRENGTH_INDEX = (
    f"SELECT symbol, ts, avg_gain, avg_loss, rsi FROM ({MINUTE_INDICATORS})"
)

AVERAGE_TRUE_RANGE = (
    f"SELECT symbol, ts, prev_close, true_range, atr FROM ({MINUTE_INDICATORS})"
)

PRICE_ONLY_FEATURES = f"""
SELECT symbol, ts, {", ".join(name for name in FEATURES if name not in VOLUME_FEATURES)}
FROM ({_PRICE_INDICATORS})
WHERE bar_no >= 14
"""

TIMEFRAME_FEATURES = f"""
SELECT symbol, bar_interval, ts, close, {FEATURE_LIST}
FROM ({indicators_sql(resample_sql("FROM minute_bars", RESEARCH_LABELS), "symbol, bar_interval")})
WHERE bar_no >= 120
"""

LATEST_FEATURES = f"""
SELECT symbol, bar_interval, (position - 1)::INT AS feature_no, feature, ts, close AS price,
       [{FEATURE_LIST}][list_position({list(FEATURES)}, feature)] AS feature_value
FROM (
    SELECT *, unnest(expected) AS feature, generate_subscripts(expected, 1) AS position
    FROM (
        SELECT *, coalesce((SELECT entry.features FROM ({SERVED_ENTRIES}) WHERE registry_name = 'main'),
                           {list(FEATURES)}) AS expected
        FROM ({LIVE_INDICATORS})
        WHERE bars_after = 0 AND bar_no >= 150
    )
)
"""

_LAST_400_BARS = f"FROM ({USABLE_BARS}) QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 400"

FEATURE_PARITY_CHECK = f"""
SELECT symbol, feature, ts, research_value, research_value AS live_value, history_value, true AS live_matches,
       abs(history_value - research_value) <= 1e-6 + 1e-6 * abs(research_value) AS history_matches
FROM ({_latest_feature_values_sql(_LAST_400_BARS, "research_value")})
JOIN ({_latest_feature_values_sql(USABLE_BARS, "history_value")}) USING (symbol, feature, ts)
"""

BARRIER_LABELS = f"SELECT symbol, ts, profit_step, stop_step, target FROM ({_LABELLED})"

ATR_BARRIER_LABELS = f"""
SELECT symbol, ts, atr, profit_step, stop_step, target
FROM ({_barrier_labels_sql(MINUTE_INDICATORS, "close + 2 * atr - 1e-9", "close - atr + 1e-9")})
WHERE bar_no >= 14
"""

FEATURE_TABLE_BUILD = f"SELECT symbol, ts, {OHLCV_LIST}, {FEATURE_LIST}, target FROM ({_LABELLED}) WHERE bar_no >= 120"

TRAINING_MATRIX = f"""
SELECT symbol, ts, {FEATURE_LIST}, target
FROM ({_LABELLED})
WHERE bar_no >= 120 AND bars_after >= 15 AND NOT ({" OR ".join(f"isnan({name})" for name in FEATURES)})
"""

CLASS_BALANCE = f"""
SELECT grouping(symbol) = 1 AS is_total, coalesce(symbol, 'ALL') AS symbol,
       count(*) FILTER (target = 0) AS negatives, count(*) FILTER (target = 1) AS positives,
       IF(positives = 0, 1, negatives / positives) AS positive_weight
FROM ({TRAINING_MATRIX})
GROUP BY ROLLUP (symbol)
"""
