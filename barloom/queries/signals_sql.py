"""DuckDB reference SQL for the batch signal queries."""

from barloom.queries.features_sql import (
    LIVE_BARRIER_LABELS,
    LIVE_INDICATORS,
    MINUTE_INDICATORS,
)
from barloom.queries.models_sql import SERVED_VERSION, scored
from barloom.queries.shared_sql import json_document, json_number

_RULES = """
SELECT mode_name, bar_interval, coalesce(weight, 1) AS weight, coalesce(poll_seconds, 60) AS poll_seconds,
       coalesce(prob_thresholds.strong_buy, 0.8) AS strong_buy, coalesce(prob_thresholds.buy, 0.6) AS buy,
       coalesce(prob_thresholds.sell, 0.4) AS sell, coalesce(prob_thresholds.strong_sell, 0.2) AS strong_sell,
       coalesce(volatility.window_bars, 50) AS window_bars, volatility.std_max,
       atr_limits.atr_min, atr_limits.atr_max, blocked_hours
FROM (SELECT *, unnest(list_distinct(derived_intervals)) AS bar_interval FROM engine_modes WHERE enabled)
LEFT JOIN interval_weights USING (bar_interval)
"""

_IS_TRADABLE = "(signal IN ('STRONG_BUY', 'STRONG_SELL') OR signal IN ('BUY', 'SELL') AND mode_name = 'intraday')"


def _classify_sql(scores_sql: str) -> str:
    return f"""
    SELECT *, model_proba * weight AS prob,
           CASE WHEN prob >= strong_buy THEN 'STRONG_BUY' WHEN prob >= buy THEN 'BUY'
                WHEN prob <= strong_sell THEN 'STRONG_SELL' WHEN prob <= sell THEN 'SELL'
                ELSE 'NEUTRAL' END AS raw_signal
    FROM ({scores_sql}) JOIN ({_RULES}) USING (bar_interval)
    WHERE isfinite(model_proba)
    """


def hysteresis_sql(scores_sql: str, order_by: str) -> str:
    """Build SQL that classifies scores and applies hysteresis to produce ``signal``.

    Folds over the raw signals since the last neutral, keeping the previous signal on a direct buy/sell reversal.
    """
    partition_keys = "mode_name, symbol, bar_interval"
    return f"""
    SELECT *, list_reduce(
        list(raw_signal) OVER (PARTITION BY {partition_keys}, neutrals ORDER BY {order_by}),
        lambda previous, raw:
            IF(previous LIKE '%BUY' AND raw LIKE '%SELL' OR previous LIKE '%SELL' AND raw LIKE '%BUY', previous, raw)
    ) AS signal, signal <> raw_signal AS held
    FROM (
        SELECT *, sum((raw_signal = 'NEUTRAL')::INT) OVER (PARTITION BY {partition_keys} ORDER BY {order_by}) AS neutrals
        FROM ({_classify_sql(scores_sql)})
    )
    """


HYSTERESIS_COLUMN_LIST = (
    "score_id, mode_name, symbol, bar_interval, ts, prob, raw_signal, signal, held"
)
_HYSTERESIS_SCORES = hysteresis_sql("FROM scored_bars", "ts, score_id")

SIGNAL_GRID = f"""
SELECT mode_name, unnest((SELECT list(DISTINCT symbol) FROM watchlist)) AS symbol, bar_interval, weight, poll_seconds,
       IF(mode_name = 'swing', 800, 400) AS lookback_minutes, strong_buy, buy, sell, strong_sell
FROM ({_RULES})
"""

SIGNAL_CLASSIFY = f"""
SELECT score_id, mode_name, symbol, bar_interval, ts, prob, raw_signal AS signal, {_IS_TRADABLE} AS should_trade
FROM ({_classify_sql("FROM scored_bars")})
"""

SIGNAL_HYSTERESIS = f"SELECT {HYSTERESIS_COLUMN_LIST} FROM ({_HYSTERESIS_SCORES})"

SIGNAL_EXPORT = f"""
SELECT run_mode, form AS record_form, IF(form = 'alert', NULL, ts) AS ts, symbol, bar_interval,
       IF(form = 'dashboard', NULL, mode_name) AS mode_name, signal,
       IF(form = 'dashboard', NULL, prob) AS prob, IF(form = 'dashboard', NULL, price) AS price,
       IF(form = 'dashboard', trunc(prob * 100)::BIGINT, NULL) AS confidence_pct,
       IF(form = 'dashboard', false, NULL) AS risk_blocked, IF(form = 'stream', model_version, NULL) AS model_version
FROM (
    SELECT *, unnest(['live', 'live', 'live', 'shadow', 'shadow']) AS run_mode,
           unnest(['dashboard', 'stream', 'alert', 'dashboard', 'stream']) AS form
    FROM ({_HYSTERESIS_SCORES})
    WHERE {_IS_TRADABLE}
)
"""

RISK_GATES = f"""
SELECT mode_name, symbol, bar_interval, ts, close_std, atr,
       coalesce(close_std > std_max, false) AS volatility_blocked,
       coalesce(atr > atr_max, false) OR coalesce(atr < atr_min, false) AS atr_blocked,
       coalesce(list_contains(blocked_hours, hour(ts AT TIME ZONE 'UTC')), false) AS hour_blocked,
       NOT (volatility_blocked OR atr_blocked OR hour_blocked) AS passes
FROM (
    SELECT *, IF(window_bars < 2 OR bar_no < window_bars, NULL, stddev_samp(close) OVER (
        PARTITION BY mode_name, symbol, bar_interval ORDER BY ts ROWS greatest(window_bars - 1, 0) PRECEDING
    )) AS close_std
    FROM ({LIVE_INDICATORS}) JOIN ({_RULES}) USING (bar_interval)
)
WHERE bar_no >= 150
"""

POSITION_SIZES = f"""
SELECT symbol, ts, close AS price, atr AS stop_distance, IF(atr <= 0, 0, floor(500 / atr + 1e-6))::BIGINT AS shares
FROM ({MINUTE_INDICATORS})
WHERE bar_no >= 14
"""

_LIVE_SCORES = scored(
    f"FROM ({LIVE_INDICATORS}) WHERE bar_no >= 150",
    "symbol, bar_interval, ts",
    SERVED_VERSION,
)

SIGNAL_BACKFILL = f"""
SELECT mode_name, symbol, bar_interval, ts, signal, prob, close AS price, model_version
FROM ({hysteresis_sql(_LIVE_SCORES, "ts")}) JOIN ({RISK_GATES}) USING (mode_name, symbol, bar_interval, ts)
WHERE passes AND {_IS_TRADABLE}
"""

SIGNAL_BACKTEST = f"""
SELECT mode_name, symbol, bar_interval, signal, count(*) AS signals,
       count(*) FILTER (target = 1) AS profits,
       count(*) FILTER (bars_after >= 16 AND target = 0 AND stop_step IS NOT NULL) AS stops,
       count(*) FILTER (bars_after >= 16 AND target = 0 AND stop_step IS NULL) AS timeouts,
       count(*) FILTER (bars_after < 16) AS pending,
       profits / nullif(signals - pending, 0) AS profit_rate, base_rate
FROM ({SIGNAL_BACKFILL}) JOIN (
    SELECT *, avg(target) FILTER (bars_after >= 16) OVER (PARTITION BY symbol, bar_interval) AS base_rate
    FROM ({LIVE_BARRIER_LABELS})
    WHERE bar_no >= 150
) USING (symbol, bar_interval, ts)
GROUP BY mode_name, symbol, bar_interval, signal, base_rate
"""

_NUMERIC_FIELDS = ("prob", "probability", "confidence", "confidence_pct", "price")

_RECORDS = f"""
SELECT line_id, doc, doc ->> '$.timestamp' AS event_time, doc ->> '$.symbol' AS symbol,
       doc ->> '$.interval' AS bar_interval, upper(coalesce(doc ->> '$.signal', doc ->> '$.direction')) AS signal,
       coalesce(json_extract(doc, '$.risk_blocked')::VARCHAR = 'true', false) AS risk_blocked,
       {", ".join(f"{json_number('doc', field)} AS given_{field}" for field in _NUMERIC_FIELDS)}
FROM (SELECT line_id, {json_document("line")} AS doc FROM signal_lines)
WHERE json_type(doc) = 'OBJECT'
"""

SIGNAL_LOG_TABLE = rf"""
SELECT line_id,
       CASE WHEN (doc ->> '$.direction') IS NOT NULL THEN 'dashboard' WHEN (doc ->> '$.prob') IS NOT NULL THEN 'stream'
            WHEN (doc ->> '$.probability') IS NOT NULL THEN 'alert' ELSE 'other' END AS record_form,
       IF(regexp_full_match(event_time, '\d\d\d\d-\d\d-\d\dT[0-9:.]+(Z|[+-][0-9:]+)'),
          try_cast(event_time AS TIMESTAMPTZ), NULL) AS ts,
       symbol, bar_interval, doc ->> '$.mode' AS mode_name, signal,
       coalesce(given_prob, given_probability, given_confidence_pct / 100,
                given_confidence / IF(given_confidence > 1, 100, 1)) AS prob,
       given_price AS price, doc ->> '$.version' AS model_version, risk_blocked
FROM ({_RECORDS})
"""

DASHBOARD_EVENTS = f"""
SELECT line_id, event_time, symbol, bar_interval, coalesce(signal, '') AS direction,
       trunc(coalesce(given_confidence_pct, IF(stated <= 1, stated * 100, stated)))::BIGINT AS confidence_pct,
       risk_blocked, doc ->> '$.reason' AS meta_reason, doc ->> '$.source' AS meta_source
FROM (SELECT *, coalesce(given_confidence, given_prob, given_probability) AS stated FROM ({_RECORDS}))
"""

_DISTINCT_EVENTS = f"""
SELECT line_id, event_key, event_time, symbol, bar_interval, direction,
       IF(confidence_pct IS NULL, NULL, least(greatest(confidence_pct, 0), 100)) AS confidence_pct, risk_blocked
FROM (
    SELECT *, concat(event_time, '|', symbol, '|', bar_interval, '|', direction, '|', confidence_pct) AS event_key
    FROM ({DASHBOARD_EVENTS})
)
QUALIFY event_key IS DISTINCT FROM lag(event_key) OVER (ORDER BY line_id)
"""

NEWEST_EVENTS = f"""
SELECT row_number() OVER (ORDER BY line_id DESC)::INT AS feed_rank, * FROM ({_DISTINCT_EVENTS}) QUALIFY feed_rank <= 200
"""

SYMBOL_FEEDS = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY line_id DESC)::INT AS feed_rank,
       * EXCLUDE (symbol, event_key)
FROM ({_DISTINCT_EVENTS})
WHERE symbol <> ''
QUALIFY feed_rank <= 200
"""

DASHBOARD_SYMBOL_MENU = f"""
WITH feed AS ({NEWEST_EVENTS})
SELECT 0 AS menu_no, 'ALL' AS symbol, count(*) AS shown, max(line_id) AS newest_line_id FROM feed
UNION ALL
SELECT row_number() OVER (ORDER BY symbol)::INT, symbol, count(*), max(line_id)
FROM feed WHERE symbol <> '' GROUP BY symbol
"""
