"""DuckDB SQL for the final result of each streaming job, as a single batch query over the full table."""

from barloom.queries.features_sql import BAR_FEATURES, FEATURE_LIST, indicators_sql
from barloom.queries.ingest_sql import EXTRACTED_BARS_WITH_FILES
from barloom.queries.shared_sql import (
    LIVE_LABELS,
    POLLED_BARS,
    POLL_RESULTS,
    OHLCV_LIST,
    resample_sql,
)
from barloom.queries.signals_sql import (
    DASHBOARD_EVENTS,
    HYSTERESIS_COLUMN_LIST,
    NEWEST_EVENTS,
    hysteresis_sql,
)

STREAM_BAR_CACHE = f"""
SELECT * FROM ({POLLED_BARS}) QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 5000
"""

STREAM_BAR_CHANGES = f"""
WITH counting AS (
    FROM ({POLL_RESULTS}) WHERE admitted QUALIFY position = max(position) OVER (PARTITION BY poll_id, ts)
), changes AS (
    FROM counting
    QUALIFY [{OHLCV_LIST}] IS DISTINCT FROM lag([{OHLCV_LIST}]) OVER (PARTITION BY symbol, ts ORDER BY polled_at, poll_id)
)
SELECT symbol, ts, (row_number() OVER (PARTITION BY symbol, ts ORDER BY polled_at, poll_id) - 1)::INT AS revision,
       poll_id, {OHLCV_LIST}
FROM changes
"""

_ARRIVAL_CLASSES = ("fresh", "late", "repeats", "too_old", "no_time")

STREAM_LATE_BARS = f"""
SELECT symbol, polls, {", ".join(f"count(*) FILTER (class = '{name}') AS {name}" for name in _ARRIVAL_CLASSES)}
FROM (SELECT symbol, count(DISTINCT poll_id) AS polls FROM live_polls GROUP BY symbol)
LEFT JOIN (
    SELECT symbol, CASE
        WHEN ts IS NULL THEN 'no_time'
        WHEN NOT admitted THEN 'too_old'
        WHEN row_number() OVER (PARTITION BY symbol, ts, admitted ORDER BY polled_at, poll_id, position) > 1
            THEN 'repeats'
        WHEN ts < max(ts) FILTER (admitted) OVER (
            PARTITION BY symbol ORDER BY polled_at, poll_id RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        ) THEN 'late'
        ELSE 'fresh' END AS class
    FROM ({POLL_RESULTS})
) USING (symbol)
GROUP BY symbol, polls
"""

STREAM_INTERVAL_BARS = resample_sql(POLLED_BARS, LIVE_LABELS)

STREAM_LATEST_FEATURES = f"""
SELECT symbol, bar_interval, ts, bar_no AS bar_count, close AS price, {FEATURE_LIST}
FROM ({indicators_sql(resample_sql(STREAM_BAR_CACHE, LIVE_LABELS), "symbol, bar_interval")})
WHERE bars_after = 0 AND bar_no >= 150
"""

STREAM_HYSTERESIS = f"SELECT {HYSTERESIS_COLUMN_LIST} FROM ({hysteresis_sql('FROM scored_bars', 'score_id')})"

STREAM_REPLAY_CLOSED_BARS = f"""
SELECT symbol, ts, {OHLCV_LIST}
FROM ({resample_sql("FROM minute_bars", {"10m": LIVE_LABELS["10m"]})})
WHERE ts < (SELECT max(ts) - INTERVAL 400 MINUTE FROM minute_bars)
"""

STREAM_REPLAY_FEATURES = (
    f"SELECT symbol, ts, close, {FEATURE_LIST} FROM ({BAR_FEATURES})"
)

STREAM_FLATFILE_EXTRACT = EXTRACTED_BARS_WITH_FILES

SIGNAL_FEED_STREAM = DASHBOARD_EVENTS

DASHBOARD_FEED = NEWEST_EVENTS
