"""DuckDB SQL reference implementations of the bar history queries."""

from barloom.queries.ingest_sql import FLATFILE_EXTRACT
from barloom.queries.shared_sql import (
    FINITE_PRICES,
    POLLED_BARS,
    RESEARCH_LABELS,
    RIGHT_CLOSED_LABELS,
    OHLCV_LIST,
    WEEK_LABELS,
    assign_bins_sql,
    resample_sql,
)

RESAMPLE_TIMEFRAMES = resample_sql("FROM minute_bars", RESEARCH_LABELS)

LIVE_INTERVAL_BARS = resample_sql("FROM minute_bars", RIGHT_CLOSED_LABELS)

WEEKLY_BARS = resample_sql("FROM minute_bars", WEEK_LABELS)

RECENT_BARS = """
SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) - 1)::INT AS bars_back
FROM minute_bars
QUALIFY bars_back < 400
"""

_SUMMARY_AGGREGATES = f"""
count(ts) AS bar_count, count(ts) FILTER (({FINITE_PRICES} AND isfinite(volume)) IS NOT TRUE) AS incomplete_bars,
min(ts) AS first_ts, max(ts) AS last_ts
"""

BAR_STORE_SUMMARY = f"""
SELECT false AS is_total, symbol, count(listed) > 0 AS watched, {_SUMMARY_AGGREGATES}
FROM minute_bars FULL JOIN (SELECT DISTINCT symbol, true AS listed FROM watchlist) USING (symbol)
GROUP BY symbol
UNION ALL
SELECT true, 'ALL', NULL, {_SUMMARY_AGGREGATES} FROM minute_bars
"""

STORE_APPEND_FILES = f"""
SELECT *, 'store' AS origin FROM minute_bars
UNION ALL
SELECT *, 'file' FROM ({FLATFILE_EXTRACT}) ANTI JOIN minute_bars USING (symbol, ts)
"""

STORE_UPSERT_POLLS = f"""
WITH polled AS (SELECT symbol, ts, {OHLCV_LIST} FROM ({POLLED_BARS}))
SELECT *, 'kept' AS outcome FROM minute_bars ANTI JOIN polled USING (symbol, ts)
UNION ALL
SELECT *, 'replaced' FROM polled SEMI JOIN minute_bars USING (symbol, ts)
UNION ALL
SELECT *, 'inserted' FROM polled ANTI JOIN minute_bars USING (symbol, ts)
"""

RESAMPLE_REFRESH = f"""
SELECT symbol, bar_interval, ts, {OHLCV_LIST}, was_stored IS NULL AS is_new
FROM ({resample_sql(STORE_UPSERT_POLLS, RESEARCH_LABELS)})
JOIN (SELECT DISTINCT symbol, bar_interval, bin AS ts FROM ({assign_bins_sql(POLLED_BARS, RESEARCH_LABELS)}))
    USING (symbol, bar_interval, ts)
LEFT JOIN (SELECT symbol, bar_interval, ts, true AS was_stored FROM ({RESAMPLE_TIMEFRAMES}))
    USING (symbol, bar_interval, ts)
"""
