"""DuckDB SQL fragments shared by the reference queries, written for readability rather than performance."""

from collections.abc import Mapping

OHLCV_LIST = "open, high, low, close, volume"
FINITE_PRICES = (
    "isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)"
)
USABLE_BARS = f"SELECT * FROM minute_bars WHERE {FINITE_PRICES} AND isfinite(volume)"

# Interval widths in minutes.
RESEARCH_MINUTES = {
    "2min": 2,
    "3min": 3,
    "5min": 5,
    "10min": 10,
    "15min": 15,
    "30min": 30,
    "1H": 60,
    "4H": 240,
    "1D": 1440,
}
LIVE_MINUTES = {"2m": 2, "3m": 3, "5m": 5, "10m": 10, "4h": 240, "1d": 1440}


def _time_bucket(minutes: int, ts_expr: str) -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTE, ({ts_expr}) AT TIME ZONE 'UTC')"


RESEARCH_LABELS = {
    name: _time_bucket(minutes, "ts") for name, minutes in RESEARCH_MINUTES.items()
}
RIGHT_CLOSED_LABELS = {
    name: f"{_time_bucket(minutes, 'ts - INTERVAL 1 MICROSECOND')} + INTERVAL {minutes} MINUTE"
    for name, minutes in LIVE_MINUTES.items()
}
WEEK_LABELS = {"1w": "date_trunc('week', ts AT TIME ZONE 'UTC') + INTERVAL 6 DAY"}
LIVE_LABELS = {**RIGHT_CLOSED_LABELS, **WEEK_LABELS}


def assign_bins_sql(bars_sql: str, bin_labels: Mapping[str, str]) -> str:
    """Build SQL that explodes each bar into one row per interval, with ``bar_interval`` and its ``bin`` timestamp."""
    bin_exprs = ", ".join(
        f"({label}) AT TIME ZONE 'UTC'" for label in bin_labels.values()
    )
    return f"SELECT *, unnest({list(bin_labels)}) AS bar_interval, unnest([{bin_exprs}]) AS bin FROM ({bars_sql})"


def resample_sql(bars_sql: str, bin_labels: Mapping[str, str]) -> str:
    return f"""
    SELECT symbol, bar_interval, bin AS ts, o AS open, h AS high, l AS low, c AS close, v AS volume
    FROM (
        SELECT symbol, bar_interval, bin,
               arg_min(open, ts) FILTER (isfinite(open)) AS o,
               max(high) FILTER (isfinite(high)) AS h,
               min(low) FILTER (isfinite(low)) AS l,
               arg_max(close, ts) FILTER (isfinite(close)) AS c,
               coalesce(sum(volume) FILTER (isfinite(volume)), 0) AS v
        FROM ({assign_bins_sql(bars_sql, bin_labels)})
        GROUP BY symbol, bar_interval, bin
    )
    WHERE o IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL AND c IS NOT NULL
    """


def json_document(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text} END"


def json_number(document: str, field: str) -> str:
    return f"""CASE WHEN json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               THEN try_cast({document} ->> '$.{field}' AS DOUBLE) END"""


POLL_RESULTS = """
SELECT symbol, poll_id, polled_at, position, make_timestamptz(result.t * 1000) AS ts,
       result.o AS open, result.h AS high, result.l AS low, result.c AS close, result.v AS volume,
       result.t * 1000 >= epoch_us(polled_at) - IF(mode_name = 'swing', 800, 400) * 60000000::BIGINT AS admitted
FROM (
    SELECT *, unnest(results) AS result, generate_subscripts(results, 1) AS position
    FROM (SELECT DISTINCT * FROM live_polls)
)
"""

POLLED_BARS = f"""
SELECT symbol, ts, {OHLCV_LIST}, poll_id
FROM ({POLL_RESULTS})
WHERE admitted
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY polled_at DESC, poll_id DESC, position DESC) = 1
"""

SERVED_ENTRIES = """
SELECT *, [v FOR v IN versions IF v.model_version = wanted][-1] AS entry
FROM (SELECT *, coalesce(nullif(override_version, ''), nullif(active_version, '')) AS wanted FROM model_registry)
"""
