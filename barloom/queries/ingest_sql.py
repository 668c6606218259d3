"""DuckDB reference SQL for the ingestion queries."""

from barloom.queries.shared_sql import (
    POLL_RESULTS,
    RESEARCH_LABELS,
    OHLCV_LIST,
    json_document,
    json_number,
    resample_sql,
)

_NUMERIC_COLUMNS = ("open", "high", "low", "close", "volume")
_REQUIRED_COLUMNS = ("ticker", "volume", "open", "close", "high", "low", "window_start")


def _column_position(column: str) -> str:
    normalized_name = (
        "regexp_replace(lower(names[i]), '[_-]', '', 'g')"
        if column == "window_start"
        else "lower(names[i])"
    )
    return f"list_max([i FOR i IN range(1, len(names) + 1) IF {normalized_name} = '{column.replace('_', '')}']) AS {column}_at"


_HEADERS = f"""
SELECT *, {", ".join(map(_column_position, _REQUIRED_COLUMNS))}
FROM (
    SELECT file_path, string_split(max(line) FILTER (line_no = 1), ',') AS names,
           count(*) FILTER (line_no <> 1) AS data_lines
    FROM flatfile_lines
    WHERE ends_with(file_path, '.csv.gz')
    GROUP BY file_path
)
"""

_IS_NUMBER = r"regexp_full_match(fields[{}_at], '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)?')"

_PARSED_LINES = f"""
SELECT *, CASE
    WHEN {" OR ".join(f"{column}_at IS NULL" for column in _REQUIRED_COLUMNS)} THEN 'bad_header'
    WHEN len(fields) <> len(names) THEN 'field_count'
    WHEN fields[ticker_at] = '' THEN 'no_ticker'
    WHEN NOT regexp_full_match(fields[window_start_at], '[+-]?[0-9]+')
         OR try_cast(fields[window_start_at] AS BIGINT) IS NULL THEN 'bad_time'
    WHEN NOT ({" AND ".join(map(_IS_NUMBER.format, _NUMERIC_COLUMNS))}) THEN 'bad_number'
END AS reason
FROM (
    SELECT *, string_split(line, ',') AS fields
    FROM flatfile_lines JOIN ({_HEADERS}) USING (file_path)
    WHERE line_no <> 1
)
"""

EXTRACTED_BARS_WITH_FILES = f"""
SELECT symbol, ts, {OHLCV_LIST}, file_path
FROM (
    SELECT file_path, line_no, upper(fields[ticker_at]) AS symbol,
           try_cast(fields[window_start_at] AS BIGINT) AS nanos,
           make_timestamptz(nanos // 1000 - IF(nanos % 1000 < 0, 1, 0)) AS ts,
           {", ".join(f"try_cast(fields[{name}_at] AS DOUBLE) AS {name}" for name in _NUMERIC_COLUMNS)}
    FROM ({_PARSED_LINES})
    WHERE reason IS NULL
)
WHERE symbol IN (SELECT symbol FROM watchlist)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY file_path, line_no) = 1
"""

FLATFILE_EXTRACT = f"SELECT symbol, ts, {OHLCV_LIST} FROM ({EXTRACTED_BARS_WITH_FILES})"

FLATFILE_REJECTED_LINES = f"SELECT file_path, line_no, reason, line FROM ({_PARSED_LINES}) WHERE reason IS NOT NULL"

FLATFILE_HEADER_AUDIT = f"""
SELECT file_path, missing_columns = '' AS usable, missing_columns, names[window_start_at] AS time_column, data_lines
FROM (
    SELECT *, concat_ws(',', {", ".join(f"IF({c}_at IS NULL, '{c}', NULL)" for c in _REQUIRED_COLUMNS)}) AS missing_columns
    FROM ({_HEADERS})
)
"""

FLATFILE_SYNC = """
WITH days AS (
    SELECT DATE '2024-01-01' + n::INT AS trade_date FROM range(366) AS numbers(n)
), offered AS (
    SELECT string_split(file_path, '/')[-1] AS name, count(DISTINCT file_path) AS files, count(*) AS lines
    FROM flatfile_lines
    GROUP BY name
), statuses AS (
    SELECT *, CASE WHEN trade_date IN (SELECT (ts AT TIME ZONE 'UTC')::DATE FROM minute_bars) THEN 'skipped'
                   WHEN files > 0 THEN 'downloaded' ELSE 'missing' END AS status
    FROM days LEFT JOIN offered ON name = strftime(trade_date, '%Y-%m-%d.csv.gz')
)
SELECT trade_date, strftime(trade_date, '%Y/%m/%Y-%m-%d.csv.gz') AS remote_key, status,
       IF(status = 'downloaded', files, 0) AS files_landed, IF(status = 'downloaded', lines, 0) AS lines_landed
FROM statuses
"""

INGEST_END_TO_END = f"""
WITH minutes AS ({FLATFILE_EXTRACT})
SELECT symbol, bar_interval, count(*) AS bar_count, min(ts) AS first_ts, max(ts) AS last_ts,
       max(high) FILTER (isfinite(high)) AS highest, min(low) FILTER (isfinite(low)) AS lowest,
       coalesce(sum(volume) FILTER (isfinite(volume)), 0) AS total_volume
FROM (SELECT *, '1min' AS bar_interval FROM minutes UNION ALL BY NAME {resample_sql("FROM minutes", RESEARCH_LABELS)})
GROUP BY symbol, bar_interval
"""

FILE_INVENTORY = """
SELECT coalesce(array_to_string(string_split(file_path, '/')[:-2], '/'), '') AS folder,
       CASE WHEN ends_with(file_path, '.csv.gz') THEN 'raw'
            WHEN ends_with(file_path, '.parquet') THEN 'processed' ELSE 'other' END AS file_kind,
       count(DISTINCT file_path) AS file_count, count(*) AS line_count, sum(strlen(line) + 1)::BIGINT AS text_bytes
FROM flatfile_lines
GROUP BY folder, file_kind
"""

_USABLE_METADATA = f"""
SELECT * FROM (SELECT run_id, stage, {json_document("body")} AS doc FROM run_metas)
WHERE stage IN ('download', 'extract', 'resample') AND len(json_keys(doc)) > 0
"""

_RESAMPLED_SYMBOLS = f"""
SELECT run_id, pair.key AS symbol, pair.value AS entry
FROM (
    SELECT run_id, unnest(map_entries(try_cast(json_extract(doc, '$.symbols') AS MAP(VARCHAR, JSON)))) AS pair
    FROM ({_USABLE_METADATA})
    WHERE stage = 'resample'
)
"""

RUN_RESAMPLE_COUNTS = f"""
SELECT run_id, symbol, pair.key AS bar_interval, pair.value AS bar_count,
       (entry ->> '$.source_rows')::BIGINT AS source_rows,
       entry ->> '$.ts_min' AS ts_min, entry ->> '$.ts_max' AS ts_max
FROM (
    SELECT *, unnest(map_entries(try_cast(json_extract(entry, '$.freq_counts') AS MAP(VARCHAR, BIGINT)))) AS pair
    FROM ({_RESAMPLED_SYMBOLS})
)
"""


def _stage_count(stage: str, field: str) -> str:
    return f"max(coalesce(try_cast(doc ->> '$.{field}' AS BIGINT), 0)) FILTER (stage = '{stage}')"


INGEST_RUN_SUMMARY = f"""
WITH runs AS (
    SELECT run_id,
           count(*) FILTER (stage = 'download') > 0 AS has_download,
           count(*) FILTER (stage = 'extract') > 0 AS has_extract,
           count(*) FILTER (stage = 'resample') > 0 AS has_resample,
           {_stage_count("download", "downloaded")} AS downloaded,
           {_stage_count("download", "skipped")} AS skipped,
           {_stage_count("download", "missing")} AS missing,
           {_stage_count("download", "error")} AS errors,
           {_stage_count("extract", "rows_total")} AS rows_total,
           max(doc ->> '$.ts_min') FILTER (stage = 'extract') AS ts_min,
           max(doc ->> '$.ts_max') FILTER (stage = 'extract') AS ts_max,
           sum({json_number("doc", "elapsed_seconds")}) AS elapsed_seconds
    FROM (SELECT DISTINCT run_id FROM run_metas) LEFT JOIN ({_USABLE_METADATA}) USING (run_id)
    GROUP BY run_id
), symbols AS (
    SELECT run_id, count(*) AS entries FROM ({_RESAMPLED_SYMBOLS}) WHERE len(json_keys(entry)) > 0 GROUP BY run_id
), counts AS (
    SELECT run_id, sum(bar_count)::BIGINT AS bars FROM ({RUN_RESAMPLE_COUNTS}) GROUP BY run_id
)
SELECT runs.* EXCLUDE (elapsed_seconds),
       IF(has_resample, coalesce(entries, 0), NULL) AS symbols_resampled,
       IF(has_resample, coalesce(bars, 0), NULL) AS resampled_rows,
       elapsed_seconds
FROM runs LEFT JOIN symbols USING (run_id) LEFT JOIN counts USING (run_id)
"""

API_RESPONSE_BARS = f"""
SELECT request_id, (position - 1)::INT AS element_no, request_date, symbol,
       make_timestamptz((result ->> '$.t')::BIGINT * 1000) AS ts,
       {", ".join(f"{json_number('result', name[0])} AS {name}" for name in _NUMERIC_COLUMNS)}
FROM (
    SELECT request_id, request_date, symbol, unnest(results) AS result, generate_subscripts(results, 1) AS position
    FROM (SELECT *, json_extract({json_document("body")}, '$.results[*]') AS results FROM api_responses)
)
WHERE json_type(result, '$.t') IN ('BIGINT', 'UBIGINT')
"""

_LATEST_RESPONSES = f"""
SELECT symbol, request_date, request_id, json_valid(body) AS well_formed, coalesce(bars, 0) AS bars, last_ts
FROM api_responses LEFT JOIN (
    SELECT request_id, count(*) AS bars, max(ts) AS last_ts FROM ({API_RESPONSE_BARS}) GROUP BY request_id
) USING (request_id)
QUALIFY request_id = max(request_id) OVER (PARTITION BY symbol, request_date)
"""

DAY_BARS_WITH_FALLBACK = f"""
WITH latest AS ({_LATEST_RESPONSES})
SELECT asked.symbol, asked.request_date, ts, served.request_date AS served_date,
       served.request_date <> asked.request_date AS used_fallback, {OHLCV_LIST}
FROM latest AS asked
ASOF JOIN (FROM latest WHERE bars > 0) AS served
    ON asked.symbol = served.symbol AND asked.request_date >= served.request_date
JOIN ({API_RESPONSE_BARS}) AS bar ON bar.request_id = served.request_id
QUALIFY element_no = max(element_no) OVER (PARTITION BY asked.symbol, asked.request_date, ts)
"""

REPLAY_EXTRACT = f"""
SELECT symbol, ts, {OHLCV_LIST}
FROM ({API_RESPONSE_BARS})
WHERE request_date >= (SELECT max(request_date) - 5 FROM api_responses) AND symbol IN (SELECT symbol FROM watchlist)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY request_id DESC, element_no DESC) = 1
"""

FEED_HEALTH = f"""
WITH latest AS ({_LATEST_RESPONSES}), watched AS (
    SELECT DISTINCT symbol, (SELECT max(request_date) FROM api_responses) AS request_date FROM watchlist
), checked AS (
    SELECT symbol, request_date - IF(bars > 0, 0, 1) AS request_date
    FROM watched LEFT JOIN latest USING (symbol, request_date)
)
SELECT symbol, request_date AS checked_date,
       CASE WHEN bars > 0 THEN 'ok' WHEN well_formed THEN 'no_data' ELSE 'failed' END AS status,
       coalesce(bars, 0) AS bar_count, last_ts, status <> 'failed' AS healthy
FROM checked LEFT JOIN latest USING (symbol, request_date)
"""

POLL_CHECKS = f"""
SELECT poll_id, symbol, (polled_at AT TIME ZONE 'America/New_York')::DATE AS market_date,
       CASE WHEN (polled_at AT TIME ZONE 'UTC')::DATE > market_date THEN 'future_date'
            WHEN bars IS NULL THEN 'no_data' ELSE 'ok' END AS status,
       coalesce(len(results), 0) AS received, coalesce(bars, 0) AS admitted, first_ts, last_ts
FROM (SELECT DISTINCT * FROM live_polls) LEFT JOIN (
    SELECT poll_id, count(*) AS bars, min(ts) AS first_ts, max(ts) AS last_ts
    FROM ({POLL_RESULTS}) WHERE admitted GROUP BY poll_id
) USING (poll_id)
"""

POLL_BACKOFF = f"""
SELECT mode_name, symbol, last_polled_at,
       coalesce(list_position(newest_first, 'ok') - 1, len(newest_first)) AS fruitless_polls,
       [0, 30, 60, 120, 240, 300][least(fruitless_polls, 5) + 1] AS wait_seconds,
       last_polled_at + to_seconds(wait_seconds) AS retry_at
FROM (
    SELECT mode_name, symbol, max(polled_at) AS last_polled_at,
           list(status ORDER BY polled_at DESC, poll_id DESC) AS newest_first
    FROM ({POLL_CHECKS}) JOIN (SELECT DISTINCT poll_id, mode_name, polled_at FROM live_polls) USING (poll_id)
    GROUP BY mode_name, symbol
)
"""

TICK_HOURLY_BARS = f"""
SELECT event_type AS symbol, hour_start AS ts,
       first(value ORDER BY ticks.ts, event_id, value) AS open, max(value) AS high, min(value) AS low,
       last(value ORDER BY ticks.ts, event_id, value) AS close,
       sum(IF(json_type(doc, '$.k') IN ('BIGINT', 'UBIGINT'), try_cast(doc ->> '$.k' AS DOUBLE), 0)) AS volume
FROM (SELECT *, date_trunc('hour', ts) AS hour_start, {json_document("props")} AS doc FROM events) AS ticks
WHERE event_type IS NOT NULL AND hour_start IS NOT NULL AND isfinite(value)
GROUP BY event_type, hour_start
"""
