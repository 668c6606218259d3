"""The dashboard feed: the latest events, with consecutive duplicates removed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from barloom.functions.formulas import over, with_formulas
from barloom.operators.pieces import BUCKET_COLUMN, with_range_buckets
from barloom.operators.selection import top_n_per_key
from barloom.operators.summaries import ALL_SYMBOLS
from barloom.sources.signal_log import to_dashboard_events

FEED_ROWS = 200
DISPLAY_COLUMNS = (
    "event_time",
    "symbol",
    "bar_interval",
    "direction",
    "confidence_pct",
    "risk_blocked",
)

# Deduplication key: events that match on these columns represent the same signal.
_EVENT_KEY_COLUMNS = (
    "event_time",
    "symbol",
    "bar_interval",
    "direction",
    "confidence_pct",
)
_CLAMPED_CONFIDENCE = "CASE WHEN confidence_pct < 0 THEN 0 WHEN confidence_pct > 100 THEN 100 ELSE confidence_pct END"


def deduplicate_events(
    log_lines: DataFrame,
    previous_events: DataFrame | None = None,
    pieces: int | None = None,
) -> DataFrame:
    """Convert log lines to events, prepend any ``previous_events`` and drop consecutive duplicates.

    ``event_key`` is computed before confidence is clamped to 0..100 for display.
    """
    events = to_dashboard_events(
        with_range_buckets(log_lines, ["line_id"], pieces), BUCKET_COLUMN
    )
    key_parts = ", ".join(
        f"coalesce(string({name}), '')" for name in _EVENT_KEY_COLUMNS
    )
    keyed = events.selectExpr(
        "line_id",
        f"concat_ws('|', {key_parts}) AS event_key",
        *DISPLAY_COLUMNS,
        BUCKET_COLUMN,
    )
    keyed = with_formulas(keyed, confidence_pct=_CLAMPED_CONFIDENCE)
    if previous_events is not None:
        keyed = keyed.unionByName(previous_events.withColumn(BUCKET_COLUMN, lit(-1)))
    return drop_consecutive_duplicates(keyed)


def drop_consecutive_duplicates(events: DataFrame) -> DataFrame:
    """Drop events with the same ``event_key`` as the preceding event. The input must be range-bucketed.

    Only the first event of a bucket has its predecessor in another bucket. Those events are checked in a
    second, global window over just the first and last row of each bucket.
    """
    bucket_window = over([BUCKET_COLUMN], ["line_id"])
    lagged = with_formulas(
        events,
        _previous=f"lag(event_key) {bucket_window}",
        _next=f"lead(line_id) {bucket_window}",
    )
    boundary_rows = lagged.where("_previous IS NULL OR _next IS NULL")
    boundary_rows = with_formulas(
        boundary_rows, _across=f"lag(event_key) {over([], [BUCKET_COLUMN, 'line_id'])}"
    )
    columns = [name for name in events.columns if name != BUCKET_COLUMN]
    first_rows = boundary_rows.where(
        "_previous IS NULL AND event_key IS DISTINCT FROM _across"
    )
    return (
        lagged.where("event_key != _previous")
        .select(columns)
        .unionByName(first_rows.select(columns))
    )


def get_latest_events(events: DataFrame, limit: int = FEED_ROWS) -> DataFrame:
    """Return the latest ``limit`` events, with ``feed_rank`` 1 for the most recent."""
    latest = events.orderBy(desc("line_id")).limit(limit)
    return latest.selectExpr(
        "row_number() OVER (ORDER BY line_id DESC) AS feed_rank", "*"
    )


def get_latest_events_per_symbol(
    events: DataFrame, limit: int = FEED_ROWS
) -> DataFrame:
    """Return the latest ``limit`` events per non-empty symbol, with ``feed_rank`` 1 for its most recent."""
    return top_n_per_key(
        events.where("symbol != ''"), ["symbol"], "line_id", limit, rank="feed_rank"
    )


def build_symbol_menu(feed: DataFrame) -> DataFrame:
    """Build the filter options for a bounded feed: all symbols first, then each symbol in byte order."""
    aggs = (count("*").alias("shown"), F.max("line_id").alias("newest_line_id"))
    total_row = feed.agg(
        lit(0).alias("menu_no"), lit(ALL_SYMBOLS).alias("symbol"), *aggs
    )
    symbol_rows = feed.where("symbol != ''").groupBy("symbol").agg(*aggs)
    return total_row.unionByName(
        symbol_rows.selectExpr("row_number() OVER (ORDER BY symbol) AS menu_no", "*")
    )


def filter_feed(feed: DataFrame, symbol: str) -> DataFrame:
    """Filter the feed to the selected symbol, or return it unchanged for ``ALL_SYMBOLS``."""
    return feed if symbol == ALL_SYMBOLS else feed.where(col("symbol") == symbol)
