"""Transformations for live engine polls. Each poll returns a symbol's latest minute bars and overlaps earlier polls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count_if,
    expr,
    posexplode,
    size,
    struct,
    transform,
    unix_micros,
    when,
)

from barloom.functions.times import MINUTE, from_epoch_millis, local_date, utc_date
from barloom.functions.trading import LONGEST_LOOKBACK_MINUTES, lookback_minutes
from barloom.operators.lookup import join_lookup
from barloom.operators.selection import last_per_key
from barloom.schemas import BAR_COLUMNS, BAR_KEY, BAR_SCHEMA, PROVIDER_FIELDS

EXCHANGE_TIMEZONE = "America/New_York"

POLL_ORDER = ("polled_at", "poll_id")
ARRIVAL_ORDER = (*POLL_ORDER, "position")
POLLED_BAR_COLUMNS = (*BAR_COLUMNS, *ARRIVAL_ORDER)
POLLED_BAR_SCHEMA = f"{BAR_SCHEMA}, polled_at timestamp, poll_id bigint, position int"

# Maximum age of an accepted bar relative to its poll time, in microseconds.
LONGEST_LOOKBACK = LONGEST_LOOKBACK_MINUTES * MINUTE


def is_admitted(ts: Column) -> Column:
    """Return whether a bar at ``ts`` is within its poll's lookback window, or null if ``ts`` is null."""
    lookback_micros = lookback_minutes(col("mode_name")).cast("bigint") * MINUTE
    return unix_micros(ts) >= unix_micros("polled_at") - lookback_micros


def result_timestamps() -> Column:
    """Return an array of a poll's result timestamps, with null for any that are missing."""
    return transform(coalesce("results.t", array()), from_epoch_millis)


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls by ``poll_id``. Partial aggregation reduces duplicates before the shuffle."""
    return polls.dropDuplicates(["poll_id"])


def extract_accepted_bars(polls: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per result within the lookback window, with its arrival order and the poll's ``extra_cols``."""
    results = polls.select("*", posexplode("results").alias("position", "result"))
    value_cols = {
        name: col(f"result.{field}") for name, field in PROVIDER_FIELDS.items()
    }
    bars = results.withColumns({"ts": from_epoch_millis(col("result.t")), **value_cols})
    return bars.where(is_admitted(col("ts"))).select(*POLLED_BAR_COLUMNS, *extra_cols)


def get_latest_bar_versions(bars: DataFrame) -> DataFrame:
    """Return the latest version of each polled bar by arrival order. Duplicate polls do not affect the result."""
    return last_per_key(bars, BAR_KEY, ARRIVAL_ORDER)


def poll_checks(polls: DataFrame, *extra_cols: str) -> DataFrame:
    """Summarize each poll's results and flag requests for a date that is still in the future at the exchange."""
    enriched = polls.withColumns(
        {
            "market_date": local_date("polled_at", EXCHANGE_TIMEZONE),
            "_admitted": F.filter(result_timestamps(), is_admitted),
        }
    )
    status = (
        when(utc_date("polled_at") > col("market_date"), "future_date")
        .when(size("_admitted") == 0, "no_data")
        .otherwise("ok")
    )
    return enriched.select(
        "poll_id",
        "symbol",
        "market_date",
        status.alias("status"),
        expr("bigint(coalesce(array_size(results), 0)) AS received"),
        expr("bigint(size(_admitted)) AS admitted"),
        array_min("_admitted").alias("first_ts"),
        array_max("_admitted").alias("last_ts"),
        *extra_cols,
    ).distinct()


def poll_backoff(
    polls: DataFrame, initial_delay: int = 30, max_delay: int = 300
) -> DataFrame:
    """Compute the number of consecutive unsuccessful polls and the next retry time per mode and symbol.

    Uses exponential backoff to avoid overloading an unavailable feed: the delay, in seconds, doubles with
    each unsuccessful poll and resets after a poll with usable bars.
    """
    feed_key = ["mode_name", "symbol"]
    poll_order = struct(*POLL_ORDER)
    checks = poll_checks(polls, "mode_name", "polled_at")
    last_success = (
        checks.where("status = 'ok'")
        .groupBy(*feed_key)
        .agg(F.max(poll_order).alias("_success"))
    )
    failure_count = count_if(
        col("_success").isNull() | (poll_order > col("_success"))
    ).alias("fruitless_polls")
    stats = (
        join_lookup(checks, last_success, feed_key)
        .groupBy(*feed_key)
        .agg(F.max("polled_at").alias("last_polled_at"), failure_count)
    )
    delay = f"IF(fruitless_polls = 0, 0, int(least({initial_delay} * pow(2, fruitless_polls - 1), {max_delay})))"
    retry_at = f"timestamp_micros(unix_micros(last_polled_at) + {delay} * 1000000L)"
    return stats.selectExpr("*", f"{delay} AS wait_seconds", f"{retry_at} AS retry_at")
