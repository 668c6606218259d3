"""Parse the provider's JSON API responses, each containing minute bars for one symbol and day."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_size,
    coalesce,
    col,
    date_sub,
    expr,
    lit,
    posexplode,
    struct,
    transform,
    try_parse_json,
    when,
)

from barloom.functions.formulas import CUMULATIVE_FRAME, over
from barloom.functions.json_fields import (
    array_field,
    integer_field,
    is_well_formed,
    number_field,
    parse_record_strict,
)
from barloom.functions.times import from_epoch_millis
from barloom.operators.selection import last_per_key, with_column_evaluated_once
from barloom.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    PROVIDER_FIELDS,
    OHLCV_COLUMNS,
    double_columns_ddl,
)

REQUEST_KEY = ("symbol", "request_date")

_BODY_FIELDS = (
    f"results array<struct<t bigint, {double_columns_ddl(PROVIDER_FIELDS.values())}>>"
)


def parse_response_bars(responses: DataFrame) -> DataFrame:
    """Return one row per result with an integer timestamp, dropping ``body``. Malformed bodies yield no rows."""
    results = _parse_bodies(responses).select(
        "*", posexplode("_body.results").alias("element_no", "result")
    )
    value_cols = {
        name: col(f"result.{field}") for name, field in PROVIDER_FIELDS.items()
    }
    bars = results.withColumns({"ts": from_epoch_millis(col("result.t")), **value_cols})
    return bars.where("ts IS NOT NULL").drop("body", "_body", "result")


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each symbol and request date."""
    return last_per_key(responses, REQUEST_KEY, ["request_id"])


def get_latest_request_date(responses: DataFrame) -> datetime.date | None:
    return responses.agg(F.max("request_date")).first()[0]


def filter_recent_responses(
    responses: DataFrame, watchlist: DataFrame, today: datetime.date | None, days: int
) -> DataFrame:
    """Filter responses to watchlist symbols for ``today`` and the preceding ``days`` days."""
    end_date = lit(today).cast("date")
    recent = responses.where(
        col("request_date").between(date_sub(end_date, days), end_date)
    )
    return recent.join(watchlist, "symbol", "left_semi")


def merge_response_bars(responses: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and timestamp, keeping the last occurrence in the latest response containing each."""
    return last_per_key(
        parse_response_bars(responses), BAR_KEY, ["request_id", "element_no"]
    ).select(*BAR_COLUMNS)


def day_bars_with_fallback(responses: DataFrame) -> DataFrame:
    """Return each requested day's bars, falling back to the symbol's most recent earlier day with data.

    The window runs over one row per symbol and day, so partition size is bounded by the number of days.
    """
    latest = get_latest_responses(responses)
    served_date = f"max(IF(bar_count > 0, request_date, NULL)) {over(['symbol'], ['request_date'], CUMULATIVE_FRAME)}"
    date_mapping = _summarize_responses(latest).selectExpr(
        *REQUEST_KEY, f"{served_date} AS served_date"
    )
    bars = last_per_key(
        parse_response_bars(latest), [*REQUEST_KEY, "ts"], ["element_no"]
    )
    joined = date_mapping.join(
        bars.withColumnRenamed("request_date", "served_date"), ["symbol", "served_date"]
    )
    return joined.selectExpr(
        *REQUEST_KEY,
        "ts",
        "served_date",
        "served_date != request_date AS used_fallback",
        *OHLCV_COLUMNS,
    )


def feed_health(
    responses: DataFrame, watchlist: DataFrame, today: datetime.date | None
) -> DataFrame:
    """Check whether the feed returned bars for today or a well-formed response for yesterday, per watchlist symbol."""
    yesterday = date_sub(lit(today).cast("date"), 1)
    summaries = _summarize_responses(
        get_latest_responses(
            filter_recent_responses(responses, watchlist, today, days=1)
        )
    )
    candidates = summaries.where(
        (col("request_date") == yesterday) | (col("bar_count") > 0)
    )
    latest_per_symbol = (
        watchlist.select("symbol")
        .distinct()
        .join(last_per_key(candidates, ["symbol"], ["request_date"]), "symbol", "left")
    )
    return latest_per_symbol.select(
        "symbol",
        coalesce("request_date", yesterday).alias("checked_date"),
        expr(
            "CASE WHEN bar_count > 0 THEN 'ok' WHEN well_formed THEN 'no_data' ELSE 'failed' END AS status"
        ),
        expr("coalesce(bar_count, 0) AS bar_count"),
        "last_ts",
        expr("well_formed IS TRUE AS healthy"),
    )


def _parse_bodies(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into ``_body`` (null if malformed). Fall back to per-field parsing only on a schema mismatch."""

    def parse_result(result: Column) -> Column:
        value_cols = (
            number_field(result, field).alias(field)
            for field in PROVIDER_FIELDS.values()
        )
        return struct(integer_field(result, "t").alias("t"), *value_cols)

    fallback = struct(
        transform(array_field(try_parse_json("body"), "$.results"), parse_result).alias(
            "results"
        )
    )
    body = coalesce(
        parse_record_strict("body", _BODY_FIELDS),
        when(is_well_formed("body"), fallback),
    )
    return with_column_evaluated_once(responses, "_body", body)


def _summarize_responses(responses: DataFrame) -> DataFrame:
    timestamps = array_compact(transform("_body.results.t", from_epoch_millis))
    return _parse_bodies(responses).select(
        *REQUEST_KEY,
        col("_body").isNotNull().alias("well_formed"),
        coalesce(array_size(timestamps), lit(0)).cast("bigint").alias("bar_count"),
        array_max(timestamps).alias("last_ts"),
    )
