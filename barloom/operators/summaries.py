"""Bar table summaries: counts, time ranges and the latest bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from barloom.functions.numeric import is_finite
from barloom.operators.series import BARS_AFTER, BY_SYMBOL, SeriesSpec
from barloom.schemas import OHLCV_COLUMNS

ALL_SYMBOLS = "ALL"


def with_total_row(per_symbol: DataFrame, agg_exprs: Sequence[Column]) -> DataFrame:
    """Append a grand total row computed with ``agg_exprs``. Unlike a rollup, this also emits it for empty input."""
    total = per_symbol.agg(
        lit(True).alias("is_total"), lit(ALL_SYMBOLS).alias("symbol"), *agg_exprs
    )
    return per_symbol.select(lit(False).alias("is_total"), "*").unionByName(
        total, allowMissingColumns=True
    )


def store_summary(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return bar counts and time ranges per symbol and in total, including watchlist symbols with no bars."""
    bar_stats = bars.groupBy("symbol").agg(
        F.count("*").alias("bar_count"),
        (F.count("*") - count_if(is_finite(*OHLCV_COLUMNS))).alias("incomplete_bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    agg_exprs = [
        expr("coalesce(sum(bar_count), 0) AS bar_count"),
        expr("coalesce(sum(incomplete_bars), 0) AS incomplete_bars"),
        expr("min(first_ts) AS first_ts"),
        expr("max(last_ts) AS last_ts"),
    ]
    combined = bar_stats.unionByName(
        watchlist.selectExpr("symbol", "true AS watched"), allowMissingColumns=True
    )
    return with_total_row(
        combined.groupBy("symbol").agg(
            expr("count(watched) > 0 AS watched"), *agg_exprs
        ),
        agg_exprs,
    )


def interval_summary(bars: DataFrame) -> DataFrame:
    """Return the count, time range, price range and volume per symbol and interval, ignoring non-finite values."""
    high, low, volume = (
        when(is_finite(name), col(name)) for name in ("high", "low", "volume")
    )
    return bars.groupBy("symbol", "bar_interval").agg(
        F.count("*").alias("bar_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(high).alias("highest"),
        F.min(low).alias("lowest"),
        coalesce(F.sum(volume), lit(0.0)).alias("total_volume"),
    )


def recent_bars(
    bars: DataFrame, count: int, series: SeriesSpec = BY_SYMBOL, lazy: bool = False
) -> DataFrame:
    """Return the latest ``count`` bars of each series, with ``bars_back`` counting from 0 at the latest bar."""
    latest_bars = series.tail(bars, count, lazy=lazy).own_rows()
    return latest_bars.selectExpr(*bars.columns, f"int({BARS_AFTER}) AS bars_back")
