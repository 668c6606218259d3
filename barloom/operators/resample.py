"""Resampling bars to coarser intervals.

Null and non-finite values are ignored per column, so a minute bar with a missing close still contributes
its high to every interval.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode, when

from barloom.functions.intervals import Interval
from barloom.functions.numeric import is_finite
from barloom.functions.times import DAY
from barloom.operators.partitions import repartition_by_keys, tasks_sized_for
from barloom.schemas import INTERVAL_BAR_SCHEMA, PRICE_COLUMNS, OHLCV_COLUMNS
from barloom.scratch import materialize
from barloom.sources.tables import create_literal_table


def finite_values() -> list[Column]:
    """Return the OHLCV columns with non-finite values replaced by null."""
    return [when(is_finite(name), col(name)).alias(name) for name in OHLCV_COLUMNS]


def has_all_prices() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in PRICE_COLUMNS))


def resample(
    bars: DataFrame,
    intervals: Sequence[Interval],
    in_symbol_order: bool = False,
    bar_count: int | None = None,
) -> DataFrame:
    """Return one row per symbol, interval and bin that has all OHLC prices, including the partial last bin.

    With ``in_symbol_order``, the result is range-partitioned by symbol and day, so that it
    can be written for lookups by symbol without another shuffle.
    """
    return aggregate_bins(
        bars, intervals, in_symbol_order=in_symbol_order, bar_count=bar_count
    ).where(has_all_prices())


def resample_and_materialize(
    bars: DataFrame, intervals: Sequence[Interval], bar_count: int | None = None
) -> DataFrame:
    """Materialize the result of ``resample`` for the series operators, which scan their input several times.

    This also scales the task count with input size for bins that are aggregated map-side, such as weeks.
    Pass ``bar_count`` if it is already known, to avoid counting ``bars`` again.
    """
    if not intervals:
        return create_literal_table(bars.sparkSession, [], INTERVAL_BAR_SCHEMA)
    with tasks_sized_for(bars, bar_count):
        return materialize(
            resample(bars, intervals, bar_count=bar_count), "interval_bars"
        )


def aggregate_bins(
    bars: DataFrame,
    intervals: Sequence[Interval],
    flags: Sequence[str] = (),
    in_symbol_order: bool = False,
    bar_count: int | None = None,
) -> DataFrame:
    """Aggregate every non-empty bin, complete or not. Each of ``flags`` is true if it is set on any bar in the bin.

    A task keeps all its bins in memory, so the task count scales with input size. This requires counting the bars
    first, unless ``bar_count`` is given.
    """
    if not intervals:
        raise ValueError("resampling needs at least one interval")
    cleaned = bars.select("symbol", "ts", *flags, *finite_values())
    bar_count = bars.count() if bar_count is None else bar_count
    intervals_by_origin = defaultdict(list)
    for interval in dict.fromkeys(intervals):
        intervals_by_origin[interval.origin].append(interval)
    binned_dfs = [
        _aggregate_aligned_bins(cleaned, bar_count, group, flags, in_symbol_order)
        for group in intervals_by_origin.values()
    ]
    return reduce(DataFrame.unionByName, binned_dfs)


def _aggregate_aligned_bins(
    bars: DataFrame,
    bar_count: int,
    intervals: Sequence[Interval],
    flags: Sequence[str],
    in_symbol_order: bool,
) -> DataFrame:
    """Aggregate intervals with a common origin. Their bins nest within a day, so they share one shuffle by day."""
    span = Interval(
        "span",
        math.lcm(DAY, *(interval.width for interval in intervals)),
        intervals[0].origin,
    )
    # With a binary key Spark skips its small first-level hash map, which this many bins would only overflow.
    bars = bars.withColumns(
        {"symbol": col("symbol").cast("binary"), "_span": span.label("ts")}
    )
    # Daily or weekly bins are few, so without finer intervals they are better aggregated map-side.
    if in_symbol_order or any(interval.width < span.width for interval in intervals):
        bars = repartition_by_keys(
            bars, bar_count, "symbol", "_span", in_order=in_symbol_order
        )
    labels = posexplode(array(*(interval.label("ts") for interval in intervals))).alias(
        "_no", "_bin"
    )
    flag_aggs = (F.max(flag).alias(flag) for flag in flags)
    bins = (
        bars.select("*", labels)
        .groupBy("symbol", "_span", "_no", "_bin")
        .agg(*bar_aggregates(), *flag_aggs)
    )
    interval_name = lit([interval.name for interval in intervals])[col("_no")].alias(
        "bar_interval"
    )
    return bins.select(
        col("symbol").cast("string"),
        interval_name,
        col("_bin").alias("ts"),
        *OHLCV_COLUMNS,
        *flags,
    )


def bar_aggregates() -> list[Column]:
    """Return the OHLCV aggregate expressions for a bin. Missing input values must be null."""
    return [
        expr("min_by(open, CASE WHEN open IS NOT NULL THEN ts END) AS open"),
        expr("max(high) AS high"),
        expr("min(low) AS low"),
        expr("max_by(close, CASE WHEN close IS NOT NULL THEN ts END) AS close"),
        expr("coalesce(sum(volume), 0) AS volume"),
    ]
