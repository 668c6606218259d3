"""Build OHLCV bars from a raw tick feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, window

from barloom.functions.json_fields import parse_record
from barloom.functions.numeric import is_finite


def ticks_from_events(events: DataFrame) -> DataFrame:
    """Convert events to ticks, mapping ``event_type`` to symbol, ``value`` to price and ``props.k`` to size."""
    with_size = events.withColumn(
        "size", coalesce(parse_record("props", "k bigint").k, lit(0)).cast("double")
    )
    return with_size.selectExpr(
        "event_type AS symbol", "ts", "event_id AS tick_id", "value AS price", "size"
    )


def bars_from_ticks(ticks: DataFrame, window_duration: str = "1 hour") -> DataFrame:
    """Aggregate ticks that have a symbol, a timestamp and a finite price into left-closed OHLCV bars."""
    valid_ticks = ticks.where(
        col("symbol").isNotNull() & col("ts").isNotNull() & is_finite("price")
    )
    sort_key = struct("ts", "tick_id", "price")
    bars = valid_ticks.groupBy("symbol", window("ts", window_duration)).agg(
        F.min(sort_key)["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(sort_key)["price"].alias("close"),
        F.sum("size").alias("volume"),
    )
    return bars.selectExpr(
        "symbol", "window.start AS ts", "open", "high", "low", "close", "volume"
    )
