"""Streaming jobs for minute bars that arrive exactly once and in time order, as in a historical replay."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_micros, unix_micros, window
from pyspark.sql.streaming import DataStreamWriter

from barloom.functions.intervals import Interval
from barloom.functions.numeric import floor_to
from barloom.functions.times import DAY
from barloom.functions.trading import DEFAULT_LOOKBACK_MINUTES
from barloom.operators.indicators import (
    RUNNING_VALUES,
    DEFAULT_FEATURE_SETTINGS,
    feature_chunks,
    filter_valid_bars,
)
from barloom.operators.lookup import join_lookup
from barloom.operators.resample import bar_aggregates, finite_values, has_all_prices
from barloom.operators.series import BARS_AFTER, BY_SYMBOL, SeriesSpec
from barloom.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_SCHEMA,
    FEATURES,
    OHLCV_COLUMNS,
    double_columns_ddl,
)
from barloom.scratch import temporary_tables
from barloom.session import run_concurrently
from barloom.sources.batch_table import BatchTable
from barloom.sources.tables import exists, create_literal_table, build_date_range_filter
from barloom.streaming.jobs import MicroBatchJob, StreamJob
from barloom.streaming.state import State, union_with_state, build_symbol_filter

# Shift event time forward by this much: Spark's watermark starts at 1970 and would drop older bars as late.
_CLOCK_LEAD = 365_000 * DAY


class ClosedBars(StreamJob):
    """Emits each right-closed bar once, after the watermark (latest minute minus the lookback) passes its end."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str = "10m",
        lookback_minutes: int = DEFAULT_LOOKBACK_MINUTES,
    ):
        super().__init__(spark, folder)
        self.width = Interval.right_closed(interval).width
        self.lookback_minutes = lookback_minutes
        self.path = f"{folder}/closed_bars"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Watermarks have millisecond precision. Rounding up keeps a timestamp in the same right-closed bin.
        event_time = timestamp_micros(
            floor_to(unix_micros("ts") + 999, 1000) + _CLOCK_LEAD
        )
        minute_bars = stream.select(
            "symbol", "ts", event_time.alias("clock"), *finite_values()
        )
        window_duration = f"{self.width} microseconds"
        bins = (
            minute_bars.withWatermark("clock", f"{self.lookback_minutes} minutes")
            .groupBy(
                "symbol",
                window("clock", window_duration, window_duration, "1 microsecond"),
            )
            .agg(*bar_aggregates())
        )
        bar_ts = timestamp_micros(unix_micros("window.end") - 1 - _CLOCK_LEAD)
        bars = bins.where(has_all_prices()).select(
            "symbol", bar_ts.alias("ts"), *OHLCV_COLUMNS
        )
        return (
            bars.writeStream.outputMode("append")
            .format("parquet")
            .option("path", self.path)
        )

    def result(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return create_literal_table(self.spark, [], BAR_SCHEMA)
        return self.spark.read.schema(BAR_SCHEMA).parquet(self.path)


class FeatureTable(MicroBatchJob):
    """Incrementally builds a feature table whose values match a batch run over the full history.

    The state is each symbol's trailing window of bars. The oldest bar stores the running sums and averages
    of all earlier bars, so history is never truncated and a symbol can be idle indefinitely. A new bar that
    arrives out of order would change features already written, so it is routed to ``late_rows``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, series: SeriesSpec = BY_SYMBOL
    ):
        super().__init__(spark, folder)
        self.series = series
        self.tails = State(
            spark,
            f"{folder}/tails",
            f"{BAR_SCHEMA}, carried struct<{double_columns_ddl(RUNNING_VALUES)}>",
            ["ts"],
        )
        schema = f"symbol string, ts timestamp, {double_columns_ddl(['close', *FEATURES])}, is_warm boolean"
        self.features = BatchTable(spark, f"{folder}/features", schema, order=["ts"])
        self.late_bars = BatchTable(spark, f"{folder}/late_bars", BAR_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        trailing_bars = build_symbol_filter(batch_df)(self.tails.read(batch_id))
        window_size = DEFAULT_FEATURE_SETTINGS.longest_window
        incoming_bars = join_lookup(
            filter_valid_bars(batch_df),
            trailing_bars.groupBy("symbol").agg(F.max("ts").alias("_newest")),
            ["symbol"],
        )
        late_bars = incoming_bars.where("ts <= _newest")
        bars = union_with_state(
            trailing_bars,
            incoming_bars.where("_newest IS NULL OR ts > _newest").drop("_newest"),
        )
        with temporary_tables(self.spark) as materialize:
            chunks = feature_chunks(bars, replace(self.series, store=materialize))
            running_state = f"struct({', '.join(RUNNING_VALUES)})"
            features_df = chunks.own_rows().selectExpr(
                *BAR_COLUMNS,
                *FEATURES,
                "is_new",
                f"bar_no >= {DEFAULT_FEATURE_SETTINGS.warm_up()} AS is_warm",
                f"{BARS_AFTER} < {window_size} AS _in_tail",
                f"IF(bar_no = 1 OR {BARS_AFTER} = {window_size - 1}, {running_state}, NULL) AS carried",
            )
            features_df = materialize(features_df)
            run_concurrently(
                self.spark,
                lambda: self.features.write(features_df.where("is_new"), batch_id),
                lambda: self.tails.save(
                    trailing_bars, features_df.where("_in_tail"), batch_id
                ),
                lambda: self._set_aside(late_bars, batch_id),
            )

    def result(self) -> DataFrame:
        return self.features.read().where("is_warm").drop("is_warm")

    def late_rows(self) -> DataFrame:
        return self.late_bars.read().distinct()

    def _set_aside(self, late_bars: DataFrame, batch_id: int) -> None:
        processed_bars = self.features.read(batch_id).where(
            build_date_range_filter(late_bars)
        )
        self.late_bars.write(
            late_bars.join(processed_bars, list(BAR_KEY), "left_anti"), batch_id
        )
