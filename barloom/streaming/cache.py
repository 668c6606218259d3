"""Streaming jobs that cache each symbol's latest minute bars from polls and compute feature vectors from them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.intervals import LIVE_INTERVALS
from barloom.functions.trading import MIN_LIVE_BARS
from barloom.operators.indicators import last_bar_features
from barloom.operators.resample import resample
from barloom.operators.series import BY_INTERVAL
from barloom.operators.summaries import recent_bars
from barloom.schemas import BAR_COLUMNS, FEATURES, double_columns_ddl
from barloom.scratch import temporary_tables
from barloom.sources.polls import (
    POLLED_BAR_SCHEMA,
    extract_accepted_bars,
    get_latest_bar_versions,
)
from barloom.streaming.jobs import MicroBatchJob
from barloom.streaming.state import State, build_symbol_filter

CACHE_BARS = 5_000


class BarCache(MicroBatchJob):
    """Cache the latest ``size`` minute bars per symbol. The latest poll takes precedence regardless of delivery order.

    An evicted bar can never re-enter the cache, so evicting once per batch gives the same result as
    evicting after every poll.
    """

    def __init__(self, spark: SparkSession, output_dir: str, size: int = CACHE_BARS):
        super().__init__(spark, output_dir)
        self.size = size
        self.minutes = State(spark, f"{output_dir}/cache", POLLED_BAR_SCHEMA, ["ts"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(
            build_symbol_filter(batch)(self.minutes.read(batch_id)), batch, batch_id
        )

    def merge(self, cached_bars: DataFrame, polls: DataFrame, batch_id: int) -> None:
        """Upsert the bars from ``polls`` into the ``cached_bars`` for the polled symbols."""
        latest_versions = get_latest_bar_versions(
            cached_bars.unionByName(extract_accepted_bars(polls))
        )
        self.minutes.save(
            cached_bars, recent_bars(latest_versions, self.size, lazy=True), batch_id
        )

    def result(self) -> DataFrame:
        return self.minutes.read().select(*BAR_COLUMNS, "poll_id")


class LatestVectors(MicroBatchJob):
    """Maintain the latest feature vector per symbol and live interval. Only polled symbols are recomputed."""

    def __init__(
        self, spark: SparkSession, output_dir: str, cache_size: int = CACHE_BARS
    ):
        super().__init__(spark, output_dir)
        self.cache = BarCache(spark, output_dir, cache_size)
        schema = f"symbol string, bar_interval string, ts timestamp, bar_count bigint, {double_columns_ddl(['price', *FEATURES])}"
        self.vectors = State(spark, f"{output_dir}/vectors", schema, ["bar_interval"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        symbol_filter = build_symbol_filter(batch)
        self.cache.merge(
            symbol_filter(self.cache.minutes.read(batch_id)), batch, batch_id
        )
        with temporary_tables(self.spark) as materialize:
            bars = materialize(
                resample(
                    symbol_filter(self.cache.minutes.read(batch_id + 1)), LIVE_INTERVALS
                )
            )
            features = last_bar_features(
                bars, MIN_LIVE_BARS, replace(BY_INTERVAL, store=materialize)
            )
            self.vectors.save(
                symbol_filter(self.vectors.read(batch_id)),
                features.withColumnRenamed("close", "price"),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.vectors.read()
