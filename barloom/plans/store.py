"""Persistent, incrementally updated store for minute bars and their resampled timeframes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from barloom.functions.intervals import RESEARCH_INTERVALS
from barloom.functions.times import DAY, period_index
from barloom.operators.partitions import repartition_by_keys
from barloom.operators.resample import aggregate_bins, has_all_prices, resample
from barloom.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_SCHEMA,
    INTERVAL_BAR_KEY,
    INTERVAL_BAR_SCHEMA,
    OHLCV_COLUMNS,
)
from barloom.scratch import materialize
from barloom.sources.batch_table import DELETED, BatchTable
from barloom.sources.polls import extract_accepted_bars, get_latest_bar_versions
from barloom.sources.tables import build_date_range_filter

# Values of a minute bar's ``origin`` column: the initial history load, a daily file, or a poll that
# inserted the bar or replaced an earlier version.
FROM_HISTORY = "store"
FROM_FILE = "file"
INSERTED = "inserted"
REPLACED = "replaced"


class BarStore:
    """Minute and timeframe batch tables in one directory. Concurrent writers are not supported.

    Each update is committed atomically as one new batch, so an interruption leaves no partial update.
    Updates read only the affected days.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.minutes = BatchTable(
            spark,
            f"{store_dir}/minutes",
            f"{BAR_SCHEMA}, origin string",
            BAR_KEY,
            _clustering_columns(),
        )
        self.timeframes = BatchTable(
            spark,
            f"{store_dir}/timeframes",
            INTERVAL_BAR_SCHEMA,
            INTERVAL_BAR_KEY,
            _clustering_columns(),
        )

    def load_history(self, bars: DataFrame) -> "BarStore":
        """Initialize the store with a copy of ``bars``. Does nothing if the store is already populated."""
        if not self.minutes.is_set_up():
            history = bars.select(*BAR_COLUMNS, lit(FROM_HISTORY).alias("origin"))
            partitioned_bars = repartition_by_keys(
                history, history.count(), *_clustering_columns(), in_order=True
            )
            self.minutes.replace(
                partitioned_bars.sortWithinPartitions(*_clustering_columns())
            )
        return self

    def append_new(self, bars: DataFrame) -> DataFrame:
        """Insert and return the ``bars`` that are not yet in the store. Existing bars are never updated."""
        incoming_bars = materialize(bars.select(*BAR_COLUMNS), "offered_bars")
        new_bars = incoming_bars.join(
            self.minutes.read().where(build_date_range_filter(incoming_bars)),
            list(BAR_KEY),
            "left_anti",
        )
        return self.minutes.write(new_bars.withColumn("origin", lit(FROM_FILE)))

    def upsert_polls(self, polls: DataFrame) -> DataFrame:
        """Upsert and return the latest version of each polled bar. Matching rows are fully replaced."""
        polled_bars = materialize(
            get_latest_bar_versions(extract_accepted_bars(polls)).select(*BAR_COLUMNS),
            "polled_bars",
        )
        upserts = _with_is_new(
            polled_bars,
            self.minutes.read().where(build_date_range_filter(polled_bars)),
            BAR_KEY,
        )
        return self.minutes.write(
            upserts.withColumn(
                "origin", when(col("is_new"), INSERTED).otherwise(REPLACED)
            )
        )

    def build_timeframes(self) -> None:
        """Rebuild the timeframe table by resampling the full minute history."""
        self.timeframes.replace(
            resample(self.minutes.read(), RESEARCH_INTERVALS).sortWithinPartitions(
                *_clustering_columns()
            )
        )

    def refresh_timeframes(self, changed_bars: DataFrame) -> DataFrame:
        """Recompute the bins that contain a minute in ``changed_bars``, using only the affected days.

        Returns the bins with complete OHLC prices, with an ``is_new`` flag. The rest are deleted from the table.
        """
        date_filter = build_date_range_filter(changed_bars, margin_days=1)
        day_index = period_index("ts", DAY).alias("_day")
        affected_days = changed_bars.select("symbol", day_index).distinct()
        minute_bars = (
            self.minutes.read()
            .where(date_filter)
            .select("*", day_index)
            .join(affected_days, affected_days.columns, "left_semi")
        )
        flagged_bars = minute_bars.join(
            changed_bars.selectExpr(*BAR_KEY, "true AS _changed"), list(BAR_KEY), "left"
        )
        bins = aggregate_bins(
            flagged_bars, RESEARCH_INTERVALS, flags=["_changed"]
        ).where("_changed")
        bins = _with_is_new(
            bins, self.timeframes.read().where(date_filter), INTERVAL_BAR_KEY
        )
        bins = materialize(
            bins.withColumn(DELETED, ~has_all_prices()), "refreshed_bins"
        )
        self.timeframes.write(bins)
        return bins.where(~col(DELETED)).select(
            *INTERVAL_BAR_KEY, *OHLCV_COLUMNS, "is_new"
        )

    def compact(self) -> None:
        """Compact the accumulated changes into new snapshots so that reads are plain scans again."""
        for table in (self.minutes, self.timeframes):
            table.compact()


def _clustering_columns() -> list[Column]:
    """Cluster by month, then symbol, so Parquet statistics allow data skipping on both time and symbol filters."""
    return [period_index("ts", 30 * DAY), col("symbol"), col("ts")]


def _with_is_new(
    df: DataFrame, existing_df: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    joined_df = df.join(
        existing_df.selectExpr(*join_keys, "true AS _stored"), list(join_keys), "left"
    )
    return joined_df.withColumn("is_new", col("_stored").isNull())
