"""Feature tables for training, and the latest feature vectors for scoring."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode

from barloom.functions.formulas import with_formulas
from barloom.functions.intervals import LIVE_INTERVALS, RESEARCH_INTERVALS, Interval
from barloom.functions.trading import MIN_LIVE_BARS
from barloom.operators.indicators import bar_features, last_bar_features
from barloom.operators.labels import labelled_features
from barloom.operators.resample import resample_and_materialize
from barloom.operators.series import BY_INTERVAL
from barloom.schemas import BAR_COLUMNS, FEATURES, INTERVAL_BAR_KEY, require_columns
from barloom.session import collect_bounded
from barloom.sources.tables import write_table

FEATURE_TABLE = "feature_table"


def build_feature_table(
    bars: DataFrame, output_dir: str, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Write the labelled training table. Raise ``LookupError`` if a requested symbol has no bars.

    The table includes ``bars_after``, so that training can exclude each symbol's last bars with a simple filter.
    """
    require_columns(bars, BAR_COLUMNS, "the bar table")
    if symbols is not None:
        bars = bars.where(col("symbol").isin(list(symbols)))
        found = {
            row.symbol
            for row in collect_bounded(
                bars.select("symbol").distinct(), len(symbols), "symbols"
            )
        }
        if missing := [symbol for symbol in symbols if symbol not in found]:
            raise LookupError(f"the bar table has no bars for {', '.join(missing)}")
    return write_table(labelled_features(bars), output_dir, FEATURE_TABLE)


def build_timeframe_features(
    bars: DataFrame, output_dir: str, intervals: Sequence[Interval] = RESEARCH_INTERVALS
) -> DataFrame:
    """Write the features of every timeframe, partitioned by interval and clustered by symbol."""
    minute_count = bars.count()
    resampled = resample_and_materialize(bars, intervals, minute_count)
    # Each minute falls in one bar per timeframe, which gives an upper bound on the resampled bar count.
    series = replace(BY_INTERVAL, expected_bars=minute_count * len(intervals))
    features = bar_features(resampled, series).select(
        *INTERVAL_BAR_KEY, "close", *FEATURES
    )
    return write_table(
        features, output_dir, "timeframe_features", partition_by=["bar_interval"]
    )


def get_latest_feature_vectors(
    bars: DataFrame, feature_order: Sequence[str]
) -> DataFrame:
    """Return the latest feature vector per symbol and live interval, as one row per entry of ``feature_order``.

    Unknown feature names keep their position and get a null value.
    """
    latest_features = last_bar_features(
        resample_and_materialize(bars, LIVE_INTERVALS), MIN_LIVE_BARS, BY_INTERVAL
    )
    feature_maps = with_formulas(
        latest_features,
        _values=f"map({', '.join(f'{name!r}, {name}' for name in FEATURES)})",
    )
    entries = posexplode(lit(list(feature_order)).cast("array<string>")).alias(
        "feature_no", "feature"
    )
    return feature_maps.select("*", entries).selectExpr(
        "symbol",
        "bar_interval",
        "feature_no",
        "feature",
        "ts",
        "close AS price",
        "try_element_at(_values, feature) AS feature_value",
    )
