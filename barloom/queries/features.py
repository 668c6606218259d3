"""Queries that build indicators, labels and training tables from the stored bar history."""

from pyspark.sql import DataFrame, SparkSession

from barloom.models.registry import resolve
from barloom.operators import indicators, labels, matrix
from barloom.plans.features import (
    build_feature_table,
    build_timeframe_features,
    get_latest_feature_vectors,
)
from barloom.plans.health import feature_parity
from barloom.schemas import BAR_KEY
from barloom.scratch import materialize, scratch_folder
from barloom.sources.tables import load_table, read_bar_table, table_path


def bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all sixteen features for every minute bar after the warm-up period."""
    return indicators.bar_features(_load_minute_bars(spark, data_dir))


def wick_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's wicks, directional pressure and rejection ratios."""
    return indicators.wick_deltas(_load_minute_bars(spark, data_dir))


def rejection_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rejection ratios and relative range for bars with a non-zero range."""
    return indicators.rejection_ratios(_load_minute_bars(spark, data_dir))


def delta_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's directional pressure, scaled by its dispersion over a rolling 10-bar window."""
    return indicators.delta_strength(_load_minute_bars(spark, data_dir))


def vwap_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the VWAP over each symbol's full history and the z-score of the close's distance from it."""
    return indicators.vwap_zscore(_load_minute_bars(spark, data_dir))


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running VWAP within each UTC day."""
    return indicators.daily_vwap(_load_minute_bars(spark, data_dir))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 13-bar RSI with its average gains and losses."""
    return indicators.relative_strength(_load_minute_bars(spark, data_dir))


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's true range and its 14-bar average (ATR)."""
    return indicators.average_true_range(_load_minute_bars(spark, data_dir))


def price_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features that do not require volume for every bar with complete OHLC prices."""
    return indicators.price_only_features(_load_minute_bars(spark, data_dir))


def timeframe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features for all nine research timeframes."""
    return build_timeframe_features(
        _load_minute_bars(spark, data_dir), scratch_folder(spark, "features")
    )


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feature vector per symbol and live interval, in the served model's column order."""
    served_model = resolve(load_table(spark, data_dir, "model_registry"))
    return get_latest_feature_vectors(
        _load_minute_bars(spark, data_dir), served_model.feature_order
    )


def feature_parity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's latest features across the research, live and full-history computations."""
    return feature_parity(_load_minute_bars(spark, data_dir))


def barrier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar by whether a 0.6% gain occurs before a 0.3% loss within 15 bars."""
    return labels.barrier_labels(_load_minute_bars(spark, data_dir))


def atr_barrier_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar by whether a 2 ATR gain occurs before a 1 ATR loss within 15 bars."""
    return labels.atr_barrier_labels(_load_minute_bars(spark, data_dir))


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled feature table used for model training."""
    bars = read_bar_table(spark, table_path(data_dir, "minute_bars"))
    return build_feature_table(bars, scratch_folder(spark, "features")).drop(
        "bars_after"
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and target for bars with a complete label horizon."""
    return matrix.training_matrix(
        labels.labelled_features(_load_minute_bars(spark, data_dir))
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split of the training rows, stratified by class."""
    training_rows = training_matrix(spark, data_dir).select(*BAR_KEY, "target")
    return matrix.stratified_split(materialize(training_rows, "training_rows"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training label counts and the class weight that balances them, per symbol and overall."""
    return matrix.class_balance(training_matrix(spark, data_dir))


def _load_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "minute_bars")
