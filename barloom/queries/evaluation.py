"""Queries that evaluate past models by comparing predicted probabilities with observed outcomes."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import bootstrap, evaluation, percentiles, pnl
from barloom.operators.evaluation import METRIC_COLUMNS, confusion_counts
from barloom.scratch import scratch_folder
from barloom.sources.tables import load_table, write_table

MODEL = ("model_version",)
MODEL_INTERVAL = ("model_version", "bar_interval")
MODEL_SERIES = ("model_version", "symbol", "bar_interval")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return evaluation.confusion_matrix(
        confusion_counts(_load_scores(spark, data_dir), MODEL), MODEL
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's per-class precision, recall and F1, along with their averages and overall accuracy."""
    report = evaluation.classification_report(
        confusion_counts(_load_scores(spark, data_dir), MODEL), MODEL
    )
    return write_table(
        report, scratch_folder(spark, "metrics"), "classification_report"
    )


def profit_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profit factor (ratio of wins to losses) per model, symbol and interval."""
    return evaluation.profit_factors(
        confusion_counts(_load_scores(spark, data_dir), MODEL_SERIES), MODEL_SERIES
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at thresholds from 0.10 to 0.90."""
    sweep = evaluation.threshold_sweep(_load_scores(spark, data_dir), MODEL)
    return sweep.select(*MODEL, "threshold_pct", "tp", "fp", "fn", *METRIC_COLUMNS)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold with the best F1 per model and interval."""
    sweep = evaluation.threshold_sweep(_load_scores(spark, data_dir), MODEL_INTERVAL)
    return evaluation.best_thresholds(sweep, MODEL_INTERVAL).select(
        *MODEL_INTERVAL, "threshold_pct", *METRIC_COLUMNS
    )


def bootstrap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wins, losses, profit factor and drawdown for 500 bootstrap samples of each model's scores."""
    return bootstrap.bootstrap_runs(
        confusion_counts(_load_scores(spark, data_dir), MODEL), MODEL
    )


def bootstrap_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of each model's bootstrap metrics."""
    return bootstrap.bootstrap_histograms(bootstrap_runs(spark, data_dir), MODEL)


def bootstrap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and the 5th, 50th and 95th percentiles of each model's bootstrap metrics."""
    return bootstrap.bootstrap_summary(bootstrap_runs(spark, data_dir), MODEL)


def pnl_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative PnL, running peak and drawdown per model, symbol and interval."""
    return pnl.pnl_curve(_load_scores(spark, data_dir), MODEL_SERIES)


def portfolio_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's maximum drawdown with all its trades combined into one portfolio."""
    return pnl.max_drawdowns(pnl.pnl_curve(_load_scores(spark, data_dir), MODEL), MODEL)


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact percentiles of the predicted probabilities per model and interval."""
    return percentiles.exact_percentiles(
        _load_scores(spark, data_dir), MODEL_INTERVAL, "model_proba"
    )


def score_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate percentiles of the predicted probabilities per model and symbol."""
    return percentiles.approximate_percentiles(
        _load_scores(spark, data_dir), ["model_version", "symbol"], "model_proba"
    )


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "scored_bars")
