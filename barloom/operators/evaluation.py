"""Binary classification metrics for scored rows with ``model_proba`` and ``target`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from barloom.functions.numeric import is_finite, safe_divide
from barloom.operators.selection import first_per_key

DECISION_THRESHOLD = 0.5
OUTCOMES = ("tn", "fp", "fn", "tp")
METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def filter_evaluable_rows(scores: DataFrame) -> DataFrame:
    """Keep rows with a finite probability and a binary target."""
    return scores.where(is_finite("model_proba") & col("target").isin(0, 1))


def prediction(
    threshold: float = DECISION_THRESHOLD, column: str = "model_proba"
) -> Column:
    return (col(column) >= threshold).cast("int")


def confusion_counts(
    scores: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Count true and false negatives and positives per group, along with any ``extra_aggs``."""
    cell_index = 2 * col("target") + prediction(threshold)
    counts = (
        count_if(cell_index == index).alias(name) for index, name in enumerate(OUTCOMES)
    )
    return filter_evaluable_rows(scores).groupBy(*keys).agg(*counts, *extra_aggs)


def accuracy() -> Column:
    return safe_divide(expr("tp + tn"), expr("tn + fp + fn + tp"))


def log_loss() -> Column:
    """Return the mean negative log-likelihood; infinite if any row gives its true class zero probability."""
    row_loss = "-ln(CASE WHEN target = 1 THEN model_proba ELSE 1 - model_proba END)"
    return expr(f"avg(coalesce({row_loss}, double('inf')))")


def confusion_matrix(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot ``confusion_counts`` into four rows per group, including cells with a zero count."""
    cells = ", ".join(
        f"{index // 2}, {index % 2}, {name}" for index, name in enumerate(OUTCOMES)
    )
    return counts.selectExpr(
        *keys, f"stack(4, {cells}) AS (target, model_pred, row_count)"
    )


def classification_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class metrics and their macro and support-weighted averages, per group of ``confusion_counts``."""
    tn, fp, fn, tp = map(col, OUTCOMES)
    neg_metrics = _classification_metrics(tn, fn, fp)
    pos_metrics = _classification_metrics(tp, fp, fn)
    num_neg, num_pos = tn + fp, tp + fn

    def build_report_row(
        name: str, metrics: dict[str, Column], support: Column
    ) -> Column:
        metric_columns = (metrics[metric].alias(metric) for metric in METRIC_COLUMNS)
        return struct(
            lit(name).alias("report_row"), *metric_columns, support.alias("support")
        )

    report_rows = array(
        build_report_row("0", neg_metrics, num_neg),
        build_report_row("1", pos_metrics, num_pos),
        build_report_row(
            "macro avg",
            {m: (neg_metrics[m] + pos_metrics[m]) / 2 for m in METRIC_COLUMNS},
            num_neg + num_pos,
        ),
        build_report_row(
            "weighted avg",
            {
                m: safe_divide(
                    neg_metrics[m] * num_neg + pos_metrics[m] * num_pos,
                    num_neg + num_pos,
                )
                for m in METRIC_COLUMNS
            },
            num_neg + num_pos,
        ),
    )
    return counts.select(*keys, inline(report_rows), accuracy().alias("accuracy"))


def profit_factors(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the profit factor per group of ``confusion_counts`` as the win odds, assuming equal-sized wins and losses."""
    precision = safe_divide("tp", expr("tp + fp"))
    odds = when(precision >= 1, float("inf")).otherwise(
        precision / greatest(1 - precision, lit(1e-12))
    )
    return counts.select(
        *keys,
        expr("tn + fp + fn + tp AS row_count"),
        col("tp").alias("wins"),
        col("fp").alias("losses"),
        precision.alias("precision_score"),
        odds.alias("profit_factor"),
        accuracy().alias("accuracy"),
    )


def threshold_sweep(
    scores: DataFrame, keys: Sequence[str], threshold_pcts: range = range(10, 91)
) -> DataFrame:
    """Compute confusion counts and metrics per group at each threshold, given as an integer percentage.

    Rows are scanned once and bucketed by the highest threshold they meet. All thresholds are then
    evaluated from the small table of bucket counts.
    """
    # Floating-point error can put the product on either side of an integer, so the comparisons correct the estimate.
    approx_pct = "int(least(greatest(model_proba, 0), 1) * 100)"
    bucket = f"{approx_pct} - 1 + int(model_proba >= {approx_pct} / 100D) + int(model_proba >= ({approx_pct} + 1) / 100D)"
    bucket_counts = (
        filter_evaluable_rows(scores)
        .groupBy(*keys, "target", expr(bucket).alias("_reached"))
        .count()
    )
    exploded = bucket_counts.selectExpr(
        "*", f"explode(array({', '.join(map(str, threshold_pcts))})) AS threshold_pct"
    )
    cell_index = "2 * target + int(_reached >= threshold_pct)"
    counts = (
        expr(f"sum(IF({cell_index} = {index}, count, 0)) AS {name}")
        for index, name in enumerate(OUTCOMES)
    )
    return (
        exploded.groupBy(*keys, "threshold_pct")
        .agg(*counts)
        .withColumns(_classification_metrics(*map(col, ("tp", "fp", "fn"))))
    )


def best_thresholds(sweep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``threshold_sweep`` row with the highest F1 per group, breaking ties by lowest threshold."""
    ranked = sweep.withColumn("_worse", -col("f1_score"))
    return first_per_key(ranked, keys, ["_worse", "threshold_pct"]).drop("_worse")


def _classification_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": safe_divide(tp, tp + fp),
        "recall_score": safe_divide(tp, tp + fn),
        "f1_score": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
