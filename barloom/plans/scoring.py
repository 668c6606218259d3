"""Score feature tables with saved models and write evaluation reports."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
)

from barloom.functions.numeric import safe_divide
from barloom.models import registry
from barloom.models.trees import TreeModel
from barloom.operators import bootstrap, evaluation
from barloom.operators.bootstrap import DEFAULT_BOOTSTRAP_SETTINGS, BootstrapSettings
from barloom.operators.evaluation import (
    DECISION_THRESHOLD,
    OUTCOMES,
    accuracy,
    log_loss,
    confusion_counts,
    prediction,
)
from barloom.operators.matrix import get_feature_columns
from barloom.schemas import BAR_KEY, require_columns
from barloom.scratch import materialize
from barloom.session import run_concurrently
from barloom.sources.tables import write_report, write_table


def score_table(
    model: TreeModel,
    feature_table: DataFrame,
    out: str,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Write the model's probability and its prediction at ``threshold`` for every row of a labelled table."""
    return _write_scores(model.score(feature_table), out, threshold)


def write_class_reports(counts: DataFrame, out: str) -> None:
    """Write the confusion matrix and classification report for a single row of ``confusion_counts``."""
    run_concurrently(
        counts.sparkSession,
        lambda: write_report(
            evaluation.confusion_matrix(counts, []), out, "confusion_matrix"
        ),
        lambda: write_report(
            evaluation.classification_report(counts, []), out, "class_report"
        ),
    )


def tune_and_rescore(model: TreeModel, matrix: DataFrame, out: str) -> DataFrame:
    """Apply the threshold with the best overall F1 and return a per-symbol comparison with the default.

    Rows are scored once. Writes the threshold and its metrics, the predictions and the classification reports.
    """
    scored = materialize(
        model.score(matrix).select(*BAR_KEY, "model_version", "model_proba", "target"),
        "scored",
    )
    best_thresholds = evaluation.best_thresholds(
        evaluation.threshold_sweep(scored, ["model_version"]), ["model_version"]
    )
    best_row = write_report(best_thresholds, out, "threshold").first()
    threshold_pct = (
        best_row.threshold_pct if best_row else round(100 * DECISION_THRESHOLD)
    )
    scores = _write_scores(scored, out, threshold_pct / 100)
    write_class_reports(
        confusion_counts(scores, [], threshold=threshold_pct / 100), out
    )

    def f1_score(predicted: Column) -> Column:
        return safe_divide(
            2 * F.sum(predicted * col("target")), F.sum(predicted + col("target"))
        )

    comparison = confusion_counts(
        scores,
        ["symbol", "model_version"],
        f1_score(col("model_pred")).alias("f1_score"),
        f1_score(prediction()).alias("default_f1_score"),
        count_if(col("model_pred") != prediction()).alias("flipped"),
        threshold=threshold_pct / 100,
    )
    return comparison.select(
        "symbol",
        "model_version",
        lit(threshold_pct).alias("threshold_pct"),
        *comparison.columns[2:],
    )


def compare_models(models: Iterable[TreeModel], matrix: DataFrame) -> DataFrame:
    """Compute each model's confusion counts, accuracy and log loss in a single scan of ``matrix``."""
    models, feature_columns = list(models), get_feature_columns(matrix)
    versions = lit([model.version for model in models]).cast("array<string>")
    probabilities = array(
        *(model.probability(feature_columns) for model in models)
    ).cast("array<double>")
    scored = matrix.select(
        "target", map_from_arrays(versions, probabilities).alias("by_version")
    )
    scores = scored.select(
        "target", explode("by_version").alias("model_version", "model_proba")
    )
    counts = confusion_counts(scores, ["model_version"], log_loss().alias("log_loss"))
    return counts.select(
        "model_version", *OUTCOMES, accuracy().alias("accuracy"), "log_loss"
    )


def switch_and_rescore(
    registries: DataFrame,
    version: str,
    feature_table: DataFrame,
    out: str,
    trees: DataFrame | None = None,
    registry_name: str = registry.DEFAULT_REGISTRY,
) -> DataFrame:
    """Activate ``version``, rescore a feature table, and compare the old and new predictions per symbol.

    Nothing is written unless the version is registered and both models load. The registry is written last.
    """
    updated_registries = registry.activate(registries, version, registry_name)
    old_model, new_model = (
        registry.load_served_model(df, trees, registry_name)
        for df in (registries, updated_registries)
    )
    feature_columns = get_feature_columns(feature_table)
    rescored = feature_table.select(
        *BAR_KEY,
        lit(old_model.version).alias("old_version"),
        lit(new_model.version).alias("new_version"),
        old_model.probability(feature_columns).alias("old_proba"),
        new_model.probability(feature_columns).alias("new_proba"),
    )
    rescored = write_table(rescored, out, "rescored")
    registry.write_registry(updated_registries, out)

    old_prediction = prediction(column="old_proba")
    new_prediction = prediction(column="new_proba")
    return rescored.groupBy("symbol", "old_version", "new_version").agg(
        count("*").alias("scored_rows"),
        F.sum(old_prediction).alias("old_positives"),
        F.sum(new_prediction).alias("new_positives"),
        count_if(old_prediction != new_prediction).alias("flipped"),
        avg("old_proba").alias("old_mean_proba"),
        avg("new_proba").alias("new_mean_proba"),
    )


def bootstrap_report(
    model: TreeModel,
    feature_table: DataFrame,
    out: str,
    settings: BootstrapSettings = DEFAULT_BOOTSTRAP_SETTINGS,
    extra_scores: DataFrame | None = None,
) -> DataFrame:
    """Write a model's bootstrap runs, histograms and summary for a feature table, and return the summary.

    ``extra_scores`` holds additional rows to sample from, which already have the model's ``model_proba``.
    """
    require_columns(feature_table, ["target"], "the feature table")
    scores = model.score(feature_table).select("model_proba", "target")
    if extra_scores is not None:
        scores = scores.unionByName(extra_scores.select(scores.columns))
    runs = bootstrap.bootstrap_runs(confusion_counts(scores, []), [], settings)
    runs = write_table(runs, out, "bootstrap_runs")
    summary, _ = run_concurrently(
        feature_table.sparkSession,
        lambda: write_report(
            bootstrap.bootstrap_summary(runs, []), out, "bootstrap_summary"
        ),
        lambda: write_report(
            bootstrap.bootstrap_histograms(runs, []), out, "bootstrap_histograms"
        ),
    )
    return summary


def _write_scores(scored: DataFrame, out: str, threshold: float) -> DataFrame:
    predicted = prediction(threshold).alias("model_pred")
    return write_table(
        scored.select(*BAR_KEY, "model_version", "model_proba", predicted, "target"),
        out,
        "scores",
    )
