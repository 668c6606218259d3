"""Pre-trading health checks for the feed, the feature table, the model, and live/research feature parity."""

from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barloom.models.trees import TreeModel
from barloom.operators.indicators import last_bar_features, filter_valid_bars
from barloom.operators.summaries import recent_bars
from barloom.schemas import BAR_COLUMNS, BAR_KEY, FEATURES
from barloom.scratch import materialize
from barloom.streaming.live_features import cache_vectors

PARITY_BARS = 400
FEWEST_PARITY_BARS = 200
PARITY_TOLERANCE = 1e-6

_READ_ERRORS = (PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class HealthCheckResult:
    name: str
    passed: bool
    detail: str

    def __str__(self) -> str:
        return f"{self.name}: {'ok' if self.passed else 'FAILED'} ({self.detail})"


def check_feed(health_df: DataFrame) -> HealthCheckResult:
    """Check that no row of a ``feed_health`` table has a failed status."""
    ok, no_data, failed = health_df.selectExpr(
        *(f"count_if(status = '{s}')" for s in ("ok", "no_data", "failed"))
    ).first()
    return HealthCheckResult(
        "feed",
        not failed,
        f"{ok} symbols with bars, {no_data} without, {failed} failed",
    )


def check_feature_table(spark: SparkSession, path: str) -> HealthCheckResult:
    """Check that the feature table exists and is readable."""
    try:
        table = spark.read.parquet(path)
        table.take(1)
    except _READ_ERRORS:
        return HealthCheckResult(
            "feature table", False, f"{path} is absent or unreadable"
        )
    return HealthCheckResult(
        "feature table", True, f"columns {', '.join(table.columns)}"
    )


def check_model(load_model: Callable[[], TreeModel]) -> HealthCheckResult:
    """Check that the model loads."""
    try:
        model = load_model()
    except (LookupError, *_READ_ERRORS) as error:
        return HealthCheckResult("model", False, str(error).splitlines()[0])
    return HealthCheckResult(
        "model", True, f"{model.version} with {len(model.trees)} trees"
    )


def feature_parity(bars: DataFrame) -> DataFrame:
    """Compare the live and full-history features of each symbol's latest bar with its research features.

    ``research_value`` comes from the batch operators over the last 400 bars and ``live_value`` from the live
    engine's feature builder over the same bars, so a mismatch is a bug. ``history_value`` uses the full history and
    shows which features are affected by a short cache.
    """
    recent = materialize(
        recent_bars(filter_valid_bars(bars), PARITY_BARS).select(*BAR_COLUMNS),
        "recent_bars",
    )
    feature_dfs = {
        "research_value": last_bar_features(recent, FEWEST_PARITY_BARS),
        "live_value": cache_vectors(recent, FEWEST_PARITY_BARS),
        "history_value": last_bar_features(bars, FEWEST_PARITY_BARS),
    }
    research, live, history = (
        df.unpivot(BAR_KEY, FEATURES, "feature", name)
        for name, df in feature_dfs.items()
    )
    join_key = ["symbol", "feature", "ts"]
    tolerance = PARITY_TOLERANCE + PARITY_TOLERANCE * F.abs("research_value")
    match_flags = {
        f"{source}_matches": (
            expr(f"abs({source}_value - research_value)") <= tolerance
        ).eqNullSafe(True)
        for source in ("live", "history")
    }
    return (
        research.join(live, join_key, "left")
        .join(history, join_key, "left")
        .withColumns(match_flags)
    )


def check_parity(parity_df: DataFrame) -> HealthCheckResult:
    """Check that every live value in a ``feature_parity`` table matches its research value."""
    counts = parity_df.selectExpr(
        "count(*)", "count_if(NOT live_matches)", "count_if(NOT history_matches)"
    )
    total, live_mismatches, history_mismatches = counts.first()
    return HealthCheckResult(
        "feature parity",
        not live_mismatches,
        f"of {total} values, {live_mismatches} differ live and {history_mismatches} with full history",
    )
