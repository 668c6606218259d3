"""Spark session setup and driver-side utilities."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

REQUIRED_SETTINGS = {
    # Spark's default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A JSON object with duplicate keys is valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The feature plans alone nearly fill the default 100-entry codegen cache, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("barloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def is_local(context: SparkContext) -> bool:
    return context.master.startswith("local")


def parallelism(spark: SparkSession) -> int:
    """Return the task count that uses all cores, assuming a cluster scales up to its shuffle partition count."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark.sparkContext)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def log_sample_warning(
    log: logging.Logger, df: DataFrame, message: str, limit: int = 10
) -> None:
    """Log a warning with up to ``limit`` values from a single-column DataFrame, unless it is empty."""
    examples = [str(row[0]) for row in df.take(limit + 1)]
    if examples:
        log.warning(
            "%s: %s%s",
            message,
            ", ".join(examples[:limit]),
            " and more" if examples[limit:] else "",
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
