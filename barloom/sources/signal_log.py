"""Build and parse the JSON Lines signal log, to which multiple writers append records in different formats."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    current_timestamp,
    explode,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from barloom.functions.json_fields import parse_record
from barloom.functions.times import format_iso_timestamp, parse_iso_instant
from barloom.operators.selection import with_column_evaluated_once
from barloom.sources.tables import exists

SIGNAL_LOG, ALERT_LOG = "signal_log", "alert_log"

# In shadow mode the engine logs its signals as usual, but emits no alerts.
LIVE, SHADOW = "live", "shadow"

# Record fields written by this library, and additional fields written only by external tools.
_NATIVE_FIELDS = """
    timestamp string, symbol string, interval string, mode string, signal string, direction string,
    prob double, probability double, price double, confidence_pct double, risk_blocked boolean, version string
"""
_EXTERNAL_FIELDS = "confidence double, reason string, source string"


def build_log_lines(
    signals: DataFrame,
    run_mode: str,
    alert_fields: Mapping[str, Column | str] | None = None,
) -> dict[str, DataFrame]:
    """Build the JSON log lines for ``signals``, keyed by log name.

    Each signal produces a dashboard record and a stream record in the signal log. In live mode it also
    produces an alert log record with the write time and any extra ``alert_fields``. These can be
    literals or signal columns, and override standard fields of the same name.
    """
    if run_mode not in (LIVE, SHADOW):
        raise ValueError(f"the run mode must be {LIVE} or {SHADOW}, not {run_mode!r}")
    col = F.col
    bar_fields = {
        "timestamp": format_iso_timestamp("ts"),
        "symbol": col("symbol"),
        "interval": col("bar_interval"),
    }
    signal_fields = {**bar_fields, "mode": col("mode_name"), "signal": col("signal")}
    confidence_pct = (col("prob") * 100).try_cast("bigint")
    dashboard_record = {
        **bar_fields,
        "direction": col("signal"),
        "confidence_pct": confidence_pct,
        "risk_blocked": lit(False),
    }
    stream_record = {
        **signal_fields,
        "prob": col("prob"),
        "price": col("price"),
        "version": col("model_version"),
    }
    logs = {
        SIGNAL_LOG: signals.select(
            explode(array(to_json_line(dashboard_record), to_json_line(stream_record)))
        )
    }
    if run_mode == LIVE:
        alert_record = {
            **signal_fields,
            "probability": col("prob"),
            "price": col("price"),
        }
        alert_record["timestamp"] = format_iso_timestamp(current_timestamp())
        alert_record.update(
            {name: lit(value) for name, value in (alert_fields or {}).items()}
        )
        logs[ALERT_LOG] = signals.select(to_json_line(alert_record))
    return logs


def to_json_line(fields: Mapping[str, Column]) -> Column:
    return to_json(
        struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )


def read_written_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the records produced by ``build_log_lines`` from ``log_dir``. ``ts`` is the bar timestamp, null for alerts."""
    log_paths = [
        f"{log_dir}/{name}"
        for name in (SIGNAL_LOG, ALERT_LOG)
        if exists(spark, f"{log_dir}/{name}")
    ]
    records = spark.read.json(log_paths, _NATIVE_FIELDS, recursiveFileLookup=True)
    record_format = _classify_record_format(
        *map(F.col, ("direction", "prob", "probability"))
    )
    return records.select(
        record_format.alias("record_form"),
        when(record_format != "alert", F.col("timestamp").try_cast("timestamp")).alias(
            "ts"
        ),
        "symbol",
        F.col("interval").alias("bar_interval"),
        F.col("mode").alias("mode_name"),
        coalesce("signal", "direction").alias("signal"),
        coalesce("prob", "probability").alias("prob"),
        "price",
        F.col("confidence_pct").cast("bigint"),
        "risk_blocked",
        F.col("version").alias("model_version"),
    )


def parse_typed_records(lines: DataFrame) -> DataFrame:
    """Parse log records from all writers into a common schema."""
    # A field identifies the format even if it is non-numeric, so the few ambiguous lines are reparsed as strings.
    string_record = parse_record("line", "prob string, probability string")
    prob_cols = (
        coalesce(F.col(name).cast("string"), string_record[name])
        for name in ("prob", "probability")
    )
    return _parse_records(lines).select(
        "line_id",
        _classify_record_format(F.col("direction"), *prob_cols).alias("record_form"),
        parse_iso_instant(F.col("timestamp")).alias("ts"),
        "symbol",
        F.col("interval").alias("bar_interval"),
        F.col("mode").alias("mode_name"),
        expr("upper(coalesce(signal, direction)) AS signal"),
        expr(
            "coalesce(prob, probability, confidence_pct / 100, confidence / IF(confidence > 1, 100, 1)) AS prob"
        ),
        "price",
        F.col("version").alias("model_version"),
        expr("risk_blocked IS TRUE AS risk_blocked"),
    )


def to_dashboard_events(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Normalize log records to the dashboard event schema, passing through ``extra_cols`` from ``lines``."""
    raw_confidence = "coalesce(confidence, prob, probability)"
    return _parse_records(lines).selectExpr(
        "line_id",
        "timestamp AS event_time",
        "symbol",
        "`interval` AS bar_interval",
        "upper(coalesce(signal, direction, '')) AS direction",
        f"try_cast(coalesce(confidence_pct, {raw_confidence} * IF({raw_confidence} <= 1, 100, 1)) AS bigint) AS confidence_pct",
        "risk_blocked IS TRUE AS risk_blocked",
        "reason AS meta_reason",
        "source AS meta_source",
        *extra_cols,
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    parsed = with_column_evaluated_once(
        lines, "_record", parse_record("line", f"{_NATIVE_FIELDS}, {_EXTERNAL_FIELDS}")
    )
    return parsed.where("_record IS NOT NULL").select(*lines.columns, "_record.*")


def _classify_record_format(
    direction: Column, prob: Column, probability: Column
) -> Column:
    return (
        when(direction.isNotNull(), "dashboard")
        .when(prob.isNotNull(), "stream")
        .when(probability.isNotNull(), "alert")
        .otherwise("other")
    )
