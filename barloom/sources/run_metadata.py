"""Read and write the JSON metadata for each stage of an ingest run, as rows of ``(run_id, stage, body)``.

A stage may write one or more documents. The built-in stages write one with the totals and one per
symbol, so that document size does not grow with the number of symbols.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    format_number,
    format_string,
    lit,
    map_values,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from barloom.functions.json_fields import (
    members,
    number_field,
    parse_document,
    text_field,
)
from barloom.operators.selection import with_column_evaluated_once
from barloom.schemas import RUN_METADATA_SCHEMA
from barloom.sources.tables import exists, create_literal_table

STAGES = ("download", "extract", "resample")

# Maps each download summary column to its field in the stage's metadata.
_DOWNLOAD_COUNTS = {
    "downloaded": "downloaded",
    "skipped": "skipped",
    "missing": "missing",
    "errors": "error",
}


def document(fields: Mapping[str, Column]) -> Column:
    """Serialize ``fields`` into a JSON metadata ``body`` column."""
    return to_json(
        struct(*(value.alias(name) for name, value in fields.items()))
    ).alias("body")


def write_stage_metadata(
    bodies: DataFrame, output_dir: str, run_id: int, stage: str
) -> None:
    bodies.write.mode("overwrite").text(
        f"{output_dir}/metadata/run_id={run_id}/stage={stage}"
    )


def read_metadata(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the metadata of every run that wrote to ``output_dir``."""
    if not exists(spark, f"{output_dir}/metadata"):
        return create_literal_table(spark, [], RUN_METADATA_SCHEMA)
    return spark.read.schema("body string, run_id bigint, stage string").text(
        f"{output_dir}/metadata"
    )


def build_run_summaries(metadata: DataFrame) -> DataFrame:
    """Aggregate metadata to one row per run. A stage's metrics are null if it has no well-formed, non-empty document."""
    parsed = with_column_evaluated_once(metadata, "_body", parse_document("body"))
    symbol_entries = map_values(members("_body", "$.symbols"))
    bar_counts = flatten(
        array_compact(
            transform(
                symbol_entries, lambda entry: map_values(_extract_bar_counts(entry))
            )
        )
    )
    metrics = parsed.select(
        "run_id",
        when(
            col("stage").isin(*STAGES) & (size(members("_body")) > 0), col("stage")
        ).alias("stage"),
        *(
            _extract_count("_body", field).alias(name)
            for name, field in _DOWNLOAD_COUNTS.items()
        ),
        _extract_count("_body", "rows_total").alias("rows_total"),
        *(text_field("_body", name).alias(name) for name in ("ts_min", "ts_max")),
        array_size(
            F.filter(symbol_entries, lambda entry: size(members(entry)) > 0)
        ).alias("symbols_resampled"),
        aggregate(
            array_compact(bar_counts), lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("resampled_rows"),
        number_field("_body", "elapsed_seconds").alias("elapsed_seconds"),
    )

    def sum_for_stage(name: str, stage: str) -> Column:
        return expr(
            f"sum(coalesce({name}, 0)) FILTER (WHERE stage = '{stage}') AS {name}"
        )

    return metrics.groupBy("run_id").agg(
        *(expr(f"count_if(stage = '{stage}') > 0 AS has_{stage}") for stage in STAGES),
        *(sum_for_stage(name, "download") for name in _DOWNLOAD_COUNTS),
        sum_for_stage("rows_total", "extract"),
        expr("min(ts_min) FILTER (WHERE stage = 'extract') AS ts_min"),
        expr("max(ts_max) FILTER (WHERE stage = 'extract') AS ts_max"),
        sum_for_stage("symbols_resampled", "resample"),
        sum_for_stage("resampled_rows", "resample"),
        expr(
            "sum(elapsed_seconds) FILTER (WHERE stage IS NOT NULL) AS elapsed_seconds"
        ),
    )


def report_text() -> Column:
    """Format a row from ``build_run_summaries`` as a human-readable report."""
    metrics_by_stage = {
        "download": list(_DOWNLOAD_COUNTS),
        "extract": ["rows_total", "ts_min", "ts_max"],
        "resample": ["symbols_resampled", "resampled_rows"],
    }
    lines = [format_string("Run %s", "run_id")]
    for stage, names in metrics_by_stage.items():
        stage_line = format_string(
            f"  {stage}: " + ", ".join(f"{name} %s" for name in names), *names
        )
        lines.append(
            when(col(f"has_{stage}"), stage_line).otherwise(
                f"  {stage}: no usable metadata"
            )
        )
    lines.append(concat(lit("  seconds: "), format_number("elapsed_seconds", 2)))
    return concat_ws("\n", *lines)


def resample_counts(metadata: DataFrame) -> DataFrame:
    """Flatten the resample stage's nested counts to one row per run, symbol and interval."""
    entries = explode(members(parse_document("body"), "$.symbols")).alias(
        "symbol", "entry"
    )
    symbol_entries = metadata.where("stage = 'resample'").select("run_id", entries)
    symbol_metrics = symbol_entries.select(
        "run_id",
        "symbol",
        _extract_bar_counts("entry").alias("counts"),
        _extract_count("entry", "source_rows").alias("source_rows"),
        *(text_field("entry", name).alias(name) for name in ("ts_min", "ts_max")),
    )
    return symbol_metrics.selectExpr(
        "run_id",
        "symbol",
        "explode(counts) AS (bar_interval, bar_count)",
        "source_rows",
        "ts_min",
        "ts_max",
    )


def _extract_count(value: Column | str, field: str) -> Column:
    return try_variant_get(value, f"$.{field}", "bigint")


def _extract_bar_counts(entry: Column | str) -> Column:
    return try_variant_get(entry, "$.freq_counts", "map<string, bigint>")
