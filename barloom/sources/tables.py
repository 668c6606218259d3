"""Read and write plain Parquet tables and JSON reports.

Writers take an output directory and a table name, and overwrite only that table. Other contents of
the directory are not modified.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import zip_longest
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom import schemas
from barloom.functions.times import DAY, period_index
from barloom.session import configure, parallelism
from barloom.sources.files import SharedPath

MOST_TIME_RANGES = 32

TABLE_SCHEMAS = {
    "minute_bars": schemas.BAR_SCHEMA,
    "flatfile_lines": schemas.FILE_LINE_SCHEMA,
    "api_responses": schemas.RESPONSE_SCHEMA,
    "live_polls": schemas.POLL_SCHEMA,
    "scored_bars": schemas.SCORE_SCHEMA,
    "signal_lines": schemas.LOG_LINE_SCHEMA,
    "run_metas": schemas.RUN_METADATA_SCHEMA,
    "watchlist": "symbol string",
    "engine_modes": schemas.MODE_SCHEMA,
    "interval_weights": schemas.WEIGHT_SCHEMA,
    "model_registry": schemas.REGISTRY_SCHEMA,
    "model_trees": schemas.TREE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from ``data_dir``, applying its schema from ``TABLE_SCHEMAS`` if one is defined."""
    reader = configure(spark).read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Rebalance a stored table if its files produce too few partitions for good parallelism.

    When each row explodes into many, as with JSON bodies and polls, even a few megabytes are expensive for one task.
    """
    return (
        df.hint("rebalance")
        if df.rdd.getNumPartitions() <= parallelism(df.sparkSession)
        else df
    )


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the bar table at ``path``, raising an error that lists any missing required columns."""
    bars = configure(spark).read.parquet(path)
    schemas.require_columns(bars, schemas.BAR_COLUMNS, path)
    return bars.selectExpr(
        "symbol", "ts", *(f"double({name}) AS {name}" for name in schemas.OHLCV_COLUMNS)
    )


def exists(spark: SparkSession, path: str) -> bool:
    return SharedPath(spark.sparkContext, path).exists()


def create_literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python records, with size statistics available to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def write_table(
    rows: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite the Parquet table ``output_dir/name`` and read it back."""
    spark = configure(rows.sparkSession)
    path = f"{output_dir}/{name}"
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    written = spark.read.schema(rows.schema).parquet(path)
    return written.select(*rows.columns) if partition_by else written


def write_report(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Create or overwrite ``output_dir/name`` as JSON Lines, including null fields, and read it back."""
    rows.write.json(f"{output_dir}/{name}", mode="overwrite", ignoreNullFields=False)
    return rows.sparkSession.read.json(f"{output_dir}/{name}", rows.schema)


def cluster_by_symbol(bars: DataFrame) -> DataFrame:
    """Range-partition and sort bars by (symbol, ts) to produce evenly sized files.

    Readers can then use Parquet statistics to prune row groups by symbol. Unlike a directory per symbol,
    this splits a very long history across many tasks and avoids small files for rare symbols.
    """
    return bars.repartitionByRange("symbol", "ts").sortWithinPartitions("symbol", "ts")


def build_date_range_filter(rows: DataFrame, margin_days: int = 0) -> Column:
    """Build a predicate matching ``ts`` values within ``margin_days`` of any UTC day present in ``rows``.

    The bounds are literals, which allows predicate pushdown. At most ``MOST_TIME_RANGES`` ranges are used:
    beyond that, ranges are merged across the smallest gaps, so timestamps in those gaps also match.
    """
    days = (
        rows.select(period_index("ts", DAY).alias("day"))
        .where("day IS NOT NULL")
        .distinct()
    )
    days = days.selectExpr(
        "day", "lag(day) OVER (ORDER BY day) AS before", "max(day) OVER () AS last"
    )
    gap = col("day") - col("before")
    range_starts = days.where(gap.isNull() | (gap > 2 * margin_days + 1)).orderBy(
        gap.desc_nulls_first(), "day"
    )
    range_starts = sorted(range_starts.limit(MOST_TIME_RANGES).collect())

    def to_timestamp(micros: int) -> Column:
        return timestamp_micros(lit(min(max(micros, -(2**63)), 2**63 - 1)))

    predicate = lit(False)
    for start, next_start in zip_longest(range_starts, range_starts[1:]):
        end_day = (next_start.before if next_start else start.last) + margin_days
        predicate |= col("ts").between(
            to_timestamp((start.day - margin_days) * DAY),
            to_timestamp((end_day + 1) * DAY - 1),
        )
    return predicate
