"""Read external Parquet or CSV bar files with case-insensitive column names."""

import io
import re
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, substr
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from barloom.schemas import OHLCV_COLUMNS, require_columns
from barloom.session import collect_bounded
from barloom.sources.files import SharedPath, TaskFolder

MAX_LAYOUTS = 1_000

_COLUMN_TYPES = {
    "timestamp": TimestampType(),
    **dict.fromkeys(OHLCV_COLUMNS, DoubleType()),
}


def read_bar_files(
    spark: SparkSession, path: str, file_format: str, default_symbol: str | None = None
) -> DataFrame:
    """Read bars from a file or folder of files with ``timestamp`` and OHLCV columns, adding ``source_format``.

    Each file is read with its own schema. A missing symbol column is filled with ``default_symbol``. Any other
    missing column or a value of the wrong type raises an error naming the file, so no bar is silently dropped.
    Timestamps without an offset are treated as UTC.
    """
    readers = {
        "csv": _read_csv,
        "parquet": lambda reader, files: reader.parquet(*files),
    }
    if file_format not in readers:
        raise ValueError(f"bar files must be csv or parquet, not {file_format!r}")
    dfs = []
    for files in _group_files_by_layout(spark, path, file_format):
        reader = spark.read if files[0] == "" else spark.read.option("basePath", path)
        raw_df = readers[file_format](
            reader, [path + re.sub(r"[][{}*?\\]", r"\\\g<0>", name) for name in files]
        )
        dfs.append(_normalize_bars(raw_df, default_symbol, path + files[0]))
    if not dfs:
        raise FileNotFoundError(f"there are no bar files in {path}")
    return reduce(DataFrame.unionByName, dfs).withColumn(
        "source_format", lit(file_format)
    )


def _group_files_by_layout(
    spark: SparkSession, path: str, file_format: str
) -> list[list[str]]:
    """Group file paths, relative to ``path``, by CSV header or Parquet schema. Tasks read only that metadata."""
    listing = spark.read.format("binaryFile").load(path)
    root = SharedPath(spark.sparkContext, path)
    names = listing.select(substr("path", lit(len(root.qualified) + 1)).alias("name"))
    layouts = names.mapInArrow(
        partial(_read_layouts, TaskFolder.at(root), file_format),
        "name string, layout binary",
    )
    groups = layouts.groupBy("layout").agg(
        sort_array(collect_list("name")).alias("names")
    )
    return sorted(
        row.names
        for row in collect_bounded(groups, MAX_LAYOUTS, "layouts of bar files")
    )


def _read_layouts(
    root: TaskFolder, file_format: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = root.open()

    def read_layout(name: str) -> bytes:
        if file_format == "csv":
            with fs.open_input_stream(folder + name) as stream:
                return io.BufferedReader(stream).readline().strip()
        return str(
            [
                (field.name, field.type)
                for field in pq.read_schema(folder + name, filesystem=fs)
            ]
        ).encode()

    for batch in batches:
        yield batch.append_column(
            "layout", pa.array(map(read_layout, batch["name"].to_pylist()), pa.binary())
        )


def _read_csv(reader: DataFrameReader, files: list[str]) -> DataFrame:
    names = reader.csv(files[0], header=True).columns
    schema = StructType(
        [
            StructField(name, _COLUMN_TYPES.get(name.lower(), StringType()))
            for name in names
        ]
    )
    return reader.option("timeZone", "UTC").csv(
        files, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def _normalize_bars(
    df: DataFrame, default_symbol: str | None, source_path: str
) -> DataFrame:
    df = df.toDF(*(name.lower() for name in df.columns))
    if "symbol" not in df.columns and default_symbol is not None:
        df = df.withColumn("symbol", lit(default_symbol))
    require_columns(df, ["symbol", *_COLUMN_TYPES], source_path)
    ohlcv_columns = (col(name).cast("double") for name in OHLCV_COLUMNS)
    return df.select(
        col("symbol").cast("string"), _parse_timestamp(df).alias("ts"), *ohlcv_columns
    )


def _parse_timestamp(files: DataFrame) -> Column:
    if isinstance(files.schema["timestamp"].dataType, TimestampNTZType):
        return expr("timestamp(concat(string(timestamp), 'Z'))")
    return col("timestamp").cast("timestamp")
