"""Parse the provider's daily CSV files. Each holds all tickers for one day, and headers vary between files.

These functions operate on numbered lines, ``(file_path, line_no, line)``, so that each file is parsed with its
own header and each rejected line can be traced. Fields are split on commas, without quote handling or trimming.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regexp_extract, split, upper, when

from barloom.functions.formulas import with_formulas
from barloom.functions.times import from_epoch_nanos
from barloom.operators.lookup import join_lookup
from barloom.operators.selection import first_per_key, with_column_evaluated_once
from barloom.schemas import BAR_COLUMNS, BAR_KEY, OHLCV_COLUMNS

RAW_SUFFIX = ".csv.gz"
PROCESSED_SUFFIX = ".parquet"

# The columns that a daily file must have. The time column may be spelled with or without "_" and "-".
TIME_COLUMN = "window_start"
REQUIRED_COLUMNS = ("ticker", "volume", "open", "close", "high", "low", TIME_COLUMN)

REJECT_COLUMNS = ("file_path", "line_no", "reason", "line")
REJECT_SCHEMA = "file_path string, line_no bigint, reason string, line string"

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_EMPTY_OR_DECIMAL_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)?\z"


def with_layout(df: DataFrame) -> DataFrame:
    """Replace ``header`` with a ``layout`` struct of its text, field count and each required column's last index."""

    def build_index_expr(column: str) -> str:
        normalized_header = (
            "translate(lower(header), '_-', '')"
            if column == TIME_COLUMN
            else "lower(header)"
        )
        position_from_end = f"array_position(reverse(split({normalized_header}, ',')), '{column.replace('_', '')}')"
        return f"int(size(split(header, ',')) - nullif({position_from_end}, 0)) AS {column}"

    index_fields = ", ".join(map(build_index_expr, REQUIRED_COLUMNS))
    layout = expr(
        f"struct(header, size(split(header, ',')) AS field_count, {index_fields})"
    )
    return with_column_evaluated_once(df, "layout", layout).drop("header")


def get_data_lines_with_layout(lines: DataFrame) -> DataFrame:
    """Return the data lines of the daily files in ``lines``, each joined to its file's ``layout``."""
    daily_lines = _filter_daily_files(lines)
    return join_lookup(
        daily_lines.where("line_no != 1"),
        _parse_header_layouts(daily_lines),
        ["file_path"],
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into bars using their ``layout``. ``reason`` is the first validation failure, or null if valid."""
    split_df = with_column_evaluated_once(lines, "_fields", split("line", ","))
    fields = {
        column: expr(f"get(_fields, layout.{column})") for column in REQUIRED_COLUMNS
    }
    nanos = fields[TIME_COLUMN].try_cast("bigint")
    reason = (
        when(
            expr(
                " OR ".join(f"layout.{column} IS NULL" for column in REQUIRED_COLUMNS)
            ),
            "bad_header",
        )
        .when(expr("size(_fields) != layout.field_count"), "field_count")
        .when(fields["ticker"] == "", "no_ticker")
        .when(~fields[TIME_COLUMN].rlike(_INTEGER_PATTERN) | nanos.isNull(), "bad_time")
    )
    for name in OHLCV_COLUMNS:
        reason = reason.when(
            ~fields[name].rlike(_EMPTY_OR_DECIMAL_PATTERN), "bad_number"
        )
    ohlcv_columns = {name: fields[name].try_cast("double") for name in OHLCV_COLUMNS}
    bars = split_df.withColumns(
        {
            "symbol": upper(fields["ticker"]),
            "ts": from_epoch_nanos(nanos),
            **ohlcv_columns,
        }
    )
    return bars.withColumn("reason", reason).drop("_fields", "layout")


def drop_unwatched_bars(parsed_df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep valid lines for watchlist symbols and all rejected lines. Only rejected lines retain their raw text."""
    watched_symbols = watchlist.selectExpr("symbol", "true AS _watched").distinct()
    filtered_df = parsed_df.join(watched_symbols, "symbol", "left").where(
        "_watched OR reason IS NOT NULL"
    )
    return with_formulas(filtered_df, line="IF(reason IS NULL, NULL, line)").drop(
        "_watched"
    )


def deduplicate_bars(parsed_df: DataFrame) -> DataFrame:
    """Keep the first valid bar per symbol and timestamp, by file and then line number, with its ``file_path``."""
    valid_df = parsed_df.where("reason IS NULL").select(
        *BAR_COLUMNS, "file_path", "line_no"
    )
    return first_per_key(valid_df, BAR_KEY, ["file_path", "line_no"]).drop("line_no")


def extract_watched_bars(lines: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Parse numbered lines and return the deduplicated bars for watchlist symbols."""
    return deduplicate_bars(
        parse_lines(get_data_lines_with_layout(lines)).join(
            watchlist, "symbol", "left_semi"
        )
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("reason IS NOT NULL").select(*REJECT_COLUMNS)


def audit_headers(lines: DataFrame) -> DataFrame:
    """Report each daily file's missing required columns and its spelling of the time column."""
    daily_lines = _filter_daily_files(lines)
    line_counts = daily_lines.groupBy("file_path").agg(
        expr("count_if(line_no != 1) AS data_lines")
    )
    missing_exprs = ", ".join(
        f"IF(layout.{column} IS NULL, '{column}', NULL)" for column in REQUIRED_COLUMNS
    )
    files_with_layout = line_counts.join(
        _parse_header_layouts(daily_lines), "file_path", "left"
    )
    audit_df = with_formulas(
        files_with_layout, missing_columns=f"concat_ws(',', {missing_exprs})"
    )
    return audit_df.selectExpr(
        "file_path",
        "missing_columns = '' AS usable",
        "missing_columns",
        f"get(split(layout.header, ','), layout.{TIME_COLUMN}) AS time_column",
        "data_lines",
    )


def file_inventory(lines: DataFrame) -> DataFrame:
    """Count files, lines and uncompressed bytes by folder and file kind."""
    files = lines.groupBy("file_path").agg(
        expr("count(*) AS lines"), expr("sum(octet_length(line) + 1L) AS bytes")
    )
    path = col("file_path")
    folder = regexp_extract(path, r"(?s)\A(.*)/", 1)
    kind = when(path.endswith(RAW_SUFFIX), "raw").when(
        path.endswith(PROCESSED_SUFFIX), "processed"
    )
    return files.groupBy(
        folder.alias("folder"), kind.otherwise("other").alias("file_kind")
    ).agg(
        count("*").alias("file_count"),
        F.sum("lines").alias("line_count"),
        F.sum("bytes").alias("text_bytes"),
    )


def _filter_daily_files(lines: DataFrame) -> DataFrame:
    return lines.where(col("file_path").endswith(RAW_SUFFIX))


def _parse_header_layouts(lines: DataFrame) -> DataFrame:
    return with_layout(
        lines.where("line_no = 1").selectExpr("file_path", "line AS header")
    )
