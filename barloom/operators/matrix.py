"""Preparation of training and validation sets from a labelled feature table."""

from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    lit,
    shiftright,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from barloom.functions.numeric import safe_divide
from barloom.operators.pieces import BUCKET_COLUMN, values_at_ranks
from barloom.operators.selection import top_n_per_key, with_column_evaluated_once
from barloom.operators.summaries import with_total_row
from barloom.schemas import BAR_KEY, OHLCV_COLUMNS, require_columns
from barloom.session import collect_bounded

# Numeric columns of a feature table that must not be used as model inputs.
NON_FEATURE_COLUMNS = ("target", "bars_after", *OHLCV_COLUMNS)

TRAIN, VALIDATION = "train", "validation"
LOOKAHEAD = 15
_MAX_CLASSES = 100


def get_feature_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of all non-excluded numeric columns, in schema order."""
    excluded = {*NON_FEATURE_COLUMNS, *exclude}
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]


def training_matrix(
    df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    lookahead: int = LOOKAHEAD,
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Select keys, features and target for rows with no missing values and a full ``lookahead`` label window.

    Uses the ``bars_after`` column from ``labelled_features`` if present. Otherwise, the last ``lookahead``
    rows of each series are removed with an anti join.
    """
    require_columns(df, [*keys, "ts", "target"], "the feature table")
    features = get_feature_columns(df, [*keys, *exclude])
    if "bars_after" in df.columns:
        df = df.where(col("bars_after") >= lookahead)
    elif lookahead:
        df = df.join(
            top_n_per_key(df.select(*keys, "ts"), keys, "ts", lookahead),
            [*keys, "ts"],
            "left_anti",
        )
    complete_df = with_column_evaluated_once(
        df, "_complete", _is_complete(features)
    ).where("_complete")
    return complete_df.select(*keys, "ts", *features, "target")


def get_excluded_rows(df: DataFrame, lookahead: int = LOOKAHEAD) -> DataFrame:
    """Return the rows of a ``labelled_features`` table that ``training_matrix`` filters out."""
    is_included = (col("bars_after") >= lookahead) & _is_complete(
        get_feature_columns(df)
    )
    return (
        with_column_evaluated_once(df, "_kept", is_included)
        .where("NOT _kept")
        .drop("_kept")
    )


def stratified_split(
    matrix: DataFrame,
    row_key: Sequence[str] = BAR_KEY,
    fraction: Fraction = Fraction(1, 5),
    seed: int = 42,
) -> DataFrame:
    """Add ``split_name``: validation for exactly ``ceil(fraction * n)`` of each class's n rows, train for the rest.

    Rows are ranked by a seeded hash of their key, so the split is independent of row order and partitioning.
    Only each class's cutoff hash is looked up; the matrix is scanned three times but never shuffled.
    """
    row_id = concat_ws("|", *(_cast_to_string(matrix, name) for name in row_key))
    hashed_df = matrix.withColumns(
        {"_draw": xxhash64(lit(seed), *row_key), "_row_id": row_id}
    )
    validation_size = f"(row_count * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    bucketed_df = hashed_df.withColumn(BUCKET_COLUMN, shiftright("_draw", 49))
    cutoffs = values_at_ranks(
        bucketed_df, ["target"], ["_draw", "_row_id"], f"array({validation_size} - 1)"
    )

    is_validation = lit(False)
    row_hash = col("_draw")
    for cutoff in collect_bounded(cutoffs, _MAX_CLASSES, "target classes"):
        within_cutoff = (row_hash < cutoff["_draw"]) | (
            (row_hash == cutoff["_draw"]) & (row_id <= cutoff["_row_id"])
        )
        is_validation |= (col("target") == cutoff["target"]) & within_cutoff
    return hashed_df.select(
        *matrix.columns,
        when(is_validation, VALIDATION).otherwise(TRAIN).alias("split_name"),
    )


def class_balance(matrix: DataFrame) -> DataFrame:
    """Compute class counts and the positive-class weight that balances them, per symbol and overall."""
    counts = matrix.groupBy("symbol").agg(
        expr("count_if(target = 0) AS negatives"),
        expr("count_if(target = 1) AS positives"),
    )
    totals = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("negatives", "positives")
    ]
    return with_total_row(counts, totals).withColumn(
        "positive_weight", safe_divide("negatives", "positives", 1.0)
    )


def _is_complete(features: Sequence[str]) -> Column:
    return expr(
        " AND ".join(
            f"nanvl(`{name}`, NULL) IS NOT NULL" for name in (*features, "target")
        )
    )


def _cast_to_string(df: DataFrame, name: str) -> Column:
    is_timestamp = dict(df.dtypes)[name] == "timestamp"
    return (unix_micros(name) if is_timestamp else col(name)).cast("string")
