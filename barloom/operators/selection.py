"""Deduplication and top-N selection per key, without shuffling all of a key's rows to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

NUM_SALT_BUCKETS = 256


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key, with all columns. Duplicates are reduced map-side, before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, with all columns. Duplicates are reduced map-side, before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    columns = df.columns
    selected_row = agg_func(
        struct(*(name for name in columns if name not in keys)), struct(*order_by)
    )
    deduplicated = df.groupBy(*keys).agg(selected_row.alias("_winner"))
    return deduplicated.select(
        *(name if name in keys else f"_winner.{name}" for name in columns)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank: str = "_rank"
) -> DataFrame:
    """Return the top ``n`` rows per key by descending ``order_by``, numbered from 1 in column ``rank``.

    Rows are first ranked within salted groups of input partitions, so the final ranking sees at most
    ``NUM_SALT_BUCKETS * n`` rows per key. Spark also applies each limit before its shuffle.
    """
    df = df.withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
    for partition_keys in ([*keys, "_salt"], keys):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(desc(order_by))
        )
        df = df.withColumn(rank, row_number).where(col(rank) <= n)
    return df.drop("_salt")


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even when later filters reference it many times.

    Predicate pushdown would inline a plain projection into each filter condition. Over an in-memory
    table the optimizer would also evaluate the expression itself, where its lambdas are not thread-safe.
    """
    return df.withColumn(name, explode(array(expr)))
