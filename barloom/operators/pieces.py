"""Range bucketing of ordered data, for cumulative aggregates and ranks over groups too large for one task.

Unlike bars, scores and log lines have no fixed frequency, and their cumulative results depend on all
preceding rows. These operators run in two stages: a window within each bucket, then a window over one
summary row per bucket. They only require ``BUCKET_COLUMN`` to be non-decreasing in the sort order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, from_json, get, lit, struct, when

from barloom.functions.formulas import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    over,
    with_formulas,
)
from barloom.functions.times import DAY, period_index
from barloom.operators.selection import with_column_evaluated_once
from barloom.scratch import materialize
from barloom.session import parallelism

BUCKET_COLUMN = "_piece"
ROWS_PER_BUCKET = 65_536
MAX_BUCKETS = 32_768


def with_daily_buckets(df: DataFrame, ts_col: str) -> DataFrame:
    """Bucket rows by the UTC day of ``ts_col``, for groups that grow at a bounded rate, such as a symbol's polls."""
    return df.withColumn(BUCKET_COLUMN, period_index(ts_col, DAY))


def with_range_buckets(
    df: DataFrame, order_by: Sequence[str], num_buckets: int | None = None
) -> DataFrame:
    """Assign rows to zero-based range buckets on ``order_by``, of roughly equal size for any value distribution.

    At most ``MAX_BUCKETS`` boundaries are sampled and embedded in the query plan. Unlike range
    partitioning, this assigns a row to the same bucket on every recomputation, so nothing has to be
    materialized. The sample only determines the boundaries and does not affect results.
    """
    row_count = max(df.count(), 1)
    num_buckets = min(
        num_buckets
        or max(parallelism(df.sparkSession), math.ceil(row_count / ROWS_PER_BUCKET)),
        MAX_BUCKETS,
    )
    sort_key = struct(*order_by)
    sample = df.select(sort_key.alias("place")).sample(
        fraction=min(1.0, max(8 * num_buckets, 1024) / row_count), seed=0
    )
    sorted_sample = sample.selectExpr("sort_array(collect_list(place)) AS places")
    quantiles_sql = f"transform(sequence(1L, {num_buckets}), k -> to_json(get(places, int(k * size(places) div {num_buckets}))))"
    (boundaries,) = sorted_sample.selectExpr(f"array_compact({quantiles_sql})").first()

    # Binary search with one projection per level, so that it compiles and each boundary appears in the plan once.
    search_df = df.withColumns({"_place": sort_key, "_node": lit(0)})
    level_type = sorted_sample.schema["places"].dataType
    for step in (2**power for power in reversed(range((num_buckets - 1).bit_length()))):
        level_boundaries = from_json(
            lit(f"[{','.join(boundaries[step - 1 :: 2 * step])}]"), level_type
        )
        goes_right = when(get(level_boundaries, "_node") <= col("_place"), 1).otherwise(
            0
        )
        search_df = search_df.withColumn("_node", 2 * col("_node") + goes_right)
    return with_column_evaluated_once(search_df, BUCKET_COLUMN, col("_node")).select(
        *df.columns, BUCKET_COLUMN
    )


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], ranks_sql: str
) -> DataFrame:
    """Return the ``order_by`` values at a few ranks of each group, with ``rank`` and the group's ``row_count``.

    ``ranks_sql`` is a SQL expression for an array of zero-based ranks, in terms of ``row_count``. Per-bucket row
    counts identify the buckets containing these ranks, and only their distinct values are shuffled and sorted.
    """
    buckets = with_formulas(
        df.groupBy(*keys, BUCKET_COLUMN).agg(count("*").alias("_rows")),
        _before=f"coalesce(sum(_rows) {over(keys, [BUCKET_COLUMN], PRECEDING_FRAME)}, 0)",
        row_count=f"sum(_rows) {over(keys, [BUCKET_COLUMN], UNBOUNDED_FRAME)}",
    )
    buckets = with_formulas(
        buckets,
        _ranks=f"filter(array_distinct({ranks_sql}), r -> r - _before BETWEEN 0 AND _rows - 1)",
    )
    target_buckets = materialize(buckets.where("size(_ranks) > 0"), "ranked_pieces")

    bucket_key = [*keys, BUCKET_COLUMN]
    value_counts = (
        df.join(target_buckets, bucket_key, "left_semi")
        .groupBy(*bucket_key, *order_by)
        .agg(count("*").alias("_copies"))
    )
    value_counts = with_formulas(
        value_counts,
        _through=f"sum(_copies) {over(bucket_key, order_by, CUMULATIVE_FRAME)}",
    )
    candidates = value_counts.join(target_buckets, bucket_key).withColumn(
        "rank", explode("_ranks")
    )
    return candidates.where(
        "rank - _before BETWEEN _through - _copies AND _through - 1"
    ).select(*keys, "row_count", "rank", *order_by)
