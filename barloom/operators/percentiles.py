"""Exact and approximate percentiles for groups too large to fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, percentile_approx

from barloom.functions.numeric import is_finite
from barloom.operators.pieces import values_at_ranks, with_range_buckets

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def exact_percentiles(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the count, mean and linearly interpolated percentiles of each group's finite values.

    Spark's ``percentile`` buffers all of a group's values in one task. This looks up only the values at
    the two ranks adjacent to each percentile.
    """
    finite_df = df.where(is_finite(column)).select(*keys, column)
    positions = {
        name: f"({quantile}D * (row_count - 1))"
        for name, quantile in PERCENTILES.items()
    }
    ranks = ", ".join(
        f"floor({position}), ceil({position})" for position in positions.values()
    )
    rank_values = values_at_ranks(
        with_range_buckets(finite_df, [*keys, column]),
        keys,
        [column],
        f"array({ranks})",
    )

    def build_interpolation_expr(position: str) -> str:
        low, high = (
            f"max(CASE WHEN rank = {round_fn}({position}) THEN {column} END)"
            for round_fn in ("floor", "ceil")
        )
        return f"{low} + ({high} - {low}) * ({position} - floor({position}))"

    percentiles = rank_values.groupBy(*keys, "row_count").agg(
        *(
            expr(build_interpolation_expr(position)).alias(name)
            for name, position in positions.items()
        )
    )
    means = finite_df.groupBy(*keys).agg(avg(column).alias("mean"))
    return percentiles.join(means, list(keys)).select(
        *keys, "row_count", "mean", *PERCENTILES
    )


def approximate_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, relative_error: float = 0.001
) -> DataFrame:
    """Compute the exact count, min and max, and approximate percentiles from a fixed-size sketch, in a single pass."""
    sketch = percentile_approx(
        column, list(PERCENTILES.values()), int(1 / relative_error)
    )
    return (
        df.where(is_finite(column))
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            F.min(column).alias("lowest"),
            F.max(column).alias("highest"),
            *(sketch[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )
