"""Helpers for writing arithmetic and window expressions in SQL, which is more readable than nested method calls."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

Formulas = Mapping[str, str]


def over(partition_by: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    """Build the OVER clause of a SQL window function."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order_by)} {frame})"


def with_formulas(rows: DataFrame, **formulas: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: expr(formula) for name, formula in formulas.items()})
