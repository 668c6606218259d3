"""Safe arithmetic helpers that work with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, pmod, try_divide


def is_finite(*col_names: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite; otherwise false or null."""
    return expr(" AND ".join(f"abs(`{name}`) < double('inf')" for name in col_names))


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float = 0.0
) -> Column:
    """Return the quotient, or ``default`` if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(default))


def floor_to(value: Column, step: Column | int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - pmod(value, step)
