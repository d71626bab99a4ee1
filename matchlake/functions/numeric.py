"""Exact arithmetic for KPIs.

Rounded metrics use decimal arithmetic: 23 out of 80 is 28.75% and must round to 28.8, whereas a double
would give 28.7.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when
from pyspark.sql.types import DecimalType


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def exact_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide by an integer ``denominator``, returning a decimal with scale 20, or null on division by zero."""
    return try_divide(
        _to_column(numerator).cast("decimal(30,12)"),
        _to_column(denominator).cast("decimal(19,0)"),
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Return ``numerator / denominator``, rounded half away from zero."""
    return F.round(exact_ratio(numerator, denominator), scale)


def percent(
    numerator: Column | str, denominator: Column | str, scale: int = 1
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded half away from zero."""
    return rounded_ratio(_to_column(numerator) * 100, denominator, scale)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null on division by zero."""
    return try_divide(_to_column(numerator).cast("double"), denominator)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning zero instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def apply_sign(col_name: str, is_added: Column) -> Column:
    """Negate a column unless ``is_added`` is true. Unlike multiplication, this preserves a decimal's type."""
    return when(is_added, col(col_name)).otherwise(-col(col_name)).alias(col_name)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a non-null ``value`` to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply as the last step of a report, after all rounding."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
