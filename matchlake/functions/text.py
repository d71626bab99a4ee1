"""Strict casts from strings. Invalid values become null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, substring_index, when

from matchlake.schemas import DECIMAL

# Tools that store nullable integer columns as floats write 12 as "12.0".
_INTEGER_PATTERN = r"\A[+-]?\d+(\.0)?\z"
_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_BOOLEAN_PATTERN = r"\A(True|False)\z"

_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    DECIMAL: _NUMBER_PATTERN,
    "date": _DATE_PATTERN,
    "boolean": _BOOLEAN_PATTERN,
}


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. All other strings, such as a space or ``NA``, are preserved."""
    return nullif(text, lit(""))


def parse_as(text: Column, dtype: str) -> Column:
    """Parse ``text`` as one of the warehouse's column types."""
    if dtype == "string":
        return empty_to_null(text)
    value = substring_index(text, ".", 1) if dtype in ("int", "bigint") else text
    return when(text.rlike(_PATTERNS_BY_TYPE[dtype]), value.try_cast(dtype))
