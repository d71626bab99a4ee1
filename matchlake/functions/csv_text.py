"""Parse and serialize CSV records in a string column.

Spark's ``from_csv`` pads short records and accepts unclosed quotes, which would hide truncated lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?:[^,"][^,]*+)?'


def _unquote(cell: Column) -> Column:
    content = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )


def is_complete_record(line: Column) -> Column:
    """Check whether every quoted field has a closing quote. Quotes inside unquoted fields are literal."""
    return ~line.contains('"') | concat(line, lit(",")).rlike(
        rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"
    )


def split_csv_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    unquoted = transform(raw_fields, _unquote)
    return when(~record.contains('"'), split(record, ",")).when(
        is_complete_record(record), unquoted
    )


def join_csv_fields(fields: list[Column]) -> Column:
    """Serialize ``fields`` as a CSV record, writing nulls as empty fields. The inverse of ``split_csv_fields``."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(r'[",\r\n]'), quoted).otherwise(coalesce(cell, lit("")))

    return concat_ws(",", *map(quote_if_needed, fields))
