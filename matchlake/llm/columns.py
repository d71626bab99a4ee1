"""Text column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from matchlake.functions.frames import evaluate_once
from matchlake.runtime import unique_name

# Java regexes recognize only ASCII whitespace: space, and tab through carriage return.
WORD_PATTERN = r"\S+"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_count(text, lit(pattern)).cast("bigint")


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def strip_whitespace(line: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(line, lit(string.whitespace))


def array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element inside higher-order functions."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def ngram_hashes(words: Column, n: int) -> Column:
    """Return the hash of each word n-gram, or null if there are fewer than ``n`` words."""

    def hash_windows(tokens: Column) -> Column:
        starts = when(size(tokens) >= n, sequence(lit(0), size(tokens) - n))
        return transform(
            starts,
            lambda start: xxhash64(*(tokens[start + offset] for offset in range(n))),
        )

    return let(words, hash_windows)


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once. Columns with the same names are overwritten."""
    temp_column = unique_name("record")
    df = df.withColumn(temp_column, evaluate_once(struct_expr))
    return df.withColumns(
        {
            field: col(temp_column)[field]
            for field in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)
