"""Validate and compare JSON stored in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_min,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_extract_all,
    size,
    substr,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)

ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.eE+-]*+|[^"\d-]++'


def _parse_single_value(text: Column, value_type: str, sentinel: Column) -> Column:
    """Parse ``text`` into ``[value, sentinel]``. Return null unless it is exactly one JSON value of ``value_type``.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is parsed as the first
    element of a pair. The second is a checksum-derived sentinel that is only reached if the text parses cleanly.
    """
    suffix = substr(to_json(array(sentinel)), lit(2))
    pair = from_json(
        concat(lit("["), text, lit(","), suffix),
        f"array<{value_type}>",
        _STRICT_JSON_OPTIONS,
    )
    return get(
        F.filter(array(pair), lambda items: F.slice(items, 2, 2) == array(sentinel)), 0
    )


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def is_json(text: Column) -> Column:
    """Check whether the entire string is valid JSON."""
    return _parse_single_value(text, "string", _checksum(text)).isNotNull()


def array_elements(text: Column) -> Column:
    """Return a JSON array's elements as minified strings with normalized escapes, or null if not a valid array."""
    return get(_parse_single_value(text, "array<string>", array(_checksum(text))), 0)


def object_fields(element: Column) -> Column:
    """Return the ``key``/``value`` entries of an ``array_elements`` item, keeping the last of any duplicate keys.

    Values are null for JSON null, unquoted text for strings, and JSON text for all other types.
    """

    def deduplicate_keys(fields: Column) -> Column:
        def is_last_occurrence(field: Column, index: Column) -> Column:
            return ~array_contains(
                F.slice(fields["key"], index + 2, size(fields)), field["key"]
            )

        has_duplicates = size(array_distinct(fields["key"])) < size(fields)
        return when(has_duplicates, F.filter(fields, is_last_occurrence)).otherwise(
            fields
        )

    return transform(
        array(map_entries(from_json(element, "map<string, string>"))), deduplicate_keys
    )[0]


def is_nonempty_object_field(element: Column, field: Column) -> Column:
    """Check whether a field is a non-empty object. Stringified objects fail, as ``element`` escapes their quotes."""
    quoted_key = btrim(to_json(array(field["key"])), lit("[]"))
    return field["value"].startswith('{"') & element.contains(
        concat(quoted_key, lit(":"), field["value"])
    )


def json_equals(left: Column, right: Column) -> Column:
    """Compare two JSON strings by value, ignoring key order, escaping and number formatting.

    Parsing objects with duplicate keys requires the settings in ``ALLOW_DUPLICATE_KEYS_CONF``.
    """

    def tokenize(text: Column) -> Column:
        return regexp_extract_all(to_json(try_parse_json(text)), lit(_TOKEN_PATTERN), 0)

    def tokens_equal(left_token: Column, right_token: Column) -> Column:
        # Serializing a variant sorts keys and normalizes everything except numbers in scientific notation.
        has_exponent = left_token.contains("E") | right_token.contains("E")
        is_same_number = has_exponent & (
            left_token.try_cast("double") == right_token.try_cast("double")
        )
        return left_token.eqNullSafe(right_token) | is_same_number.eqNullSafe(True)

    all_tokens_equal = array_min(
        zip_with(tokenize(left), tokenize(right), tokens_equal)
    )
    return (left == right) | all_tokens_equal.eqNullSafe(True)
