"""Compare column expressions with Python's decimal, csv and json modules."""

import csv
import io
import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from matchlake.functions.csv_text import join_csv_fields, split_csv_fields
from matchlake.functions.json_text import array_elements, is_json, json_equals
from matchlake.functions.names import normalize_name
from matchlake.functions.numeric import percent
from matchlake.functions.text import parse_as
from matchlake.schemas import DECIMAL

few_examples = settings(max_examples=10, deadline=None, database=None)


def evaluate(spark, expression, **columns):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(columns)).select(expression).collect()
    ]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 10**12), st.integers(1, 10**12)),
        min_size=1,
        max_size=200,
    )
)
@example([(23, 80), (1, 2000), (1, 2001)])
def test_percentages_round_exactly(spark, pairs):
    parts, totals = zip(*pairs)
    expected = [
        (Decimal(100 * part) / total).quantize(Decimal("0.1"), ROUND_HALF_UP)
        for part, total in pairs
    ]
    assert (
        evaluate(spark, percent("part", "whole"), part=parts, whole=totals) == expected
    )


@few_examples
@given(
    st.lists(
        st.lists(st.text(alphabet='a ,"\\\n\ré#'), min_size=3, max_size=3),
        min_size=1,
        max_size=100,
    )
)
def test_csv_split_and_join_match_csv_module(spark, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [to_csv_line(fields) for fields in records]
    assert evaluate(spark, split_csv_fields(col("line")), line=lines) == records
    assert (
        evaluate(
            spark,
            join_csv_fields([col("cells")[index] for index in range(3)]),
            cells=records,
        )
        == lines
    )


def test_csv_split_returns_null_for_malformed_quotes_and_handles_long_fields(spark):
    lines = ['1,"cut off', '"a"b,c', '"' + 'a,""' * 50_000 + '"']
    assert evaluate(spark, split_csv_fields(col("line")), line=lines) == [
        None,
        None,
        ['a,"' * 50_000],
    ]


@pytest.mark.parametrize(
    "kind, readings",
    [
        (
            "int",
            {
                "12": 12,
                "12.0": 12,
                "-3": -3,
                "+07": 7,
                "12.5": None,
                "12.00": None,
                " 1": None,
                "1\n": None,
                "2147483648": None,
            },
        ),
        (
            "bigint",
            {
                "9223372036854775807.0": 2**63 - 1,
                "9223372036854775808": None,
                "45+2": None,
                "1e3": None,
            },
        ),
        (
            DECIMAL,
            {
                "0.105": Decimal("0.105"),
                "-.5": Decimal("-0.5"),
                "1e-05": Decimal("0.00001"),
                "NaN": None,
                "1e9": None,
            },
        ),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2023-7-1": None,
                "0000-01-01": None,
            },
        ),
        ("boolean", {"True": True, "False": False, "true": None, "1": None}),
        ("string", {"NA": "NA", " ": " ", "": None}),
    ],
)
def test_strict_conversions(spark, kind, readings):
    assert evaluate(spark, parse_as(col("cell"), kind), cell=list(readings)) == list(
        readings.values()
    )


def test_json_parsing_requires_complete_valid_document(spark):
    # These malformed JSON strings are synthetic.
    invalid = [
        "[1] x",
        "[1]]",
        "[1],[2]",
        '[1],"x":[2]',
        "[1],0]",
        '[{"a": [1}]',
        "['a']",
        "[NaN]",
        "[01]",
        "[1,]",
        '["a\tb"]',
        "[",
        "",
        None,
    ]
    non_arrays = ["null", "1", '""', "{}", '"[1]"', '{"a": []}']
    texts = [*invalid, *non_arrays, ' [ {"a": "\\u00e9"} ]\n']
    assert evaluate(spark, is_json(col("text")), text=texts) == [
        text not in invalid for text in texts
    ]
    *rejected, array = evaluate(spark, array_elements(col("text")), text=texts)
    assert set(rejected) == {None} and list(map(json.loads, array)) == [{"a": "é"}]


def test_json_equals_uses_semantic_equality(spark):
    equal_pairs = [
        ('{"a": 1, "b": [true, null]}', '{"b":[true,null],"a":1.0}'),
        ('{"name": "\\u00e9\\/"}', '{"name": "é/"}'),
        ('{"n": 10000000, "m": 0.00001, "z": 0}', '{"n": 1e7, "m": 1E-5, "z": -0.0}'),
    ]
    unequal_pairs = [
        ('{"a": null}', "{}"),
        ('{"a": [1, 2]}', '{"a": [2, 1]}'),
        ('{"a": 1}', '{"a": "1"}'),
        ('{"a": 1}', '{"a": true}'),
        ('{"a": "1E2"}', '{"a": "100"}'),
        ('{"id": 9007199254740993}', '{"id": 9007199254740992}'),
    ]
    left, right = zip(*equal_pairs, *unequal_pairs)
    actual = evaluate(
        spark, json_equals(col("one"), col("other")), one=left, other=right
    )
    assert actual == [True] * len(equal_pairs) + [False] * len(unequal_pairs)


def test_normalizes_name_case_accents_and_whitespace(spark):
    names = ["Zoë  Ångström ", "ZOË Ångström", " \t", None]
    assert evaluate(spark, normalize_name("name"), name=names) == [
        "zoe angstrom",
        "zoe angstrom",
        "",
        None,
    ]
