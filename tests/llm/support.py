"""Builders for small test corpora and reference implementations of several operators."""

import random
import re
from collections.abc import Callable, Iterable
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, rows

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    ),
}

# Synthetic edge cases: texts without words, plus easily confused whitespace characters and letters.
EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "\n\n", "one"]
EDGE_CASE_TEXTS += [
    "a\u00a0b\u2003c\x1cd\x85e",
    "ÉCOLE école \u0130 \u212a",
    "\x00 😀 😀\n",
]


def table(spark: SparkSession, name: str, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples using the named schema. Missing trailing columns are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema.names, record)) for record in records], schema
        )
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "documents", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names and with names that operators commonly use internally."""
    internal_names = (
        "id",
        "key",
        "count",
        "size",
        "value",
        "record",
        "line",
        "position",
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in {*internal_names, *names})
    )


def random_sentence(seed: int, n_words: int) -> str:
    """Generate a sentence of random synthetic words."""
    rng = random.Random(seed)
    syllables = ["ba", "do", "fe", "gi", "ku", "la", "mo", "ne", "pi", "ru", "sa", "to"]
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
        )
        + "."
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def groups_by_brute_force(
    items: dict, is_linked: Callable
) -> dict[int, tuple[int, int]]:
    """Compare all pairs and map each ID to (smallest ID in its connected component, degree)."""
    parent = {key: key for key in items}
    degrees = dict.fromkeys(items, 0)

    def find_root(key: int) -> int:
        while parent[key] != key:
            key = parent[key]
        return key

    for left, right in combinations(items, 2):
        if is_linked(items[left], items[right]):
            degrees[left] += 1
            degrees[right] += 1
            min_root, max_root = sorted((find_root(left), find_root(right)))
            parent[max_root] = min_root
    return {key: (find_root(key), degrees[key]) for key in items}


def assert_agrees_with_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result matches a DuckDB query, comparing only the columns the query returns."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(query)
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    assert expected
    assert_same_rows(rows(result_df, *columns), expected)
