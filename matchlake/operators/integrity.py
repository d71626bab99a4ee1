"""Checks for primary and foreign key constraints, which Parquet does not enforce.

Both violation reports take "key rows": one row per record of any table, with ``table_name`` and the key columns.
Each is a single aggregation, so skewed keys are partially aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from matchlake.functions.frames import all_not_null, sum_metrics, union_all
from matchlake.operators.skew import skewed_join
from matchlake.runtime import written
from matchlake.schemas import TABLES, Table


def key_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the primary and foreign key columns of typed warehouse tables, tagged with ``table_name``."""
    return union_all(
        df.select(
            lit(name).alias("table_name"),
            *dict.fromkeys([*TABLES[name].key, *TABLES[name].parents])
        )
        for name, df in tables.items()
    )


def _key_text(table: Table) -> Column:
    parts = [col(column).cast("string") for column in table.key]
    return reduce(lambda acc, part: concat(acc, lit(":"), part), parts)


def primary_key_violations(keys: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count rows per duplicate primary key. Keys with a null component are grouped under a null ``key_value``."""
    key_value = coalesce(
        *(
            when(col("table_name") == name, _key_text(table))
            for name, table in TABLES.items()
        )
    )
    counts = keys.groupBy(*group_by, "table_name", key_value.alias("key_value")).agg(
        count("*").alias("row_count")
    )
    return counts.filter((col("row_count") > 1) | col("key_value").isNull())


def foreign_key_violations(keys: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return non-null foreign key values missing from their parent table, with the number of orphaned rows."""
    parents = {
        column: parent
        for table in TABLES.values()
        for column, parent in table.parents.items()
    }
    children = [name for name, table in TABLES.items() if table.parents]
    table_name = col("table_name")

    def key_occurrence(column: str) -> Column:
        related_tables = [
            parents[column],
            *(name for name in children if column in TABLES[name].parents),
        ]
        return struct(
            lit(column).alias("column_name"),
            when(table_name.isin(related_tables), col(column).cast("string")).alias(
                "key_value"
            ),
            (table_name == parents[column]).alias("is_parent"),
        )

    occurrences = keys.select(
        *group_by, "table_name", inline(array(*map(key_occurrence, parents)))
    )
    group_columns = [*group_by, "column_name", "key_value"]
    return (
        occurrences.filter(col("key_value").isNotNull())
        .groupBy(*group_columns)
        .agg(
            bool_or("is_parent").alias("exists"),
            *(count_if(table_name == c).alias(c) for c in children)
        )
        .filter(~col("exists"))
        .unpivot(group_columns, children, "table_name", "row_count")
        .filter(col("row_count") > 0)
        .select(*group_by, "table_name", "column_name", "key_value", "row_count")
    )


def key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each table's ``row_count`` and its primary (``bad_keys``) and foreign (``broken_links``) key violations."""
    keys = key_rows(tables)
    row_count = col("row_count")
    table_counts = union_all(
        df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    sources = [
        (table_counts, {"row_count": row_count}),
        (primary_key_violations(keys), {"bad_keys": row_count}),
        (foreign_key_violations(keys), {"broken_links": row_count}),
    ]
    return sum_metrics(["table_name"], sources)


def _with_key_violations(
    df: DataFrame, table: Table, arrival_order: Column, match_ids: DataFrame | None
) -> DataFrame:
    reason = when(~all_not_null(*table.key), "null_key")
    if match_ids is None:
        return df.withColumn("reason", reason)
    unlisted_ids = written(
        df.select("match_id").distinct().join(match_ids, "match_id", "left_anti")
    )
    joined = skewed_join(
        df,
        unlisted_ids.withColumn("unlisted", lit(True)),
        ["match_id"],
        arrival_order,
        "left",
    )
    is_unlisted = col("unlisted") | col("match_id").isNull()
    return joined.withColumn("reason", reason.when(is_unlisted, "unlisted_match")).drop(
        "unlisted"
    )


def with_rejection_reason(
    df: DataFrame,
    table: Table,
    order_by: Sequence[str],
    match_ids: DataFrame | None = None,
) -> DataFrame:
    """Add a rejection ``reason``, null for valid rows. ``df`` is scanned several times, so materialise it first.

    The reason is ``null_key``, ``unlisted_match`` if the match is not in ``match_ids``, or ``repeated_key``
    for each otherwise valid row after the first with the same key, ordered by ``order_by``.
    """
    arrival_order = struct(*order_by)
    validated = _with_key_violations(df, table, arrival_order, match_ids)
    valid_by_key = validated.filter(~all_not_null("reason")).groupBy(*table.key)
    # Unlisted matches and duplicate keys are usually few, so the joins rarely have to shuffle the wide rows.
    duplicate_keys = written(
        valid_by_key.agg(
            F.min(arrival_order).alias("first"), count("*").alias("claims")
        ).filter("claims > 1")
    )
    reason = coalesce("reason", when(arrival_order > col("first"), "repeated_key"))
    joined = skewed_join(validated, duplicate_keys, table.key, arrival_order, "left")
    return joined.withColumn("reason", reason).drop("first", "claims")
