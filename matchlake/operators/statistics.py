"""Row counts and column statistics for stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
)

from matchlake.functions.frames import sum_metrics, union_all
from matchlake.schemas import TABLES


def with_row_counts(
    report: DataFrame, key: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each table's row count per ``key`` to the report as ``event_rows``, ``shot_rows`` and so on."""
    count_cols = [TABLES[name].count_name for name in tables]
    counts_df = sum_metrics(
        [key],
        [
            (df, {count_col: lit(1)})
            for df, count_col in zip(tables.values(), count_cols)
        ],
    )
    return (
        report.join(counts_df, key, "left")
        .fillna(0, count_cols)
        .select(*report.columns, *count_cols)
    )


def _profile_column(column: str) -> Column:
    hash_expr = f"if({column} IS NULL, NULL, xxhash64({column}))"
    return expr(f"""named_struct(
        'column_name', '{column}',
        'row_count', count(*),
        'null_count', count(*) - count({column}),
        'sketch', hll_sketch_agg({hash_expr}))""")


def column_sketches(
    tables: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Compute mergeable row counts, null counts and HyperLogLog sketches per table, column and ``by`` group."""
    return union_all(
        df.groupBy(*by)
        .agg(array(*map(_profile_column, df.columns)).alias("profiles"))
        .select(*by, lit(name).alias("table_name"), inline("profiles"))
        for name, df in tables.items()
    )


def merged_statistics(sketches: DataFrame) -> DataFrame:
    """Merge ``column_sketches`` into one row per table and column. Distinct counts are accurate to a few percent."""
    return sketches.groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_count"),
    )
