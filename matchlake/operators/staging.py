"""Parse the lines of CSV exports into typed records."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    expr,
    get,
    isnull,
    substring_index,
    when,
)

from matchlake.functions.csv_text import split_csv_fields
from matchlake.functions.frames import evaluate_once
from matchlake.functions.text import parse_as
from matchlake.schemas import TABLES, Table

KEY_COLUMNS = ("match_id", "player_id", "event_id")


def file_name(table: Table) -> str:
    """Return the name of a table's CSV file in an export."""
    return f"{table.name}.csv"


def _case_by_table(values_by_table: dict[str, int]) -> Column:
    cases = " ".join(
        f"WHEN '{name}' THEN {value}" for name, value in values_by_table.items()
    )
    return expr(f"CASE table_name {cases} END")


def _split_cells(lines: DataFrame, tables: Collection[Table]) -> DataFrame:
    """Select the data rows of the given tables' files and add ``table_name``, ``cells`` and ``has_all_cells``.

    Lines that come from a CSV reader are already split into ``cells``.
    """
    cells = (
        col("cells") if "cells" in lines.columns else split_csv_fields(col("csv_text"))
    )
    is_known_file = col("file_name").isin([file_name(table) for table in tables])
    expected_cell_count = _case_by_table(
        {table.name: len(table.types) for table in tables}
    )
    return (
        lines.filter(is_known_file & (col("line_no") > 1))
        .withColumn("table_name", substring_index("file_name", ".", 1))
        .withColumn("cells", evaluate_once(cells))
        .withColumn(
            "has_all_cells", array_size("cells").eqNullSafe(expected_cell_count)
        )
    )


def _typed_columns(
    tables: Collection[Table], columns: Collection[str]
) -> dict[str, Column]:
    """Build a typed expression per column. Only a column's position varies between tables, never its type."""
    column_types = {
        column: data_type
        for table in tables
        for column, data_type in table.types.items()
    }

    def get_cell(column: str) -> Column:
        positions = {
            table.name: table.columns.index(column)
            for table in tables
            if column in table.types
        }
        return get("cells", _case_by_table(positions))

    return {
        column: parse_as(get_cell(column), column_types[column]) for column in columns
    }


def parse_records(
    lines: DataFrame, tables: Collection[Table] = TABLES.values()
) -> DataFrame:
    """Parse lines into records with ``table_name``, the typed columns of all ``tables`` and ``problem``.

    ``problem`` is ``cell_count``, ``cell_type`` or null if valid. Columns not in the record's own table are null.
    """
    columns = list(dict.fromkeys(column for table in tables for column in table.types))
    non_null_count = array_size(array_remove(array(*map(isnull, columns)), True))
    parse_error = when(~col("has_all_cells"), "cell_count").when(
        non_null_count < col("filled_cells"), "cell_type"
    )
    # The higher-order function keeps this wide projection out of whole-stage code generation, where it
    # would become one method too large for the JVM to compile and run several times slower.
    non_empty_count = array_size(F.filter("cells", lambda cell: cell != ""))
    typed_df = _split_cells(lines, tables).withColumns(
        {**_typed_columns(tables, columns), "filled_cells": non_empty_count}
    )
    return typed_df.withColumn("problem", parse_error).drop(
        "cells", "has_all_cells", "filled_cells"
    )


def parse_keys(lines: DataFrame) -> DataFrame:
    """Parse the key columns of every record with the expected number of cells. Other cells are not validated."""
    complete_df = _split_cells(lines, TABLES.values()).filter("has_all_cells")
    typed_df = complete_df.withColumns(_typed_columns(TABLES.values(), KEY_COLUMNS))
    return typed_df.select("batch_id", "table_name", *KEY_COLUMNS)
