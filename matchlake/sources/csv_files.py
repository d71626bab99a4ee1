"""CSV exports of the warehouse tables.

A file can be split across tasks only if each line is a complete record, so a distributed scan checks this first.
Only files containing a line with an unclosed quote are read in multiline mode, which is not splittable.
If such a file uses CRLF record delimiters, the multiline reader converts a CRLF inside a field to LF.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from matchlake.functions.csv_text import is_complete_record, join_csv_fields
from matchlake.functions.frames import union_all
from matchlake.runtime import run_in_parallel
from matchlake.schemas import DECIMAL, TABLES, Table

# Standard quoting preserves commas, quotes, leading and trailing spaces, and line breaks in a round trip.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Whether fields contain line breaks. Set to "true" or "false" to skip the detection scan.
LINE_BREAKS_SETTING = "spark.matchlake.csvLineBreaks"

# Above this many multiline files, there is enough parallelism to keep a cluster busy without splitting any file.
MAX_NAMED_FILES = 1000

_CORRUPT_RECORD_COLUMN = "_unparsed"


def format_for_export(df: DataFrame) -> DataFrame:
    """Format booleans as ``True`` and ``False``, as the loader expects, and decimals without trailing zeros."""

    def format_column(name: str, dtype: str) -> Column:
        value = col(name)
        if dtype == "boolean":
            return when(value, "True").when(~value, "False")
        return to_json(value.cast("variant")) if dtype == DECIMAL else value

    return df.select(
        [format_column(name, dtype).alias(name) for name, dtype in df.dtypes]
    )


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Return up to ``MAX_NAMED_FILES + 1`` files that must be read in multiline mode.

    This includes files with whitespace-only lines, which the single-line reader would silently drop.
    """
    line = col("value")
    unsafe_lines_df = spark.read.text(path).filter(
        ~is_complete_record(line) | line.rlike(r"\A[\x00-\x20]+\z")
    )
    return [
        file
        for (file,) in unsafe_lines_df.select("_metadata.file_path")
        .distinct()
        .take(MAX_NAMED_FILES + 1)
    ]


def _read_csv_records(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Read a CSV file or directory as string columns, choosing single-line or multiline mode for each file."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in [*header, _CORRUPT_RECORD_COLUMN]]
    )

    def read(as_wholes: bool) -> DataFrame:
        options = CSV_OPTIONS | {
            "multiLine": as_wholes,
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
            "columnPruning": False,
        }
        return spark.read.options(**options).csv(path, string_schema)

    if multiline_setting := spark.conf.get(LINE_BREAKS_SETTING, None):
        return read(as_wholes=multiline_setting.lower() != "false")
    multiline_files = _find_multiline_files(spark, path)
    if not 0 < len(multiline_files) <= MAX_NAMED_FILES:
        return read(as_wholes=bool(multiline_files))
    is_multiline_file = col("_metadata.file_path").isin(multiline_files)
    return (
        read(as_wholes=False)
        .filter(~is_multiline_file)
        .union(read(as_wholes=True).filter(is_multiline_file))
    )


def _read_csv_lines(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the header and records of a CSV file or directory, selecting columns by name in table schema order."""
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    missing_columns = [column for column in table.columns if column not in header]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}.")
    # A record that does not match the header is kept with null cells, so it matches no table schema either.
    cells = [col(column) for column in table.columns]
    records_df = _read_csv_records(spark, path, header).select(
        (monotonically_increasing_id() + 2).alias("line_no"),
        coalesce(_CORRUPT_RECORD_COLUMN, join_csv_fields(cells)).alias("csv_text"),
        when(
            col(_CORRUPT_RECORD_COLUMN).isNull(),
            array(*(coalesce(cell, lit("")) for cell in cells)),
        ).alias("cells"),
    )
    return records_df.union(
        spark.range(1, 2, 1, 1).select(
            "id", lit(",".join(table.columns)), lit(table.columns)
        )
    )


def stage_export(
    spark: SparkSession, paths: Mapping[str, str], batch_id: int
) -> DataFrame:
    """Read an export as staged lines with their ``cells``, given a CSV file or directory for each table name."""
    batch_id_col = lit(batch_id).cast("bigint").alias("batch_id")

    def stage_table(name: str) -> DataFrame:
        return _read_csv_lines(spark, paths[name], TABLES[name]).select(
            batch_id_col, lit(f"{name}.csv").alias("file_name"), "*"
        )

    return union_all(run_in_parallel(spark, stage_table, paths))
