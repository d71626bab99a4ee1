"""Helpers for building test data and comparing results."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from matchlake.plans.sql import load_statement
from matchlake.runtime import required_settings
from matchlake.schemas import DECIMAL, TABLES
from matchlake.sources.files import Folder
from matchlake.sources.inputs import LOG_DATASETS, TABLE_DATASETS
from matchlake.sources.raw_folder import MANIFEST

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_FLAG = pa.bool_()
_NUMBER = pa.decimal128(20, 12)
_TIME = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "string": _TEXT,
    "bigint": _LONG,
    "int": _INT,
    "boolean": _FLAG,
    "date": pa.date32(),
    DECIMAL: _NUMBER,
}


def _fields(table_name: str) -> dict[str, pa.DataType]:
    return {
        column: _ARROW_TYPES[data_type]
        for column, data_type in TABLES[table_name].types.items()
    }


DATASETS = {
    **{dataset: _fields(table_name) for table_name, dataset in TABLE_DATASETS.items()},
    **dict.fromkeys(
        LOG_DATASETS.values(),
        {
            "delivery_id": _LONG,
            "file_path": _TEXT,
            "landed_at": _TIME,
            "json_text": _TEXT,
        },
    ),
    "staged_lines": {
        "batch_id": _LONG,
        "file_name": _TEXT,
        "line_no": _LONG,
        "csv_text": _TEXT,
    },
    "live_events": {
        **{
            name: data_type
            for name, data_type in _fields("events").items()
            if name not in ("location_x", "location_y", "outcome")
        },
        "revision": _INT,
        "occurred_at": _TIME,
        "sent_at": _TIME,
        "coords": pa.list_(_NUMBER),
        "shot_detail": pa.struct(
            {"xg": _NUMBER, "outcome": _TEXT, "technique": _TEXT, "body_part": _TEXT}
        ),
        "pass_detail": pa.struct(
            {
                "yards": _NUMBER,
                "angle": _NUMBER,
                "recipient": _TEXT,
                "outcome": _TEXT,
                "technique": _TEXT,
                "is_switch": _FLAG,
            }
        ),
    },
}

KICK_OFF = datetime(2025, 8, 2, 23, 40, tzinfo=timezone.utc)


def _float_to_decimal(value):
    """Recursively convert floats in test rows to decimals, preserving their literal values."""
    if isinstance(value, dict):
        return {key: _float_to_decimal(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_float_to_decimal(item) for item in value]
    return Decimal(repr(value)) if isinstance(value, float) else value


def arrow_table(dataset: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an input dataset's schema. Columns missing from a record are null."""
    return pa.Table.from_pylist(
        [_float_to_decimal(record) for record in records], pa.schema(DATASETS[dataset])
    )


def make_df(spark: SparkSession, dataset: str, records: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(dataset, records))


def add_part_file(data_dir: Path | str, dataset: str, records: Iterable[dict]) -> None:
    """Append a Parquet part file to a dataset to simulate a new delivery."""
    dataset_dir = Path(data_dir, f"{dataset}.parquet")
    dataset_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(dataset, records), dataset_dir / ".incoming")
    (dataset_dir / ".incoming").rename(
        dataset_dir / f"part-{len(list(dataset_dir.iterdir()))}.parquet"
    )


def write_data(data_dir: Path, **datasets: Iterable[dict]) -> str:
    """Write all input datasets to a directory and return its path. Omitted datasets are written empty."""
    for dataset in DATASETS:
        add_part_file(data_dir, dataset, datasets.get(dataset, []))
    return str(data_dir)


def deliveries(*files: tuple[str, str | None], first_id: int = 1) -> list[dict]:
    """Build delivery log records with sequential IDs from (path, text) pairs."""
    return [
        {
            "delivery_id": delivery_id,
            "file_path": path,
            "landed_at": KICK_OFF,
            "json_text": text,
        }
        for delivery_id, (path, text) in enumerate(files, start=first_id)
    ]


def read_all_files(root: Path | str) -> dict[str, bytes]:
    """Return the contents of all files under ``root``, including hidden files, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def read_feed_files(raw_dir: Path | str) -> dict[str, bytes]:
    """Read all files in a raw directory, excluding the manifest."""
    return {
        name: content
        for name, content in read_all_files(raw_dir).items()
        if not name.startswith(f"{MANIFEST}/")
    }


def read_records(data_dir: str, dataset: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{dataset}.parquet")).to_pylist()


def _normalize_timestamp(value):
    if isinstance(value, Decimal):
        return float(value)
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, converting decimals to floats and timestamps to naive UTC."""
    return [
        tuple(map(_normalize_timestamp, row))
        for row in (df.select(*columns) if columns else df).collect()
    ]


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-11
) -> None:
    """Assert that two multisets of rows are equal, comparing floats within ``tolerance``."""

    def sort_key(row: tuple) -> tuple:
        exact = [repr(value) for value in row if not isinstance(value, float)]
        return (
            exact,
            [round(value, 6) for value in row if isinstance(value, float)],
            [value is None for value in row],
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the datasets in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for dataset in DATASETS:
            path = Path(data_dir, f"{dataset}.parquet")
            connection.execute(
                f"CREATE VIEW {dataset} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(df: DataFrame, plan_name: str, data_dir: str) -> None:
    columns, expected = run_sql(load_statement(plan_name), data_dir)
    assert df.columns == columns
    assert_same_rows(rows(df), expected)


# Context manager that temporarily overrides Spark session settings.
settings = required_settings


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class Crash(Exception):
    """Raised to simulate a process crash."""


def crash_before_publishing(within: str = ""):
    """Return a patch that crashes a job after it writes data but before it publishes the version referencing it.

    Only stores whose path contains ``within`` are affected.
    """
    original_create_text = Folder.create_text

    def crash_before_create(folder: Folder, name: str, text: str) -> None:
        if within in folder.uri:
            raise Crash
        original_create_text(folder, name, text)

    return patch.object(Folder, "create_text", crash_before_create)


def crash_after_publishing():
    """Return a patch that crashes a job after it publishes a version but before Spark checkpoints its progress."""
    original_create_text = Folder.create_text

    def crash_after_create(folder: Folder, name: str, text: str) -> None:
        original_create_text(folder, name, text)
        raise Crash

    return patch.object(Folder, "create_text", crash_after_create)
