"""Large CSV files are split across partitions when it is safe to do so. All malformed records are synthetic."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from matchlake.schemas import PLAYERS
from matchlake.sources.csv_files import stage_export
from tests.support import rows, settings

SINGLE_LINE_RECORDS = [
    [str(index), f'O"Neil, {index}' if index % 3 else "Zoë", "plain"]
    for index in range(3000)
]
MULTILINE_RECORDS = [
    [str(index), f'a\n{index},b,c\r\n"d"', "breaks"] for index in range(1000)
]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "1k",
        },
    ):
        yield


def write_csv(path: Path, records: list[list[str]], line_end: str = "\n") -> Path:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([PLAYERS.columns, *records])
    return path


def read_csv(spark, path: Path) -> list[tuple]:
    """Return the fields and partition ID of each record, ordered by line number."""
    lines = stage_export(spark, {"players": str(path)}, 1).withColumn(
        "task", spark_partition_id()
    )
    return [
        (fields, partition)
        for _, fields, partition in sorted(rows(lines, "line_no", "cells", "task"))[1:]
    ]


@pytest.mark.parametrize(
    ("records", "is_split"),
    [(SINGLE_LINE_RECORDS, True), (SINGLE_LINE_RECORDS + MULTILINE_RECORDS[:1], False)],
)
def test_splits_file_unless_any_field_is_multiline(spark, tmp_path, records, is_split):
    actual, partitions = zip(
        *read_csv(spark, write_csv(tmp_path / "players.csv", records))
    )
    assert list(actual) == records and (
        len(set(partitions)) > 5 if is_split else len(set(partitions)) == 1
    )


@pytest.mark.parametrize("named_files", [1000, 0])
def test_selects_reader_per_file_in_directory(
    spark, tmp_path, monkeypatch, named_files
):
    monkeypatch.setattr("matchlake.sources.csv_files.MAX_NAMED_FILES", named_files)
    write_csv(tmp_path / "plain.csv", SINGLE_LINE_RECORDS, line_end="\r\n")
    write_csv(tmp_path / "with breaks.csv", MULTILINE_RECORDS)
    actual = read_csv(spark, tmp_path)
    assert sorted(fields for fields, _ in actual) == sorted(
        SINGLE_LINE_RECORDS + MULTILINE_RECORDS
    )
    assert (
        len({partition for fields, partition in actual if fields[2] == "plain"}) > 5
    ) == bool(named_files)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('5\'11",b,"c\nd"\n', [["5'11\"", "b", "c\nd"]]),
        ('a"b,"c\nd",e"f\n', [['a"b', "c\nd", 'e"f']]),
        ("1,a,b\n\n2,cut\n3,a,b,c\n", [["1", "a", "b"], None, None]),
        ("1,a,b\n  \n", [["1", "a", "b"], None]),
    ],
)
def test_reader_selection_handles_unescaped_quotes_and_malformed_records(
    spark, tmp_path, text, expected
):
    (tmp_path / "players.csv").write_text(f"{','.join(PLAYERS.columns)}\n{text}")
    assert [
        fields for fields, _ in read_csv(spark, tmp_path / "players.csv")
    ] == expected
