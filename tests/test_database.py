"""JDBC export to an embedded database: full refreshes are atomic and reads are evenly partitioned."""

from collections import Counter

import pytest
from pyspark.sql.functions import raise_error, spark_partition_id

from matchlake.sources import jdbc
from matchlake.sources.inputs import Inputs
from tests.support import assert_same_rows, rows

TABLE_NAMES_QUERY = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"


def test_values_round_trip_after_repeated_export(spark, awkward_dir):
    database = jdbc.Database(spark, jdbc.embedded_options(spark), page_size=7)
    tables = Inputs(spark, awkward_dir).tables()
    tables["lineups"] = tables["lineups"].replace("Ben", "Ben" * 200)
    for _ in range(2):
        database.refill(tables)
    for name, df in tables.items():
        assert_same_rows(rows(database.read(name, ["match_id"])), rows(df), tolerance=0)


def test_export_retries_or_fails_after_duplicate_write(spark, monkeypatch):
    database = jdbc.Database(spark, jdbc.embedded_options(spark))
    original_append, calls = jdbc.Database._append, []

    def duplicate_second_append(self, table, df):
        calls.append(table)
        original_append(self, table, df.union(df) if len(calls) == 2 else df)

    monkeypatch.setattr(jdbc.Database, "_append", duplicate_second_append)
    database.refill({"numbers": spark.range(3)})
    assert rows(database.query("SELECT COUNT(*) AS n FROM numbers")) == [(3,)]
    calls.clear()
    with pytest.raises(jdbc.IncompleteCopy):
        database.refill({"numbers": spark.range(3)}, attempts=1)


def test_repeated_refresh_preserves_foreign_keys(spark):
    database = jdbc.Database(spark, jdbc.embedded_options(spark))
    database.execute(
        'CREATE TABLE parents ("id" BIGINT PRIMARY KEY)',
        'CREATE TABLE children ("id" BIGINT REFERENCES parents)',
    )
    for row_count in (5, 3):
        database.refill(
            {"parents": spark.range(row_count), "children": spark.range(row_count - 1)}
        )
    assert rows(database.query("SELECT COUNT(*) AS n FROM children")) == [(2,)]
    with pytest.raises(Exception, match="foreign key"):
        database.execute("INSERT INTO children VALUES (99)")


def test_failed_refresh_preserves_existing_rows_and_drops_staging_tables(spark):
    database = jdbc.Database(spark, jdbc.embedded_options(spark))
    database.execute(
        'CREATE TABLE parents ("id" BIGINT PRIMARY KEY)',
        'CREATE TABLE children ("id" BIGINT REFERENCES parents)',
    )
    database.refill({"parents": spark.range(3), "children": spark.range(2)})
    failures = {
        "disk on fire": spark.range(1).filter(raise_error("disk on fire").isNull()),
        "key": spark.range(9, 12),
    }
    for error_pattern, children_df in failures.items():
        with pytest.raises(Exception, match=error_pattern):
            database.refill({"parents": spark.range(10), "children": children_df})
        assert [
            database.read(name, ["id"]).count() for name in ("parents", "children")
        ] == [3, 2]
        assert sorted(rows(database.query(TABLE_NAMES_QUERY))) == [
            ("CHILDREN",),
            ("PARENTS",),
        ]


@pytest.mark.parametrize(
    ("key", "most_rows"),
    [
        (
            "CASE id % 400 WHEN 0 THEN -9223372036854775808 + id WHEN 1 THEN 9223372036854775807 - id ELSE id END",
            100,
        ),
        ("shiftleft(1L, 60) + id * id", 100),
        (
            "CASE id % 5 WHEN 0 THEN id WHEN 1 THEN NULL WHEN 2 THEN NULL ELSE 401 END",
            100,
        ),
        ("7L", 100),
        ("id div 150", 150),
    ],
)
def test_read_balances_partitions_for_clustered_skewed_and_null_keys(
    spark, key, most_rows
):
    database = jdbc.Database(spark, jdbc.embedded_options(spark))
    source_df = spark.range(0, 800, 1, 1).selectExpr(f"{key} AS match_id", "id")
    database.refill({"facts": source_df})
    actual = rows(
        database.read("facts", ["match_id", "id"]).withColumn(
            "task", spark_partition_id()
        )
    )
    assert_same_rows([row[:2] for row in actual], rows(source_df))
    assert max(Counter(partition for _, _, partition in actual).values()) <= most_rows
