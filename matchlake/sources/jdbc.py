"""JDBC access to the relational database that serves BI tools."""

import logging
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from math import ceil
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from matchlake.runtime import is_local, new_scratch_dir

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.matchlake.jdbc."


class IncompleteCopy(RuntimeError):
    """Raised when a database table's row count does not match its source."""

    def __init__(self, table: str, actual_count: int, expected_count: int):
        super().__init__(
            f"{table} had {actual_count} rows in the database and {expected_count} in its source."
        )


class _JdbcSession:
    """Executes SQL statements on an open JDBC connection."""

    def __init__(self, connection):
        self._statement = connection.createStatement()

    def update(self, sql: str) -> None:
        self._statement.executeUpdate(sql)

    def number(self, sql: str) -> int:
        with closing(self._statement.executeQuery(sql)) as result_set:
            return result_set.getLong(1) if result_set.next() else 0

    def count(self, table: str, condition: str = "1 = 1") -> int:
        return self.number(f"SELECT COUNT(*) FROM {table} WHERE {condition}")


def _build_range_predicates(
    session: _JdbcSession,
    table: str,
    base_filter: str,
    keys: Sequence[str],
    rows_per_range: int,
) -> list[str]:
    """Build predicates so that each row matching ``base_filter`` satisfies exactly one, for any range boundaries."""
    if not keys or session.count(table, base_filter) <= rows_per_range:
        return [base_filter]
    key, *remaining_keys = keys
    not_null_filter = f"{base_filter} AND {key} IS NOT NULL"
    sorted_query = f"SELECT {key} FROM {table} WHERE {not_null_filter} ORDER BY {key}"
    offsets = range(0, session.count(table, not_null_filter), rows_per_range)
    boundary_counts = Counter(
        session.number(f"{sorted_query} OFFSET {offset} ROWS FETCH NEXT 1 ROWS ONLY")
        for offset in offsets
    )
    predicates = _build_range_predicates(
        session,
        table,
        f"{base_filter} AND {key} IS NULL",
        remaining_keys,
        rows_per_range,
    )
    remaining_filter = not_null_filter
    for index, boundary in enumerate(sorted(boundary_counts)):
        if boundary_counts[boundary] > 1:
            predicates += _build_range_predicates(
                session,
                table,
                f"{base_filter} AND {key} = {boundary}",
                remaining_keys,
                rows_per_range,
            )
        elif index == 0:
            continue
        predicates.append(f"{remaining_filter} AND {key} < {boundary}")
        remaining_filter = f"{base_filter} AND {key} {'>' if boundary_counts[boundary] > 1 else '>='} {boundary}"
    return [*predicates, remaining_filter]


@dataclass(frozen=True)
class Database:
    """A database configured with Spark's JDBC options (``url``, ``user``, ``password``, etc.)."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    page_size: int = 1000
    connections: int = 8

    def query(self, sql: str) -> DataFrame:
        """Push a SQL query down to the database and return its result."""
        return self.spark.read.format("jdbc").options(**self.options, query=sql).load()

    def read(self, table: str, partition_columns: Sequence[str]) -> DataFrame:
        """Read a full table in parallel, using range partitions of roughly equal size.

        ``partition_columns`` must be integer columns. Boundaries are quantiles of the first column, so skewed IDs are
        supported. Oversized groups of nulls or of a single value are split by the next column. Each boundary takes
        one ORDER BY query, which is fast if these columns are indexed.
        """
        with self._transaction() as session:
            rows_per_range = max(1, ceil(session.count(table) / self.connections))
            predicates = _build_range_predicates(
                session,
                table,
                "1 = 1",
                list(map(self._quoted, partition_columns)),
                rows_per_range,
            )
        options = {"fetchsize": str(self.page_size), **self.options}
        return self.spark.read.jdbc(
            options.pop("url"), table, predicates=predicates, properties=options
        )

    def refill(self, tables: Mapping[str, DataFrame], attempts: int = 2) -> None:
        """Atomically replace the rows of all ``tables``, creating any that are missing. List parent tables first.

        Spark loads a staging table for each target. A single transaction then deletes the old rows, child tables first,
        and inserts the staged rows. This preserves keys, indexes and grants, and readers never see emptied tables.
        """
        with ExitStack() as cleanup:
            staged_tables = {}
            for name, df in tables.items():
                staging_table = f"{name}_{uuid.uuid4().hex[:12]}"
                self._append(name, df.limit(0))
                self._write(staging_table, df.limit(0), "errorifexists")
                cleanup.callback(self.execute, f"DROP TABLE {staging_table}")
                staged_tables[name] = staging_table, self._fill(
                    staging_table, df, attempts
                )
            with self._transaction() as session:
                for name in reversed(tables):
                    session.update(f"DELETE FROM {name}")
                for name, (staging_table, expected_count) in staged_tables.items():
                    columns = ", ".join(map(self._quoted, tables[name].columns))
                    session.update(
                        f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_table}"
                    )
                    if (actual_count := session.count(name)) != expected_count:
                        raise IncompleteCopy(name, actual_count, expected_count)
        logger.info(
            "Refilled the database: %s",
            {name: count for name, (_, count) in staged_tables.items()},
        )

    def execute(self, *statements: str) -> None:
        """Execute statements that return no rows in a single transaction."""
        with self._transaction() as session:
            for statement in statements:
                session.update(statement)

    def _fill(self, table: str, df: DataFrame, attempts: int) -> int:
        """Load a table, retrying on a row count mismatch: JDBC cannot roll back duplicate inserts from rerun tasks."""
        expected_count = df.count()
        for _ in range(attempts):
            self._append(table, df)
            with self._transaction() as session:
                if (actual_count := session.count(table)) == expected_count:
                    return expected_count
                session.update(f"DELETE FROM {table}")
        raise IncompleteCopy(table, actual_count, expected_count)

    @contextmanager
    def _transaction(self) -> Iterator[_JdbcSession]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(
            {key: str(value) for key, value in self.options.items() if key != "url"}
        )
        with closing(
            java.sql.DriverManager.getConnection(self.options["url"], properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield _JdbcSession(connection)
                connection.commit()
            finally:
                connection.rollback()

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        ).quoteIdentifier(column)

    def _append(self, table: str, df: DataFrame) -> None:
        self._write(table, df, "append")

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        default_options = {
            "numPartitions": self.connections,
            "batchsize": self.page_size,
        }
        df.write.format("jdbc").options(
            **{**default_options, **self.options}, dbtable=table
        ).mode(mode).save()


def configured_options(spark: SparkSession) -> dict[str, str]:
    """Return the JDBC options set in the session config as ``spark.matchlake.jdbc.<option>``."""
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in settings
        if key.startswith(SETTINGS_PREFIX)
    }


def embedded_options(spark: SparkSession) -> dict[str, str]:
    """Return JDBC options for a new embedded Derby database in a scratch directory. Only this process can open it."""
    database_uri = urlparse(new_scratch_dir(spark, "database"))
    if not is_local(spark) or database_uri.scheme not in ("", "file"):
        raise ValueError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach."
        )
    spark._jvm.System.setProperty("derby.stream.error.file", f"{database_uri.path}.log")
    # Disable predicate pushdown: Spark stores strings in Derby as CLOB, which Derby cannot compare.
    return {
        "url": f"jdbc:derby:{database_uri.path};create=true",
        "pushDownPredicate": "false",
    }
