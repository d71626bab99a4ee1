"""Spark catalog integration: warehouse tables with comments and optimizer statistics, and the KPI views.

A Spark session caches the file listing of every unpartitioned table it has read, so it would miss a reload. For a
partitioned table it consults the catalog on every query. Each warehouse table is therefore stored as ``<name>_parts``,
with one partition per directory, and the view ``<name>`` exposes its rows without the partition column. A load only
changes partition metadata. Every session sees it on its next query, regardless of settings, and no files are copied.
"""

import hashlib
import json
import posixpath
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from matchlake.functions.frames import union_all
from matchlake.runtime import run_in_parallel
from matchlake.schemas import TABLES, Table
from matchlake.sources.store import Store, Version
from matchlake.sources.views import view_definitions

# ``ANALYZE TABLE`` clause for each level. Column statistics need a table scan; size needs only a file listing.
STATISTICS_LEVELS = {"columns": "FOR ALL COLUMNS", "sizes": "NOSCAN"}

_STATISTICS_SCHEMA = pa.schema(
    [("table_name", pa.string()), ("column_name", pa.string())]
    + [
        (stat_name, pa.int64())
        for stat_name in ("row_count", "null_count", "distinct_count")
    ]
)


def _quoted(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _hash_paths(*paths: str) -> int:
    return int.from_bytes(
        hashlib.sha256(json.dumps(paths).encode()).digest()[:7], "big"
    )


def _partition_spec(code: int) -> str:
    return f"PARTITION (part = {code})"


class CatalogDatabase:
    """A catalog database at ``location``, created if absent. Its tables are external, so Spark never deletes files."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self._spark = spark
        self._name = f"`{name.replace('`', '``')}`"
        self._store = Store(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._name} LOCATION {_quoted(self._store.root.uri)}"
        )

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table."""
        return f"{self._name}.{name}"

    def _parts(self, name: str) -> str:
        return self.qualified(f"{name}_parts")

    def _holder(self, name: str) -> str:
        """Return the name of the backing table, which holds the data files and statistics."""
        return (
            self._parts(name)
            if self._spark.catalog.tableExists(self._parts(name))
            else self.qualified(name)
        )

    def declare(self, table: Table, name: str | None = None) -> None:
        """Create a table with its schema and comment if it does not exist. Previously loaded rows are preserved."""
        name = name or table.name
        sql = self._spark.sql
        comment = f"COMMENT {_quoted(table.comment)}"
        if not self._spark.catalog.tableExists(self._parts(name)):
            if self._spark.catalog.tableExists(self.qualified(name)):
                raise ValueError(
                    f"{self.qualified(name)} exists in another form, in which no load would reach it."
                )
            location = _quoted(self._store.root.create_folder(f"_tables/{name}"))
            table_clauses = (
                f"USING parquet PARTITIONED BY (part) {comment} LOCATION {location}"
            )
            sql(
                f"CREATE TABLE IF NOT EXISTS {self._parts(name)} ({table.ddl}, part bigint) {table_clauses}"
            )
            self.follow(self._store.current(), table, name)
        # Any partition filter makes Spark estimate the scan size from the current files rather than stale statistics.
        query = f"SELECT {', '.join(table.columns)} FROM {self._parts(name)} WHERE part >= 0"
        sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} {comment} AS {query}")

    def declare_warehouse(self) -> None:
        """Create the six tables and the five KPI views if they do not exist. The views reflect every load."""
        run_in_parallel(self._spark, self.declare, TABLES.values())
        for name, query in view_definitions(self._name).items():
            self._spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS {query}"
            )

    def attach(self, name: str, table: Table, path: str) -> None:
        """Register a non-warehouse Parquet file or directory as an unpartitioned table. It is never written to."""
        location_clause = f"LOCATION {_quoted(path)}"
        table_clauses = (
            f"USING parquet COMMENT {_quoted(table.comment)} {location_clause}"
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({table.ddl}) {table_clauses}"
        )
        self._spark.sql(f"ALTER TABLE {self.qualified(name)} SET {location_clause}")

    def _readable_folders(self, version: Version, name: str, folder: str) -> list[str]:
        """Return a folder's partition locations.

        A partition cannot exclude retired files, so if the folder has any, its active rows are copied once.
        """
        path = version.root.path(folder)
        if retired_files := [
            file
            for file in version.retired_files(name)
            if posixpath.dirname(file) == folder
        ]:
            copy_store = Store(
                self._spark,
                self._store.root.path(
                    f"_copies/{_hash_paths(path, *sorted(retired_files))}"
                ),
            )
            if name not in copy_store.current():
                with copy_store.publish() as draft:
                    draft.write(name, version.read(name, [folder]))
            return [copy_store.current().location(name)]
        return [
            f"{path}/{partition_dir}"
            for partition_dir in version.root.list(folder, "*=*")
        ] or [path]

    def follow(self, version: Version, table: Table, name: str | None = None) -> None:
        """Sync a catalog table's partitions with a store version.

        Adding folders, or replacing one with another, is atomic for readers. If interrupted, call this again.
        """
        if table.name in version and version.tables[table.name]["format"] != "parquet":
            raise ValueError(
                f"{version.root.uri} is an export. Load it into a warehouse first."
            )
        alter_table = f"ALTER TABLE {self._parts(name or table.name)}"
        sql = self._spark.sql
        folder_paths = (
            self._readable_folders(version, table.name, folder)
            for folder in version.folders(table.name)
        )
        target_locations = {
            _hash_paths(path): f"LOCATION {_quoted(path)}"
            for paths in folder_paths
            for path in paths
        }
        partition_rows = sql(
            f"SHOW PARTITIONS {self._parts(name or table.name)}"
        ).collect()
        existing_ids = {
            int(partition.removeprefix("part=")) for (partition,) in partition_rows
        }
        to_drop = list(existing_ids - target_locations.keys())
        to_add = list(target_locations.keys() - existing_ids)
        while to_drop and to_add:
            old_id, new_id = to_drop.pop(), to_add.pop()
            sql(
                f"{alter_table} {_partition_spec(old_id)} SET {target_locations[new_id]}"
            )
            sql(
                f"{alter_table} {_partition_spec(old_id)} RENAME TO {_partition_spec(new_id)}"
            )
        if to_drop:
            sql(f"{alter_table} DROP {', '.join(map(_partition_spec, to_drop))}")
        if to_add:
            sql(
                f"{alter_table} ADD "
                + " ".join(
                    f"{_partition_spec(new_id)} {target_locations[new_id]}"
                    for new_id in to_add
                )
            )

    def reload(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite all rows of existing catalog tables.

        The tables are pointed at the new files only after all writes complete, so a failed reload
        leaves the old rows in place.
        """
        with self._store.publish() as draft:
            draft.replace(
                {name: df.select(TABLES[name].columns) for name, df in tables.items()}
            )
        run_in_parallel(
            self._spark, lambda name: self.follow(draft, TABLES[name]), tables
        )

    def show_warehouse(self, version: Version, statistics: str = "columns") -> None:
        """Register the tables and views over a warehouse version in place, and analyse the tables that changed."""
        self.declare_warehouse()
        run_in_parallel(
            self._spark, lambda table: self.follow(version, table), TABLES.values()
        )
        self.collect_statistics(TABLES, statistics)

    def sizes(self) -> DataFrame:
        """Return the column and row counts of each warehouse table, as stored."""
        tables = {name: self._spark.table(self.qualified(name)) for name in TABLES}
        return union_all(
            df.select(
                lit(name).alias("table_name"),
                lit(len(df.columns)).alias("column_count"),
                count("*").alias("row_count"),
            )
            for name, df in tables.items()
        )

    def _table_statistics(self, backing_table: str) -> dict[str, int]:
        return json.loads(
            self._spark.sql(f"DESCRIBE EXTENDED {backing_table} AS JSON").first()[0]
        ).get("statistics", {})

    def _column_statistics(self, backing_table: str, column: str) -> dict[str, str]:
        return dict(
            self._spark.sql(f"DESCRIBE EXTENDED {backing_table} {column}").collect()
        )

    def _is_analysed(self, backing_table: str, level: str) -> bool:
        """Return whether the table has statistics at the given level.

        Spark reports an unknown row count as 0, so only column statistics show whether the table was scanned.
        """
        if level == "sizes":
            return bool(self._table_statistics(backing_table))
        return (
            self._column_statistics(
                backing_table, self._spark.table(backing_table).columns[0]
            )["num_nulls"]
            != "NULL"
        )

    def collect_statistics(
        self, table_names: Iterable[str], level: str = "columns"
    ) -> None:
        """Compute missing statistics. Spark invalidates a table's statistics when its partitions change."""

        def analyze_if_needed(backing_table: str) -> None:
            if not self._is_analysed(backing_table, level):
                self._spark.sql(
                    f"ANALYZE TABLE {backing_table} COMPUTE STATISTICS {STATISTICS_LEVELS[level]}"
                )

        run_in_parallel(self._spark, analyze_if_needed, map(self._holder, table_names))

    def analyze(self, table_names: list[str]) -> DataFrame:
        """Update the catalog statistics and return them, one row per column."""
        self.collect_statistics(table_names)
        stats_per_table = run_in_parallel(
            self._spark, self._recorded_statistics, table_names
        )
        rows = [
            dict(zip(_STATISTICS_SCHEMA.names, row))
            for table_stats in stats_per_table
            for row in table_stats
        ]
        return self._spark.createDataFrame(
            pa.Table.from_pylist(rows, _STATISTICS_SCHEMA)
        )

    def _recorded_statistics(self, name: str) -> list[tuple]:
        backing_table = self._holder(name)
        row_count = self._table_statistics(backing_table)["num_rows"]

        def build_stats_row(column: str) -> tuple:
            stats = self._column_statistics(backing_table, column)
            return (
                name,
                column,
                row_count,
                int(stats["num_nulls"]),
                int(stats["distinct_count"]),
            )

        return [
            build_stats_row(column)
            for column in self._spark.table(self.qualified(name)).columns
        ]
