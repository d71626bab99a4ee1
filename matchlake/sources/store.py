"""Versioned table storage with atomic multi-table commits.

Every write goes to a new folder. A version is committed last, as a small JSON metadata file listing each table's
folders. Readers therefore always see a complete snapshot, and a failed job can safely be rerun. Nothing is
overwritten or deleted. A store supports one writer at a time::

    with Store(spark, location).publish() as draft:
        draft.replace({"matches": matches, "shots": shots})
    shots = Store(spark, location).current().read("shots")
"""

import json
import posixpath
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
)
from pyspark.sql.types import StructType

from matchlake.functions.frames import null_safe_join, union_all
from matchlake.runtime import checkpoint_to_shared_dir, run_in_parallel
from matchlake.sources.csv_files import CSV_OPTIONS
from matchlake.sources.files import Folder

MAX_RETIRED_FILES = 1000

_FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}


def _is_in_files(files: Iterable[str]) -> Column:
    """Build a predicate matching rows from the given files. Spark prunes other files without opening them."""
    quoted_names = ", ".join(f"'{posixpath.basename(file)}'" for file in files)
    return expr(f"_metadata.file_name IN ({quoted_names})")


def _version_file(version_number: int) -> str:
    return f"_versions/{version_number:010d}.json"


class Version:
    """A published snapshot of a store. Version 0 is the empty store."""

    def __init__(self, spark: SparkSession, root: Folder, version_number: int):
        self.spark = spark
        self.root = root
        self.number = version_number
        metadata = (
            json.loads(root.read_text(_version_file(version_number)))
            if version_number
            else {}
        )
        self.tables: dict[str, dict] = metadata.get("tables", {})
        self.notes: dict[str, object] = metadata.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return a table's folders relative to the store root, oldest first."""
        return self.tables[name]["folders"] if name in self else []

    def retired_files(self, name: str) -> list[str]:
        """Return the files in a table's folders that were superseded by an update and are skipped on read."""
        return self.tables[name]["retired"] if name in self else []

    def location(self, name: str) -> str:
        """Return the full path of a table stored in a single folder."""
        if len(self.folders(name)) != 1:
            raise ValueError(
                f"The table {name!r} in {self.root.uri} is not stored in a single folder."
            )
        return self.root.path(self.folders(name)[0])

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the given tables into a dict keyed by name."""
        return {name: self.read(name) for name in names}

    def read(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given folders."""
        if name not in self:
            raise FileNotFoundError(
                f"No table {name!r} has been published in {self.root.uri}."
            )
        metadata = self.tables[name]
        schema = StructType.fromJson(metadata["schema"])
        paths = [
            self.root.path(folder)
            for folder in (metadata["folders"] if folders is None else folders)
        ]
        df = self.spark.read.load(
            paths, metadata["format"], schema, **_FORMAT_OPTIONS[metadata["format"]]
        )
        return (
            df.filter(~_is_in_files(metadata["retired"])) if metadata["retired"] else df
        )


class Draft(Version):
    """The next, uncommitted version. It can read its own writes, which are hidden from others until published."""

    def __init__(self, spark: SparkSession, root: Folder, base_version: int):
        super().__init__(spark, root, base_version)
        self.number = base_version + 1

    def new_folder(self, name: str) -> str:
        """Generate a folder name unique to this write attempt."""
        return f"{name}/v{self.number}-{uuid.uuid4().hex[:12]}"

    def write(
        self,
        name: str,
        df: DataFrame,
        instead_of: Sequence[str] = (),
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> None:
        """Append ``df`` to a table, replacing any folders listed in ``instead_of``."""
        output_folder = self.new_folder(name)
        options = _FORMAT_OPTIONS[file_format]
        df.write.save(
            self.root.path(output_folder),
            file_format,
            partitionBy=partition_by,
            **options,
        )
        replaced_folders = set(instead_of)
        retained_folders = [
            folder for folder in self.folders(name) if folder not in replaced_folders
        ]
        self.tables[name] = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "folders": [*retained_folders, output_folder],
            "retired": [
                file
                for file in self.retired_files(name)
                if posixpath.dirname(file) in retained_folders
            ],
        }

    def write_apart(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        instead_of: Sequence[str] = (),
    ) -> None:
        """Write partitions that can be read and replaced individually. The table schema omits ``partition_column``."""
        self.write(name, df, instead_of, partition_by=partition_column)
        *retained_folders, output_folder = self.folders(name)
        partition_folders = [
            f"{output_folder}/{partition}"
            for partition in self.root.list(output_folder, f"{partition_column}=*")
        ]
        self.tables[name] |= {
            "schema": df.drop(partition_column).schema.jsonValue(),
            "folders": retained_folders + partition_folders,
        }

    def replace(
        self, tables: Mapping[str, DataFrame], formats: Mapping[str, str] | None = None
    ) -> None:
        """Overwrite the given tables. Tables not listed in ``formats`` are written as Parquet."""

        def overwrite_table(name: str) -> None:
            self.write(
                name,
                tables[name],
                self.folders(name),
                (formats or {}).get(name, "parquet"),
            )

        run_in_parallel(self.spark, overwrite_table, tables)

    def _to_rewrite(self, name: str, keys_df: DataFrame) -> tuple[list[str], list[str]]:
        """Return the folders, and individual files in other folders, to rewrite to remove rows matching ``keys_df``.

        A folder is rewritten in full if all its files are stale or if retaining it would exceed ``MAX_RETIRED_FILES``.
        """
        file_col = regexp_extract(
            "_metadata.file_path", r"[^/]+/v\d+-\w+/(\w+=[^/]+/)?[^/]+$", 0
        ).alias("file")
        folder_col = regexp_replace("file", "/[^/]+$", "")
        file_keys_df = self.read(name).select(*keys_df.columns, file_col).distinct()
        flagged_df = null_safe_join(
            file_keys_df,
            keys_df.withColumn("_matches", lit(True)),
            keys_df.columns,
            "left",
        )
        files_df = checkpoint_to_shared_dir(
            flagged_df.groupBy("file").agg((F.count("_matches") > 0).alias("is_stale"))
        )
        files_by_folder = files_df.groupBy(folder_col.alias("folder"))
        folder_stats_df = files_by_folder.agg(
            count_if("is_stale").alias("stale"), bool_and("is_stale").alias("is_spent")
        )
        retired_counts = Counter(map(posixpath.dirname, self.retired_files(name)))
        projected_counts = sorted(
            (row.stale + retired_counts[row.folder], row.folder)
            for row in folder_stats_df.filter("NOT is_spent").collect()
        )
        cumulative_counts = accumulate(count for count, _ in projected_counts)
        retained_folders = [
            folder
            for (_, folder), count in zip(projected_counts, cumulative_counts)
            if count <= MAX_RETIRED_FILES
        ]
        stale_files_df = files_df.filter(
            col("is_stale") & folder_col.isin(retained_folders)
        )
        return sorted(set(self.folders(name)) - set(retained_folders)), [
            row.file for row in stale_files_df.collect()
        ]

    def replace_by_id(
        self, tables: Mapping[str, DataFrame], keys_df: DataFrame
    ) -> None:
        """Delete rows matching ``keys_df`` and insert the new rows, rewriting only the affected files or folders."""

        def upsert_table(name: str) -> None:
            folders, files = (
                self._to_rewrite(name, keys_df) if name in self else ([], [])
            )
            affected_dfs = [self.read(name, folders)] if folders else []
            affected_dfs += (
                [self.read(name).filter(_is_in_files(files))] if files else []
            )
            retained_dfs = (
                null_safe_join(df, keys_df, keys_df.columns, "left_anti")
                for df in affected_dfs
            )
            self.write(
                name, union_all([tables[name], *retained_dfs]), instead_of=folders
            )
            self.tables[name]["retired"] += files

        run_in_parallel(self.spark, upsert_table, tables)


class Store:
    """A storage location that holds numbered versions of a set of tables."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""

        def is_missing(version_number: int) -> bool:
            return not self.root.exists(_version_file(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def current(self) -> Version:
        """Return the latest published version."""
        return Version(self.spark, self.root, self._latest_number())

    def unused_paths(self) -> list[str]:
        """List table folders and files unused by the current version. Delete them only once no job is using them."""
        version, unused = self.current(), []
        for name in version.tables:
            active_folders = set(version.folders(name))
            partition_roots = set(map(posixpath.dirname, active_folders)) - {name}
            folders = [f"{name}/{child}" for child in self.root.list(name)]
            folders += [
                f"{parent}/{partition}"
                for parent in sorted(partition_roots)
                for partition in self.root.list(parent, "*=*")
            ]
            unused += [
                folder
                for folder in folders
                if folder not in active_folders and folder not in partition_roots
            ]
            unused += version.retired_files(name)
        return [self.root.path(path) for path in unused]

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft of the next version and commit it if the block exits without an error."""
        draft = Draft(self.spark, self.root, self._latest_number())
        yield draft
        metadata_json = json.dumps({"tables": draft.tables, "notes": draft.notes})
        self.root.create_text(_version_file(draft.number), metadata_json)
