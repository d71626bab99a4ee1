"""The raw landing zone: unmodified feed files stored under their original paths and tracked in a manifest.

A raw folder can hold tens of millions of files, too many to list on every run. Instead, existence checks and readers
use the table of landed files in ``_manifest/<feed>``. A file is added to the manifest only after it is fully written.
If a run fails between these two steps, the next run records the existing file without rewriting it.
"""

from collections.abc import Iterator
from itertools import chain
from math import ceil
from threading import Lock

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    current_timestamp,
    lit,
    substr,
    when,
    xxhash64,
)

from matchlake.functions.frames import all_not_null
from matchlake.functions.numeric import total
from matchlake.runtime import required_settings, register_module_by_value, written
from matchlake.schemas import DELIVERY_LOG_SCHEMA
from matchlake.sources.feeds import Feed
from matchlake.sources.files import Folder
from matchlake.sources.live_tables import LiveTable
from matchlake.sources.store import Store
from matchlake.sources.task_files import OpenFolder, resolve_task_folder

register_module_by_value(__name__)

MANIFEST = "_manifest"

_MANIFEST_COLUMNS = ["file_path", "bytes", "landed_at"]
_TASK_BYTES = 128 * 2**20

# Python workers hold several copies of each Arrow batch. A file above this limit ends its batch and is not split.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**20)}
# Feeds land concurrently. The lock stops one thread from restoring the session config while another still needs it.
_LANDING_LOCK = Lock()


class Ledger:
    """A log table in a dedicated store, to which each run appends its entries."""

    _TABLE = LiveTable("entries")

    def __init__(self, spark: SparkSession, location: str):
        self._store = Store(spark, location)

    def read(self) -> DataFrame | None:
        """Return all entries, or ``None`` if nothing has been published yet."""
        version = self._store.current()
        return version.read(self._TABLE.name) if version.number else None

    def add(self, entries_df: DataFrame) -> DataFrame:
        """Atomically append entries and return them as read back from storage."""
        with self._store.publish() as draft:
            return self._TABLE.add(draft, entries_df)

    def replace(self, entries_df: DataFrame) -> None:
        with self._store.publish() as draft:
            draft.replace({self._TABLE.name: entries_df})


def _open_ledger(spark: SparkSession, root: Folder, feed: Feed, name: str) -> Ledger:
    return Ledger(spark, root.path(f"{MANIFEST}/{feed.name}/{name}"))


def _listed(spark: SparkSession, root: Folder, feed: Feed) -> DataFrame:
    """Scan a feed's folder for ``*.json`` files and return their metadata and text, bypassing the manifest."""
    if not root.exists(feed.name):
        return spark.createDataFrame([], f"{DELIVERY_LOG_SCHEMA}, bytes bigint").limit(
            0
        )
    files_df = spark.read.load(
        root.path(feed.name),
        "binaryFile",
        pathGlobFilter="*.json",
        recursiveFileLookup=True,
    )
    return files_df.select(
        substr("path", lit(len(root.path("")) + 1)).alias("file_path"),
        col("length").alias("bytes"),
        col("modificationTime").alias("landed_at"),
        col("content").cast("string").alias("json_text"),
    )


def _write_if_absent(folder: OpenFolder, path: str, content: pa.Buffer) -> int:
    """Write a file unless it already exists, and return the stored file's size in bytes."""
    if (size := folder.size(path)) is not None:
        return size
    # Name temp files by attempt number so concurrent attempts don't collide and reruns reuse a failed run's files.
    folder.write(path, [content], f"attempt{TaskContext.get().attemptNumber()}")
    return content.size


class RawFeed:
    """Manages one feed's files in a raw folder. Fails fast if executor tasks cannot access the location.

    ``verdicts`` tracks which deliveries the ingest job has already validated.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, feed: Feed):
        self.spark = spark
        self.feed = feed
        self.root = Folder(spark, raw_dir)
        self._for_tasks = resolve_task_folder(spark, self.root.uri)
        self._manifest = _open_ledger(spark, self.root, feed, "files")
        self.verdicts = _open_ledger(spark, self.root, feed, "verdicts")

    def _listing(self) -> DataFrame:
        return _listed(self.spark, self.root, self.feed).select(_MANIFEST_COLUMNS)

    def landed(self) -> DataFrame:
        """Return the manifest (``file_path``, ``bytes``, ``landed_at``), backfilling existing files on first use."""
        manifest_df = self._manifest.read()
        if manifest_df is not None:
            return manifest_df
        return (
            self._manifest.add(self._listing())
            if self.root.exists(self.feed.name)
            else self._listing()
        )

    def not_landed(self, paths_df: DataFrame) -> DataFrame:
        """Return the rows whose ``file_path`` is not in the manifest."""
        return paths_df.join(self.landed(), "file_path", "left_anti")

    def land(self, files_df: DataFrame) -> None:
        """Write each ``json_text`` to its ``file_path`` as UTF-8 and record the file in the manifest.

        Expects rows filtered by ``not_landed``. Existing files are left unchanged. New files appear at their final
        path only once complete, so failed or retried tasks never expose partial writes. Arrow batches are limited
        to about 1 MiB, so Python worker memory scales with the largest file rather than the number of files.
        """
        task_folder = self._for_tasks

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            folder = task_folder.connect()
            for paths, texts in (batch.columns for batch in batches):
                sizes = [
                    _write_if_absent(folder, path.as_py(), text.as_buffer())
                    for path, text in zip(paths, texts)
                ]
                yield pa.record_batch(
                    {"file_path": paths, "bytes": pa.array(sizes, pa.int64())}
                )

        entries_df = files_df.select("file_path", "json_text").mapInArrow(
            write_files, "file_path string, bytes long"
        )
        with _LANDING_LOCK, required_settings(
            files_df.sparkSession, _SMALL_ARROW_BATCH_CONF
        ):
            self._manifest.add(entries_df.withColumn("landed_at", current_timestamp()))

    def with_text(self, entries_df: DataFrame) -> DataFrame:
        """Add ``json_text`` to manifest rows, reading only those files. Partition count scales with total size."""
        task_folder = self._for_tasks

        @arrow_udf("binary")
        def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            folder = task_folder.connect()
            for path in chain.from_iterable(batch.to_pylist() for batch in batches):
                with folder.open(path) as file:
                    yield pa.array([file.read()], pa.binary())

        num_files, total_bytes = entries_df.agg(count("*"), total("bytes")).first()
        num_partitions = max(
            1,
            min(
                num_files,
                max(
                    ceil(total_bytes / _TASK_BYTES),
                    self.spark.sparkContext.defaultParallelism,
                ),
            ),
        )
        return entries_df.repartition(num_partitions, "file_path").withColumn(
            "json_text", read_files("file_path").cast("string")
        )

    def reconcile(self) -> DataFrame:
        """Sync the manifest with the folder listing and return each path's ``status`` before the sync.

        The status is ``recorded``, ``unrecorded``, ``vanished`` or ``changed`` (size mismatch). Empty files count as
        ``vanished`` because Spark does not list them.
        """
        manifest_df = self._manifest.read()
        listing_df = self._listing()
        recorded_df = (
            listing_df.limit(0) if manifest_df is None else manifest_df
        ).toDF("file_path", "recorded_bytes", "since")
        status = (
            when(~all_not_null("recorded_bytes"), "unrecorded")
            .when(~all_not_null("bytes"), "vanished")
            .when(col("bytes") != col("recorded_bytes"), "changed")
            .otherwise("recorded")
        )
        status_df = written(
            recorded_df.join(listing_df, "file_path", "full").withColumn(
                "status", status
            )
        )
        is_recorded = col("status") == "recorded"
        if not status_df.filter(~is_recorded).isEmpty():
            landed_at = when(is_recorded, col("since")).otherwise(col("landed_at"))
            self._manifest.replace(
                status_df.filter(all_not_null("bytes"))
                .withColumn("landed_at", landed_at)
                .select(_MANIFEST_COLUMNS)
            )
        return status_df.select("file_path", "status")


def read_raw_feed(spark: SparkSession, raw_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw files as a delivery log with one delivery per file, usable by any feed job.

    Files are looked up in the manifest. If there is none, Spark lists the folder without writing to it.
    """
    root = Folder(spark, raw_dir)
    manifest_df = _open_ledger(spark, root, feed, "files").read()
    files_df = (
        _listed(spark, root, feed)
        if manifest_df is None
        else RawFeed(spark, raw_dir, feed).with_text(manifest_df)
    )
    return files_df.select(
        xxhash64("file_path").alias("delivery_id"),
        "file_path",
        "landed_at",
        "json_text",
    )
