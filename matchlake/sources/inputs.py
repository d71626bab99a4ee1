"""Load the inputs of the named queries from a data folder."""

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchlake.operators.seasons import filter_by_matches, filter_by_tournament
from matchlake.schemas import (
    DELIVERY_LOG_SCHEMA,
    LIVE_MESSAGES_SCHEMA,
    STAGED_LINES_SCHEMA,
    TABLES,
)
from matchlake.sources.csv_files import stage_export
from matchlake.sources.feeds import (
    EVENT_FEED,
    FEEDS,
    LINEUP_FEED,
    MATCH_FEED,
    DeliveryLogs,
    Feed,
    read_large_rows,
)
from matchlake.sources.files import Folder
from matchlake.sources.raw_folder import read_raw_feed
from matchlake.sources.store import Store, Version
from matchlake.sources.tournament_folders import (
    get_partition_folders,
    is_partitioned_by_tournament,
)

# The Parquet datasets that hold the warehouse tables and the delivery logs.
TABLE_DATASETS = {
    "matches": "match_results",
    "events": "match_events",
    "shots": "shots",
    "passes": "passes",
    "lineups": "lineups",
}
LOG_DATASETS = {
    MATCH_FEED: "match_files",
    EVENT_FEED: "event_files",
    LINEUP_FEED: "lineup_files",
}

# Approximate input size in bytes of each micro-batch when a stream processes a backlog.
BATCH_BYTES_SETTING = "spark.matchlake.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 64 * 2**30


def stream_parquet(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read Parquet files as a stream with size-limited micro-batches."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


class Inputs:
    """Reads query inputs from a data folder using explicit schemas.

    The folder contains either Parquet datasets named ``<name>.parquet`` or the output of the upstream job:
    a raw folder of JSON files, a CSV export or a published warehouse. Warehouse tables are filtered to the
    matches of ``competition`` and ``season``, if given. If the warehouse is partitioned by tournament, only
    the matching partitions are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        competition: str | None = None,
        season: str | None = None,
    ):
        self._spark = spark
        self._tournament = competition, season
        self._root = Folder(spark, data_dir)

    def _path(self, dataset: str) -> str:
        return self._root.path(f"{dataset}.parquet")

    def _has(self, dataset: str) -> bool:
        return self._root.exists(f"{dataset}.parquet")

    def _read(self, dataset: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(self._path(dataset))

    def _stream(self, dataset: str, schema: str) -> DataFrame:
        # The streaming file source needs a directory or a glob. Use a glob to also support single-file datasets.
        return stream_parquet(self._spark, self._path(f"{{{dataset}}}"), schema)

    @cached_property
    def published(self) -> Version:
        """The current store version, cached so that all tables in a query come from the same snapshot."""
        return Store(self._spark, self._root.uri).current()

    def is_published(self, name: str) -> bool:
        """Return whether a warehouse table is read from the ``published`` version rather than a Parquet dataset."""
        return not self._has(TABLE_DATASETS[name]) and name in self.published

    def dataset_path(self, name: str) -> str:
        """Return a warehouse table's Parquet dataset path. Only applies when ``is_published`` is false."""
        return self._path(TABLE_DATASETS[name])

    def _whole_table(self, name: str) -> DataFrame:
        if self.is_published(name):
            return self.published.read(name).select(TABLES[name].columns)
        return self._read(TABLE_DATASETS[name], TABLES[name].ddl)

    def table(self, name: str) -> DataFrame:
        """Read any warehouse table except ``players``, which is derived from the events."""
        if self._tournament == (None, None):
            return self._whole_table(name)
        if self.is_published(name) and is_partitioned_by_tournament(
            self.published, "matches", name
        ):
            partition_folders = get_partition_folders(
                self.published, name, *self._tournament
            )
            return self.published.read(name, partition_folders).select(
                TABLES[name].columns
            )
        matches = filter_by_tournament(self._whole_table("matches"), *self._tournament)
        return (
            matches
            if name == "matches"
            else filter_by_matches(self._whole_table(name), matches, TABLES[name].key)
        )

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Read warehouse tables into a dict keyed by name. Defaults to all five, parent tables first."""
        return {name: self.table(name) for name in names or TABLE_DATASETS}

    @property
    def matches(self) -> DataFrame:
        return self.table("matches")

    @property
    def events(self) -> DataFrame:
        return self.table("events")

    @property
    def shots(self) -> DataFrame:
        return self.table("shots")

    @property
    def passes(self) -> DataFrame:
        return self.table("passes")

    @property
    def lineups(self) -> DataFrame:
        return self.table("lineups")

    def log(self, feed: Feed) -> DataFrame:
        """Read a feed's delivery log."""
        if not self._has(LOG_DATASETS[feed]) and any(
            self._root.exists(known_feed.name) for known_feed in FEEDS
        ):
            return read_raw_feed(self._spark, self._root.uri, feed)
        return read_large_rows(
            self._spark, self._path(LOG_DATASETS[feed]), DELIVERY_LOG_SCHEMA
        )

    @property
    def deliveries(self) -> DeliveryLogs:
        return DeliveryLogs(*map(self.log, FEEDS))

    def staged_lines(self, batch_id: int | None = None) -> DataFrame:
        """Read the CSV export lines staged for loading.

        A folder of CSV files is treated as one export. Its ``batch_id`` defaults to a hash of the folder's path.
        """
        if not self._has("staged_lines"):
            csv_paths = {
                name: self._root.path(f"{name}.csv")
                for name in TABLES
                if self._root.exists(f"{name}.csv")
            }
            paths = csv_paths or {
                name: self.published.location(name)
                for name in TABLES
                if name in self.published
            }
            if paths:
                default_batch_id = int.from_bytes(
                    hashlib.sha256(self._root.uri.encode()).digest()[:7], "big"
                )
                return stage_export(
                    self._spark,
                    paths,
                    default_batch_id if batch_id is None else batch_id,
                )
        return self._read("staged_lines", STAGED_LINES_SCHEMA)

    @property
    def live_stream(self) -> DataFrame:
        """Live match messages as a streaming DataFrame."""
        return self._stream("live_events", LIVE_MESSAGES_SCHEMA)

    @property
    def delivery_streams(self) -> DeliveryLogs:
        """The three delivery logs as streaming DataFrames."""
        return DeliveryLogs(
            *(self._stream(LOG_DATASETS[feed], DELIVERY_LOG_SCHEMA) for feed in FEEDS)
        )
