"""Clustered copies of the large tables for fast lookups, analogous to database indexes.

Rows are sorted across files so that Parquet min/max statistics allow most files to be skipped. The sort key ends
with the unique event id, so a skewed event type or player can be split across multiple tasks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from matchlake.functions.frames import union_all
from matchlake.runtime import run_in_parallel
from matchlake.sources.store import Store, Version

# Maps each lookup name to its table and key column.
LOOKUPS = {
    "events_by_type": ("events", "event_type"),
    "events_by_match": ("events", "match_id"),
    "shots_by_player": ("shots", "player_id"),
    "passes_by_player": ("passes", "player_id"),
}

_TYPE_PARTITION_COLUMN = "type_folder"
_NUM_TYPE_PARTITIONS = 64


def _type_partition(event_type: Column) -> Column:
    """Hash the event type to a partition value, since raw types may be empty or differ only in case."""
    return pmod(xxhash64(event_type), lit(_NUM_TYPE_PARTITIONS))


def write_clustered(tables: Mapping[str, DataFrame], output_dir: str) -> Version:
    """Publish events clustered by type and match, and shots and passes by player, overwriting any previous copy."""
    store = Store(tables["events"].sparkSession, output_dir)
    events = tables["events"].withColumn(
        _TYPE_PARTITION_COLUMN, _type_partition(col("event_type"))
    )
    layouts = {
        "events": (
            events,
            [_TYPE_PARTITION_COLUMN, "event_type", "match_id", "event_id"],
            _TYPE_PARTITION_COLUMN,
        ),
        "shots": (tables["shots"], ["player_id", "match_id", "event_id"], None),
        "passes": (tables["passes"], ["player_id", "match_id", "event_id"], None),
    }
    with store.publish() as draft:

        def write_table(name: str) -> None:
            df, sort_cols, partition_by = layouts[name]
            clustered = df.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            )
            draft.write(
                name,
                clustered,
                instead_of=draft.folders(name),
                partition_by=partition_by,
            )

        run_in_parallel(store.spark, write_table, layouts)
    return store.current()


def run_lookup(snapshot: Version, lookup: str, value: object) -> DataFrame:
    """Return the rows matching ``value`` for one of the ``LOOKUPS``."""
    table, column = LOOKUPS[lookup]
    df = snapshot.read(table).filter(col(column).eqNullSafe(value))
    if column == "event_type":
        df = df.filter(col(_TYPE_PARTITION_COLUMN) == _type_partition(lit(value)))
    return df.drop(_TYPE_PARTITION_COLUMN)


def describe_lookups(snapshot: Version) -> DataFrame:
    """Return the row count and minimum event id for each key value of each lookup."""
    return union_all(
        snapshot.read(table)
        .groupBy(column)
        .agg(count("*").alias("row_count"), F.min("event_id").alias("first_event_id"))
        .select(
            lit(lookup).alias("lookup"),
            col(column).cast("string").alias("key_value"),
            "row_count",
            "first_event_id",
        )
        for lookup, (table, column) in LOOKUPS.items()
    )
