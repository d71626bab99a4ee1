"""Keyed state in Spark's state store, so the cost of a micro-batch scales with its keys rather than the full history.

State is held in a standard streaming aggregation. Duplicate messages are therefore merged before the shuffle, and the
state is checkpointed with the stream's progress and survives executor loss. There is no watermark, because corrections
must be applied however late they arrive.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    current_timestamp,
    size,
    struct,
)

from matchlake.runtime import default_settings, clone_session
from matchlake.sources.inputs import stream_parquet
from matchlake.sources.store import Store

# Sized to fit in memory, since the aggregation sorts a task's rows once before the shuffle and three times after it.
ROWS_PER_TASK = 250_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_TASK_PER_FILE_CONF = {"spark.sql.files.openCostInBytes": "1g"}


def accumulate_facts_by_key(
    stream: DataFrame, keys: Sequence[str], fact: Column
) -> DataFrame:
    """Emit each key that gains a new ``fact`` in a micro-batch, with its distinct facts ``before`` and ``after`` it.

    A key's state holds one entry per distinct (fact, batch) pair, so choose keys that have few facts.
    """
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    batch_timestamp = current_timestamp()
    entries = stream.select(
        *keys, struct(fact.alias("fact"), batch_timestamp.alias("batch")).alias("line")
    )
    state = (
        entries.groupBy(*keys)
        .agg(collect_set("line").alias("lines"))
        .withColumn("batch", batch_timestamp)
    )
    previous_entries = F.filter("lines", lambda entry: entry["batch"] != col("batch"))
    fact_columns = [
        array_distinct(previous_entries["fact"]).alias("before"),
        array_distinct("lines.fact").alias("after"),
    ]
    return state.select(*keys, *fact_columns).filter(size("after") > size("before"))


def replay_as_stream(history: DataFrame, store: Store, table_name: str) -> DataFrame:
    """Replay a table as a stream to seed the state once. The stream reads a snapshot written on the first run."""
    if table_name not in store.current():
        write_conf = {"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_TASK)}
        with default_settings(
            history.sparkSession, write_conf
        ), store.publish() as draft:
            draft.write(table_name, history)
            draft.notes["replayed_rows"] = (
                draft.notes.get("replayed_rows", 0) + draft.read(table_name).count()
            )
    version = store.current()
    read_session = clone_session(store.spark, _TASK_PER_FILE_CONF)
    return stream_parquet(
        read_session, version.location(table_name), version.read(table_name).schema
    )


def state_partition_conf(store: Store) -> dict[str, str]:
    """Return a shuffle partition setting sized for the ``replay_as_stream`` tables, or the session's value if higher.

    It only affects the first run, because Spark stores the partition count with the state.
    """
    min_partitions = ceil(store.current().notes.get("replayed_rows", 0) / ROWS_PER_TASK)
    return {
        _SHUFFLE_PARTITIONS_SETTING: str(
            max(min_partitions, int(store.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)))
        )
    }
