"""Shared helpers for streaming jobs: exactly-once publishing of micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from matchlake.functions.frames import null_safe_join
from matchlake.runtime import default_settings, required_settings
from matchlake.sources.store import Draft, Store

MAX_FILTER_KEYS = 200

_LAST_BATCH = "last_batch"
_FILTER_PUSHDOWN_CONF = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_FILTER_KEYS)
}

# RocksDB stores state on executor disks with bounded memory usage and checkpoints only each batch's changes.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def lookup_stored_rows(
    batch: DataFrame, join_key: str, stored_rows: DataFrame
) -> DataFrame:
    """Return the ``stored_rows`` whose ``join_key`` appears in the batch, using null-safe equality.

    A small key set is pushed down as a filter, which lets Parquet skip most of a table sorted by that key.
    """
    keys = batch.select(join_key).distinct()
    values = [value for (value,) in keys.take(MAX_FILTER_KEYS + 1)]
    if len(values) > MAX_FILTER_KEYS:
        return null_safe_join(stored_rows, keys, [join_key], "left_semi")
    is_in_batch = col(join_key).isin([value for value in values if value is not None])
    return stored_rows.filter(
        is_in_batch | col(join_key).isNull() if None in values else is_in_batch
    )


def follow(
    stream: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, Draft], None],
    every: str | None = None,
    settings: dict[str, str] | None = None,
    has_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query that publishes one version of ``store`` per micro-batch.

    The query stops after processing all available data, unless ``every`` sets a trigger interval. Each version
    records its batch id, so a batch replayed after a crash is not applied twice. If ``has_state`` is true,
    ``apply_batch`` must consume the entire batch, because state is only updated as the batch is read.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.current().notes.get(_LAST_BATCH, -1):
            with Store(batch.sparkSession, store.root.uri).publish() as draft:
                apply_batch(batch, draft)
                draft.notes[_LAST_BATCH] = batch_id
        elif has_state:
            batch.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode("update")
        .option("checkpointLocation", store.root.path("_progress"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    # The query copies the session configuration when it starts.
    with default_settings(store.spark, _ROCKSDB_STATE_CONF), required_settings(
        store.spark, _FILTER_PUSHDOWN_CONF | (settings or {})
    ):
        return writer.start()


def process_all_available(*queries: StreamingQuery) -> None:
    """Wait until the queries have processed all available data. If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
