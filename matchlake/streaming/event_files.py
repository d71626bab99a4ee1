"""Incremental ingestion: append each newly delivered event file to the events, shots and passes tables."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from matchlake.functions.frames import filter_by_ids, all_not_null
from matchlake.jobs.unpack import unpack_events
from matchlake.operators import flatten
from matchlake.operators.statistics import with_row_counts
from matchlake.runtime import checkpoint_to_shared_dir, written
from matchlake.schemas import EVENT_TABLES
from matchlake.sources import feeds
from matchlake.sources.live_tables import LiveTable, append_to_live_tables
from matchlake.sources.store import Draft, Store, Version
from matchlake.streaming.runner import follow, lookup_stored_rows

INGESTED_FILES = LiveTable("taken_files", sorted_by="file_path")
QUARANTINE = LiveTable(feeds.QUARANTINED_FILES)


def start_event_file_stream(
    deliveries: DataFrame,
    store: Store,
    every: str | None = None,
    log: DataFrame | None = None,
) -> StreamingQuery:
    """Ingest the first valid delivery of each file path from a stream that is in delivery order.

    The flattened rows retain their ``delivery_id`` and are published atomically with the list of ingested
    files. A file is therefore in all tables or none, and later deliveries of the same path are ignored.
    If the deliveries are stored in a ``log``, the stream only needs to provide their ids.
    """

    def ingest_batch(batch: DataFrame, draft: Draft) -> None:
        events, files, invalid_files = unpack_events(
            batch if log is None else feeds.filter_deliveries_by_ids(log, batch)[0]
        )
        if INGESTED_FILES.name in draft:
            ingested_files = lookup_stored_rows(
                files, "file_path", INGESTED_FILES.read(draft)
            )
            duplicate_ids = checkpoint_to_shared_dir(
                files.join(ingested_files, "file_path", "left_semi").select(
                    "delivery_id"
                )
            )
            events, files = (
                filter_by_ids(df, duplicate_ids, "left_anti") for df in (events, files)
            )
        tables = {
            LiveTable(name): df
            for name, df in flatten.split_event_tables(
                events, keep=["delivery_id"]
            ).items()
        }
        append_to_live_tables(
            draft, {**tables, INGESTED_FILES: files, QUARANTINE: invalid_files}
        )

    return follow(deliveries, store, ingest_batch, every, feeds.LARGE_ROW_READ_CONF)


def backfill(log: DataFrame, store: Store, num_runs: int = 2) -> None:
    """Ingest the new deliveries in a stored log in order, split across several streaming runs.

    The log's files may not be in delivery order, so each run first writes the next range of ids to the store's
    ``inbox``, the stream's source folder. Range boundaries are approximate percentiles, so the first and last
    ranges are open-ended.
    """
    inbox = store.root.create_folder("inbox")
    delivery_id = col("delivery_id")
    spark = store.spark
    log_ids = log.select(delivery_id)
    new_ids = written(
        log_ids.subtract(spark.read.schema(log_ids.schema).parquet(inbox))
    )
    boundaries = new_ids.agg(
        percentile_approx(delivery_id, [run / num_runs for run in range(num_runs)])
    ).first()[0]
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set((boundaries or [])[1:])), None]
    ):
        above_lower_bound = (
            all_not_null("delivery_id")
            if lower_bound is None
            else delivery_id > lower_bound
        )
        new_ids.filter(
            above_lower_bound
            if upper_bound is None
            else above_lower_bound & (delivery_id <= upper_bound)
        ).write.parquet(inbox, "append")
        start_event_file_stream(
            spark.readStream.schema(log_ids.schema).parquet(inbox), store, log=log
        ).awaitTermination()


def summarize_ingested_files(version: Version) -> DataFrame:
    """Return each ingested file with its row count in each event table."""
    return with_row_counts(
        INGESTED_FILES.read(version), "delivery_id", version.read_all(EVENT_TABLES)
    )
