"""Scheduled incremental refresh: land new files, then load the matches whose files have all arrived.

The raw folder and the warehouse are the only state. Each run compares them with the expected state to find pending
work, so a run can be interrupted at any point and the next one will finish the rest.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, struct

from matchlake.functions.frames import all_not_null
from matchlake.functions.json_text import array_elements
from matchlake.jobs.ingest import filter_deliveries_by_path, land_expected_files
from matchlake.jobs.views import republished
from matchlake.operators import flatten
from matchlake.operators.players import with_players_table
from matchlake.runtime import run_in_parallel, written
from matchlake.schemas import LINEUPS, MATCHES, PLAYERS, TABLES
from matchlake.sources.feeds import (
    EVENT_FEED,
    FEEDS,
    LINEUP_FEED,
    MATCH_FEED,
    DeliveryLogs,
    Feed,
    parse_deliveries,
)
from matchlake.sources.raw_folder import RawFeed
from matchlake.sources.store import Draft, Store

RUN_LOG = "runs"

_FILE_COUNTS = ("files_skipped", "files_landed", "files_waiting")


def _land_new_files(
    log: DataFrame, expected_paths: DataFrame, raw_feed: RawFeed
) -> tuple[int, int, int]:
    """Land the expected paths that are still missing, parsing only their deliveries. Returns the ``_FILE_COUNTS``."""
    pending = written(raw_feed.not_landed(expected_paths))
    pending_count, landed_count = pending.count(), 0
    if pending_count:
        landed_count = (
            land_expected_files(
                filter_deliveries_by_path(log, pending), pending, raw_feed
            )
            .filter(all_not_null("delivery_id"))
            .count()
        )
    return (
        expected_paths.count() - pending_count,
        landed_count,
        pending_count - landed_count,
    )


def _get_listed_matches(match_lists: RawFeed) -> DataFrame:
    """Return the matches in the landed match lists, deduplicated to the first entry per match."""
    entries = flatten.flatten_matches(
        parse_deliveries(match_lists.with_text(match_lists.landed()), MATCH_FEED)
    )
    first_entry = min_by(
        struct(*MATCHES.columns), struct("file_path", "position")
    ).alias("entry")
    return written(
        entries.filter(all_not_null("match_id"))
        .groupBy("match_id")
        .agg(first_entry)
        .select("entry.*")
    )


def _get_matches_ready_to_load(
    listed_matches: DataFrame, raw_feeds: Mapping[Feed, RawFeed], draft: Draft
) -> DataFrame:
    matches = (
        listed_matches.join(draft.read(MATCHES.name), "match_id", "left_anti")
        if MATCHES.name in draft
        else listed_matches
    )
    for feed in (EVENT_FEED, LINEUP_FEED):
        matches = matches.join(
            raw_feeds[feed].landed(), feed.path() == col("file_path"), "left_semi"
        )
    return written(matches)


def _add_matches(
    matches: DataFrame, raw_feeds: Mapping[Feed, RawFeed], draft: Draft
) -> None:
    def read_files(feed: Feed) -> DataFrame:
        entries = matches.select("match_id", feed.path().alias("file_path")).join(
            raw_feeds[feed].landed(), "file_path"
        )
        return (
            raw_feeds[feed]
            .with_text(entries)
            .select("match_id", array_elements(col("json_text")).alias("elements"))
        )

    tables = with_players_table(
        flatten.split_event_tables(
            written(flatten.flatten_events(read_files(EVENT_FEED)))
        )
    )
    tables[MATCHES.name] = flatten.conform_to_schema(matches, MATCHES)
    tables[LINEUPS.name] = flatten.conform_to_schema(
        flatten.flatten_lineups(read_files(LINEUP_FEED)), LINEUPS
    )
    if PLAYERS.name in draft:
        tables[PLAYERS.name] = tables[PLAYERS.name].join(
            draft.read(PLAYERS.name), "player_id", "left_anti"
        )
    run_in_parallel(draft.spark, lambda name: draft.write(name, tables[name]), tables)


def refresh_once(
    deliveries: DeliveryLogs, raw_dir: str, warehouse_dir: str
) -> DataFrame:
    """Run one incremental refresh and return the full run log.

    A match is loaded once, into all six tables atomically, as soon as it is listed and both its files have landed.
    Each log entry holds the expected file counts by status and the warehouse row counts after the run.
    """
    store = Store(deliveries.events.sparkSession, warehouse_dir)
    raw_feeds = {feed: RawFeed(store.spark, raw_dir, feed) for feed in FEEDS}
    match_list_paths = (
        deliveries.matches.filter(MATCH_FEED.is_well_named())
        .select("file_path")
        .distinct()
    )
    match_list_counts = _land_new_files(
        deliveries.matches, match_list_paths, raw_feeds[MATCH_FEED]
    )
    listed_matches = _get_listed_matches(raw_feeds[MATCH_FEED])

    def land_feed(feed: Feed) -> tuple[int, int, int]:
        return _land_new_files(
            deliveries.by_feed()[feed],
            listed_matches.select(feed.path().alias("file_path")),
            raw_feeds[feed],
        )

    file_counts = map(
        sum,
        zip(
            match_list_counts,
            *run_in_parallel(store.spark, land_feed, [EVENT_FEED, LINEUP_FEED])
        ),
    )
    with republished(store) as draft:
        ready_matches = _get_matches_ready_to_load(listed_matches, raw_feeds, draft)
        if MATCHES.name not in draft or not ready_matches.isEmpty():
            _add_matches(ready_matches, raw_feeds, draft)
        row_counts = run_in_parallel(
            store.spark,
            lambda name: (TABLES[name].count_name, draft.read(name).count()),
            TABLES,
        )
        count_cols = (
            lit(count).cast("bigint").alias(name)
            for name, count in [*zip(_FILE_COUNTS, file_counts), *row_counts]
        )
        draft.notes["runs"] = draft.notes.get("runs", 0) + 1
        log_entry = store.spark.range(0, 1, 1, 1).select(
            lit(draft.notes["runs"]).alias("run_no"), *count_cols
        )
        draft.replace(
            {
                RUN_LOG: (
                    draft.read(RUN_LOG).union(log_entry).coalesce(1)
                    if RUN_LOG in draft
                    else log_entry
                )
            }
        )
    return store.current().read(RUN_LOG)
