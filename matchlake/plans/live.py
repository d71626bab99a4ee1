"""Streaming jobs that process all available data and stop. Rerun a job with the same ``state_dir`` to resume it."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.numeric import decimals_to_doubles
from matchlake.runtime import new_scratch_dir
from matchlake.sources.feeds import EVENT_FEED
from matchlake.sources.inputs import Inputs
from matchlake.sources.store import Store
from matchlake.streaming import (
    corrections,
    event_files,
    feed_health,
    first_reports,
    spells,
)
from matchlake.streaming.runner import process_all_available


def _store(spark: SparkSession, state_dir: str | None) -> Store:
    return Store(spark, state_dir or new_scratch_dir(spark, "stream"))


def incremental_ingest(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Stream the event files into the tables in delivery order over several runs, deduplicating by path."""
    store = _store(spark, state_dir)
    event_files.backfill(Inputs(spark, data_dir).log(EVENT_FEED), store, runs)
    return event_files.summarize_ingested_files(store.current())


def stream_upsert_events(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert all live messages and corrections into the events table and return the result."""
    data = Inputs(spark, data_dir)
    store = _store(spark, state_dir)
    process_all_available(
        corrections.start_event_upsert_stream(data.live_stream, data.events, store)
    )
    columns = [
        "match_id",
        "event_index",
        "event_type",
        "team",
        "player_id",
        "location_x",
        "location_y",
    ]
    return decimals_to_doubles(
        corrections.read_current_events(store.current()).select(
            "event_id", "change", "revision", *columns
        )
    )


def stream_match_xg(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the live scoreboard: shots, goals and xG per match and team, with corrections applied."""
    store = _store(spark, state_dir)
    process_all_available(
        corrections.start_scoreboard_stream(Inputs(spark, data_dir).live_stream, store)
    )
    return decimals_to_doubles(corrections.scoreboard(store.current()))


def stream_passing_stats(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Aggregate each player's passing counts across stored and live passes, with corrections applied."""
    data = Inputs(spark, data_dir)
    store = _store(spark, state_dir)
    process_all_available(
        corrections.start_passing_stream(data.live_stream, data.passes, store)
    )
    return decimals_to_doubles(corrections.read_passing_stats(store.current()))


def stream_pressure_success(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count total and successful live pressures per match and team, handling out-of-order messages."""
    store = _store(spark, state_dir)
    process_all_available(
        first_reports.start_pressing_stream(Inputs(spark, data_dir).live_stream, store)
    )
    return first_reports.PRESSING.read(store.current())


def stream_team_momentum(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Aggregate team activity over 15-minute sliding windows. Late and incomplete messages go to ``set_aside``."""
    messages = Inputs(spark, data_dir).live_stream
    store = _store(spark, state_dir)
    rejected_store = Store(spark, store.root.path("set_aside"))
    process_all_available(
        first_reports.start_momentum_stream(messages, store),
        first_reports.start_rejected_reports_stream(messages, rejected_store),
    )
    return decimals_to_doubles(first_reports.WINDOWS.read(store.current()))


def stream_play_spells(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Sessionize each live match into spells of continuous play."""
    store = _store(spark, state_dir)
    process_all_available(
        spells.start_spells_stream(Inputs(spark, data_dir).live_stream, store)
    )
    return spells.SPELLS.read(store.current())


def stream_match_readiness(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Track when each match's listing, events and lineups arrived, and when it became ready to load."""
    store = _store(spark, state_dir)
    process_all_available(
        feed_health.start_readiness_stream(
            Inputs(spark, data_dir).delivery_streams, store
        )
    )
    return feed_health.READINESS.read(store.current())


def stream_feed_lateness(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Count duplicates, corrections and late messages in the live feed per day."""
    store = _store(spark, state_dir)
    process_all_available(
        feed_health.start_lateness_stream(Inputs(spark, data_dir).live_stream, store)
    )
    return feed_health.LATENESS.read(store.current())
