"""Ingest, flatten and validate the delivered JSON feeds."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.jobs import audit, ingest, transform
from matchlake.operators import feed_checks, flatten
from matchlake.runtime import new_scratch_dir
from matchlake.schemas import EVENTS, LINEUPS, MATCHES
from matchlake.sources.feeds import (
    EVENT_FEED,
    LINEUP_FEED,
    MATCH_FEED,
    Feed,
    get_first_deliveries,
    filter_by_season,
)
from matchlake.sources.inputs import Inputs


def _files(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return get_first_deliveries(Inputs(spark, data_dir).log(feed), feed)


def ingest_feeds(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str | None = None,
    competition_id: int | None = None,
    season_id: int | None = None,
) -> DataFrame:
    """Ingest the match lists and their matches' files into a raw directory, and report on each expected path."""
    raw_dir = raw_dir or new_scratch_dir(spark, "raw")
    return ingest.ingest_feeds(
        Inputs(spark, data_dir).deliveries, raw_dir, competition_id, season_id
    )


def reconcile_raw_folder(
    spark: SparkSession, data_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Reconcile a manually modified raw directory: register added files and ingest missing ones.

    This is the only job that lists a raw directory that has a manifest. It reports each path's ``status`` before the
    run (``new`` if ingested for the first time) and its file size in ``bytes`` afterwards, if the file exists.
    """
    return ingest.reconcile_raw_folder(
        Inputs(spark, data_dir).deliveries, raw_dir or new_scratch_dir(spark, "raw")
    )


def transform_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the feeds as six CSV tables, and report their rows, keys and teams."""
    return transform.transform_feeds(
        Inputs(spark, data_dir).deliveries,
        output_dir or new_scratch_dir(spark, "export"),
    )


def flatten_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the match lists to one row per entry, with the competition and season ids from the file path."""
    return flatten.flatten_matches(_files(spark, data_dir, MATCH_FEED)).select(
        *MATCH_FEED.path_ids, *MATCHES.columns
    )


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the event feed to one row per event, with its location and type-specific outcome."""
    return flatten.flatten_events(_files(spark, data_dir, EVENT_FEED)).select(
        EVENTS.columns
    )


def extract_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract shots and their details from the event feed."""
    return flatten.extract_shots(_files(spark, data_dir, EVENT_FEED))


def extract_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract passes and their details from the event feed."""
    return flatten.extract_passes(_files(spark, data_dir, EVENT_FEED))


def flatten_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the lineup feed to one row per player in each lineup."""
    return flatten.flatten_lineups(_files(spark, data_dir, LINEUP_FEED)).select(
        LINEUPS.columns
    )


def scan_season_matches(
    spark: SparkSession, data_dir: str, competition_id: int = 43, season_id: int = 3
) -> DataFrame:
    """Return one season's matches with the paths of their event and lineup files."""
    match_log = filter_by_season(
        Inputs(spark, data_dir).log(MATCH_FEED), competition_id, season_id
    )
    return flatten.fixture_list(get_first_deliveries(match_log, MATCH_FEED))


def feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event and lineup file expected for the listed matches."""
    return flatten.feed_manifest(
        flatten.listed_matches(_files(spark, data_dir, MATCH_FEED))
    )


def feed_file_audit(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Assign a status to every delivery and quarantine the unusable ones."""
    quarantine_dir = quarantine_dir or new_scratch_dir(spark, "quarantine")
    return audit.audit_deliveries(Inputs(spark, data_dir).deliveries, quarantine_dir)


def missing_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing files for listed matches and orphaned files for unlisted matches."""
    return feed_checks.missing_feed_files(Inputs(spark, data_dir).deliveries)


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys of each event type to detect schema drift in the provider's feed."""
    return feed_checks.field_frequencies(_files(spark, data_dir, EVENT_FEED))


def feed_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the revisions of event files that the provider delivered more than once."""
    return feed_checks.revision_diff(Inputs(spark, data_dir).log(EVENT_FEED))
