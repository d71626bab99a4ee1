"""Ingest delivered files into the raw directory: match lists first, then the files for the listed matches.

The raw directory tracks landed paths and validation results. Runs are therefore incremental: they never list
directories or reparse a delivery, and a run with no new data is a no-op.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, struct, when, xxhash64

from matchlake.functions.frames import filter_by_ids, all_not_null, union_all
from matchlake.functions.json_text import array_elements
from matchlake.functions.numeric import null_to_zero
from matchlake.operators import flatten
from matchlake.runtime import run_in_parallel, written
from matchlake.sources import feeds
from matchlake.sources.feeds import FEEDS, MATCH_FEED, DeliveryLogs, Feed
from matchlake.sources.raw_folder import RawFeed

logger = logging.getLogger(__name__)


def _validate_deliveries(log: DataFrame, raw_feed: RawFeed) -> DataFrame:
    """Return each delivery's ``records`` count, or null if not a valid JSON array. Only new deliveries are parsed.

    Payloads are validated without a shuffle. Other logs may reuse ids, so the key includes a ``stamp`` fingerprint.
    """
    fingerprint = xxhash64("file_path", "landed_at").alias("stamp")
    record_count = (
        array_size(array_elements(col("json_text"))).cast("bigint").alias("records")
    )
    previous = raw_feed.verdicts.read()
    if previous is None:
        return raw_feed.verdicts.add(
            log.select("delivery_id", fingerprint, "file_path", record_count)
        )
    keys = log.select("delivery_id", fingerprint)
    new_deliveries, count = feeds.filter_deliveries_by_ids(
        log, keys.join(previous, keys.columns, "left_anti")
    )
    if count:
        raw_feed.verdicts.add(
            new_deliveries.select("delivery_id", fingerprint, "file_path", record_count)
        )
    return raw_feed.verdicts.read().join(keys, keys.columns, "left_semi")


def _build_landing_report(
    validation_results: DataFrame, expected_paths: DataFrame, feed: Feed
) -> DataFrame:
    """Return the status and first valid delivery of each expected path."""
    deliveries_by_path = validation_results.groupBy("file_path").agg(
        F.count("*").alias("deliveries"),
        F.min(when(all_not_null("records"), struct("delivery_id", "records"))).alias(
            "landed"
        ),
    )
    status = (
        when(all_not_null("landed"), "landed")
        .when(all_not_null("deliveries"), "rejected")
        .otherwise("missing")
    )
    return expected_paths.join(deliveries_by_path, "file_path", "left").select(
        "file_path",
        lit(feed.name).alias("feed"),
        status.alias("status"),
        "landed.delivery_id",
        "landed.records",
        (null_to_zero("deliveries") - all_not_null("landed").cast("int")).alias(
            "skipped"
        ),
    )


def land_expected_files(
    log: DataFrame, expected_paths: DataFrame, raw_feed: RawFeed
) -> DataFrame:
    """Land the first valid delivery of each expected path not yet landed, and report on all expected paths."""
    report = written(
        _build_landing_report(
            _validate_deliveries(log, raw_feed), expected_paths, raw_feed.feed
        )
    )
    pending, count = feeds.filter_deliveries_by_ids(
        log, raw_feed.not_landed(report.filter(all_not_null("delivery_id")))
    )
    if count:
        raw_feed.land(pending)
    logger.info(
        "Landed %d new files of the %s feed in %s",
        count,
        raw_feed.feed.name,
        raw_feed.root.uri,
    )
    return report


def ingest_feeds(
    deliveries: DeliveryLogs,
    raw_dir: str,
    competition_id: int | None = None,
    season_id: int | None = None,
) -> DataFrame:
    """Land the first valid delivery of each expected path and return a per-path status report.

    The status is ``landed``, ``rejected`` (no delivery was a valid JSON array) or ``missing``.
    """
    spark = deliveries.matches.sparkSession
    raw_match_feed, *per_match_feeds = (RawFeed(spark, raw_dir, feed) for feed in FEEDS)
    match_log = feeds.filter_by_season(
        deliveries.matches, competition_id, season_id
    ).filter(MATCH_FEED.is_well_named())
    match_report = land_expected_files(
        match_log, match_log.select("file_path").distinct(), raw_match_feed
    )
    match_lists = feeds.parse_deliveries(
        filter_by_ids(match_log, match_report.select("delivery_id")), MATCH_FEED
    )
    matches = written(flatten.listed_matches(match_lists))

    def land_feed(raw_feed: RawFeed) -> DataFrame:
        log = deliveries.by_feed()[raw_feed.feed]
        paths = matches.select(raw_feed.feed.path().alias("file_path"))
        has_filter = competition_id is not None or season_id is not None
        return land_expected_files(
            filter_deliveries_by_path(log, paths) if has_filter else log,
            paths,
            raw_feed,
        )

    return union_all(
        [match_report, *run_in_parallel(spark, land_feed, per_match_feeds)]
    )


def filter_deliveries_by_path(log: DataFrame, paths: DataFrame) -> DataFrame:
    """Filter deliveries to the given paths. Paths are resolved to ids first to avoid shuffling payloads."""
    matching_ids = log.select("delivery_id", "file_path").join(
        paths, "file_path", "left_semi"
    )
    return feeds.filter_deliveries_by_ids(log, matching_ids)[0]


def reconcile_raw_folder(deliveries: DeliveryLogs, raw_dir: str) -> DataFrame:
    """Reconcile the manifest with the stored files, then land any expected files that are missing.

    Return each path's ``status`` (from ``RawFeed.reconcile``, or ``new``) and current ``bytes`` (null if absent).
    """
    spark = deliveries.matches.sparkSession
    raw_feeds = [RawFeed(spark, raw_dir, feed) for feed in FEEDS]
    reports = run_in_parallel(spark, RawFeed.reconcile, raw_feeds)
    ingest_feeds(deliveries, raw_dir)
    status = coalesce("status", lit("new")).alias("status")
    return union_all(
        report.join(raw_feed.landed(), "file_path", "full").withColumn(
            "feed", lit(raw_feed.feed.name)
        )
        for raw_feed, report in zip(raw_feeds, reports)
    ).select("file_path", "feed", status, "bytes")
