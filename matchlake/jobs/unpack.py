"""Parse an event log in a single pass into flattened events, accepted files and deliveries to quarantine."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from matchlake.functions.frames import all_not_null, union_all
from matchlake.functions.json_text import array_elements
from matchlake.operators import flatten
from matchlake.runtime import run_in_parallel, new_scratch_dir
from matchlake.sources import feeds
from matchlake.sources.feeds import EVENT_FEED, LINEUP_FEED, MATCH_FEED, DeliveryLogs


class UnpackedEvents(NamedTuple):
    """The ``flatten_events`` output, one row per accepted file, and invalid deliveries as in ``get_invalid_deliveries``."""

    events: DataFrame
    files: DataFrame
    unusable: DataFrame


class UnpackedFeeds(NamedTuple):
    """The flattened rows of each path's first valid delivery, and the invalid deliveries of all three feeds."""

    matches: DataFrame
    events: DataFrame
    lineups: DataFrame
    unusable: DataFrame


def unpack_events(
    log: DataFrame, key: str = "file_path", pick: Callable[[str], Column] = F.min
) -> UnpackedEvents:
    """Flatten one valid delivery per ``key``. ``pick`` selects the delivery id, by default the earliest.

    The result is staged as one table in the scratch directory. An invalid delivery is a single row with its raw JSON.
    """
    is_invalid = col("elements").isNull()
    validated = (
        feeds.deduplicate_deliveries(log, EVENT_FEED, key, pick)
        .withColumn(
            "elements",
            when(EVENT_FEED.is_well_named(), array_elements(col("json_text"))),
        )
        .withColumns(
            {
                **EVENT_FEED.ids(),
                "reason": when(is_invalid, feeds.delivery_error_reason(EVENT_FEED)),
                "json_text": when(is_invalid, col("json_text")),
            }
        )
    )
    spark = log.sparkSession
    flattened = flatten.flatten_events(validated, outer=True)
    staging_dir = new_scratch_dir(spark, "events")
    flattened.write.parquet(staging_dir)
    staged = spark.read.schema(flattened.schema).parquet(staging_dir)
    is_first_row_of_valid_file = col("reason").isNull() & (
        col("position").isNull() | (col("position") == 0)
    )
    invalid = feeds.read_large_rows(spark, staging_dir, flattened.schema).filter(
        all_not_null("reason")
    )
    return UnpackedEvents(
        staged.filter(all_not_null("position")).drop(
            "landed_at", "json_text", "reason"
        ),
        staged.filter(is_first_row_of_valid_file).select(
            "file_path", "match_id", "delivery_id"
        ),
        invalid.select(lit(EVENT_FEED.name).alias("feed"), *log.columns, "reason"),
    )


def unpack_feeds(deliveries: DeliveryLogs) -> UnpackedFeeds:
    """Flatten all three feeds. Match lists and lineups are only about 1% of the data, so they are simply read twice."""
    steps = [
        lambda: unpack_events(deliveries.events),
        lambda: flatten.flatten_matches(
            feeds.get_first_deliveries(deliveries.matches, MATCH_FEED)
        ),
        lambda: flatten.flatten_lineups(
            feeds.get_first_deliveries(deliveries.lineups, LINEUP_FEED)
        ),
    ]
    unpacked, matches, lineups = run_in_parallel(
        deliveries.events.sparkSession, lambda step: step(), steps
    )
    invalid = [
        feeds.get_invalid_deliveries(deliveries.by_feed()[feed], feed)
        for feed in (MATCH_FEED, LINEUP_FEED)
    ]
    return UnpackedFeeds(
        matches, unpacked.events, lineups, union_all([*invalid, unpacked.unusable])
    )
