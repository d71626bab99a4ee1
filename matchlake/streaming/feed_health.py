"""Streaming feed health metrics: match load readiness and message lateness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    greatest,
    lit,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from matchlake.functions.frames import all_not_null, union_all
from matchlake.operators import flatten
from matchlake.runtime import held
from matchlake.sources import feeds
from matchlake.sources.feeds import EVENT_FEED, LINEUP_FEED, MATCH_FEED, DeliveryLogs
from matchlake.sources.live_tables import LiveTable, append_to_live_tables
from matchlake.sources.store import Draft, Store
from matchlake.streaming.first_reports import MAX_DELAY, delay_seconds
from matchlake.streaming.runner import follow

_ARRIVAL_COLUMNS = {
    MATCH_FEED: "listed_at",
    EVENT_FEED: "events_at",
    LINEUP_FEED: "lineups_at",
}
_DAILY_COUNT_COLUMNS = [
    "row_count",
    "repeats",
    "corrections",
    "first_reports",
    "late",
    "untimed",
]
_MESSAGE_KEYS = ["event_id", "revision", "sent_date"]
_SECONDS_PER_DAY = 86_400


def _merge_earliest_arrivals(rows: DataFrame) -> DataFrame:
    time_columns = list(_ARRIVAL_COLUMNS.values())
    earliest = rows.groupBy("match_id").agg(
        *(F.min(column).alias(column) for column in time_columns)
    )
    return earliest.withColumn(
        "ready_at", when(all_not_null(*time_columns), greatest(*time_columns))
    )


def _merge_daily_totals(rows: DataFrame) -> DataFrame:
    sums = (F.sum(column).alias(column) for column in _DAILY_COUNT_COLUMNS)
    return rows.groupBy("sent_date").agg(
        *sums, F.max("max_delay_seconds").alias("max_delay_seconds")
    )


READINESS = LiveTable("readiness", _merge_earliest_arrivals)
LATENESS = LiveTable("lateness", _merge_daily_totals)
SEEN_MESSAGES = LiveTable("seen_messages", sorted_by="sent_date")


def start_readiness_stream(
    streams: DeliveryLogs, store: Store, every: str | None = None
) -> StreamingQuery:
    """Track each feed's first valid delivery time per match, and the time at which all three were available."""
    arrivals = []
    for feed, stream in streams.by_feed().items():
        files = feeds.parse_deliveries(stream, feed)
        matches = (
            flatten.match_listings(files)
            if feed is MATCH_FEED
            else files.filter(all_not_null("elements"))
        )
        arrivals.append(
            matches.select("match_id", col("landed_at").alias(_ARRIVAL_COLUMNS[feed]))
        )

    def update_readiness(batch: DataFrame, draft: Draft) -> None:
        READINESS.add(draft, READINESS.merge(batch))

    return follow(
        union_all(arrivals), store, update_readiness, every, feeds.LARGE_ROW_READ_CONF
    )


def _flag_new_messages(messages: DataFrame, draft: Draft) -> DataFrame:
    """Add an ``is_new`` flag. Duplicates have the same send time, so only the batch's date range is scanned."""
    if SEEN_MESSAGES.name not in draft:
        return messages.withColumn("is_new", lit(True))
    min_date, max_date = messages.agg(F.min("sent_date"), F.max("sent_date")).first()
    seen = SEEN_MESSAGES.read(draft).filter(
        col("sent_date").between(lit(min_date), lit(max_date))
    )
    return messages.join(
        seen.withColumn("is_new", lit(False)), _MESSAGE_KEYS, "left"
    ).fillna({"is_new": True})


def start_lateness_stream(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of duplicates, corrections and late first reports per UTC send date."""
    utc_date = date_from_unix_date(
        floor(unix_seconds("sent_at") / _SECONDS_PER_DAY).cast("int")
    )
    message_delays = messages.select(
        "event_id",
        "revision",
        utc_date.alias("sent_date"),
        delay_seconds().alias("delay"),
    )
    is_new, delay = col("is_new"), col("delay")
    is_first_report = is_new & (col("revision") == 0)
    conditions = {
        "corrections": is_new & (col("revision") > 0),
        "first_reports": is_first_report,
        "late": is_first_report & (delay > MAX_DELAY.total_seconds()),
        "untimed": is_first_report & delay.isNull(),
    }
    metrics = {
        "row_count": col("count"),
        "repeats": col("count") - is_new.cast("int"),
        **{
            name: when(condition, 1).otherwise(0)
            for name, condition in conditions.items()
        },
        "max_delay_seconds": when(is_first_report, delay),
    }

    def update_lateness(batch: DataFrame, draft: Draft) -> None:
        with held(batch.groupBy(*_MESSAGE_KEYS, "delay").count()) as message_counts:
            flagged = _flag_new_messages(message_counts, draft)
            rows_by_table = {
                LATENESS: LATENESS.merge(flagged.withColumns(metrics)),
                SEEN_MESSAGES: flagged.filter(is_new).select(_MESSAGE_KEYS),
            }
            append_to_live_tables(draft, rows_by_table)

    return follow(message_delays, store, update_lateness, every)
