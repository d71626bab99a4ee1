"""Live tables built from each event's deduplicated first report (revision 0)."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    exists,
    isnull,
    lit,
    size,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from matchlake.functions.football import PASS, PRESSURE, SHOT, is_type
from matchlake.functions.frames import all_not_null
from matchlake.functions.numeric import total
from matchlake.operators.pressing import PRESS_KEY, events_by_press_index
from matchlake.runtime import checkpoint_to_shared_dir
from matchlake.sources.live_tables import LiveTable, latest_by, sum_by
from matchlake.sources.store import Draft, Store
from matchlake.streaming.keyed_state import accumulate_facts_by_key
from matchlake.streaming.runner import follow

# Maximum delay between event time and send time for a message to count as on time.
MAX_DELAY = timedelta(minutes=10)

_MATCH_TEAM_KEYS = ["match_id", "team"]

REPORTS = LiveTable("reports", sorted_by="occurred_at")
PRESSING = LiveTable("pressing", sum_by(_MATCH_TEAM_KEYS))
WINDOWS = LiveTable("windows", sum_by([*_MATCH_TEAM_KEYS, "window_start"]))
REJECTED_REPORTS = LiveTable("messages", latest_by(["event_id"], "revision"))


def delay_seconds() -> Column:
    """Return the delay in seconds between event time and send time."""
    return (unix_micros("sent_at") - unix_micros("occurred_at")) / 1_000_000


def _filter_first_reports(messages: DataFrame) -> DataFrame:
    return messages.filter(col("revision") == 0)


def _is_on_time() -> Column:
    return delay_seconds().between(0, MAX_DELAY.total_seconds())


def filter_on_time_reports(messages: DataFrame, columns: list[str]) -> DataFrame:
    """Return the event id, event time and given ``columns`` of the first reports that were sent on time."""
    return (
        _filter_first_reports(messages)
        .filter(_is_on_time())
        .select("event_id", "occurred_at", *columns)
    )


def store_new_reports(reports: DataFrame, draft: Draft) -> DataFrame:
    """Deduplicate ``filter_on_time_reports`` output within and across batches, then store and return the new rows.

    Duplicates have the same event time, so only stored reports in the batch's time range are read.
    """
    new_reports = reports.distinct()
    if REPORTS.name in draft:
        min_micros, max_micros = reports.select(
            *(unix_micros(agg_func("occurred_at")) for agg_func in (F.min, F.max))
        ).first()
        time_bounds = (
            timestamp_micros(lit(micros).cast("bigint"))
            for micros in (min_micros, max_micros)
        )
        seen = REPORTS.read(draft).filter(col("occurred_at").between(*time_bounds))
        new_reports = checkpoint_to_shared_dir(new_reports).join(
            seen, "event_id", "left_anti"
        )
    return REPORTS.add(draft, new_reports)


def start_pressing_stream(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain total and successful pressure counts per match and team.

    A recovery may arrive before its pressure or hours after it. For each ``PRESS_KEY``, the state store therefore holds
    the pressure event ids, plus a null marker if there is a matching recovery. Each batch appends deltas for its keys.
    """
    # Pressures with a null in their key can never succeed. Key them by event id to avoid one large, skewed group.
    keyed_events = events_by_press_index(_filter_first_reports(messages)).withColumn(
        "loner", when(~all_not_null(*PRESS_KEY), col("event_id"))
    )
    state_updates = accumulate_facts_by_key(
        keyed_events, [*PRESS_KEY, "loner"], when(col("pressed"), col("event_id"))
    )

    def count_pressures(facts_column: str) -> Column:
        return size(array_compact(facts_column)).cast("bigint")

    def count_successes(facts_column: str) -> Column:
        return when(
            exists(facts_column, isnull), count_pressures(facts_column)
        ).otherwise(0)

    deltas = state_updates.select(
        *_MATCH_TEAM_KEYS,
        (count_pressures("after") - count_pressures("before")).alias("pressures"),
        (count_successes("after") - count_successes("before")).alias(
            "successful_pressures"
        ),
    )
    return follow(
        deltas,
        store,
        lambda batch, draft: PRESSING.add(draft, PRESSING.merge(batch)),
        every,
        has_state=True,
    )


def start_momentum_stream(
    messages: DataFrame,
    store: Store,
    every: str | None = None,
    window_duration: str = "15 minutes",
    slide_duration: str = "5 minutes",
) -> StreamingQuery:
    """Aggregate each team's activity over sliding windows. A batch can update a window of any age."""

    def update_windows(batch: DataFrame, draft: Draft) -> None:
        deltas = (
            store_new_reports(batch, draft)
            .withColumn(
                "window_start",
                window("occurred_at", window_duration, slide_duration)["start"],
            )
            .groupBy(*_MATCH_TEAM_KEYS, "window_start")
            .agg(
                count("*").alias("event_count"),
                count_if(is_type(PASS)).alias("pass_count"),
                count_if(is_type(PRESSURE)).alias("pressures"),
                count_if(is_type(SHOT)).alias("shot_count"),
                total(when(is_type(SHOT), col("xg"))).alias("xg"),
            )
        )
        WINDOWS.add(draft, deltas)

    reports = filter_on_time_reports(
        messages.filter(all_not_null(*_MATCH_TEAM_KEYS)),
        [*_MATCH_TEAM_KEYS, "event_type", "shot_detail.xg"],
    )
    return follow(reports, store, update_windows, every)


def start_rejected_reports_stream(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Store the first reports that ``start_momentum_stream`` filters out, with the rejection ``reason``."""
    reason = when(~all_not_null("occurred_at", *_MATCH_TEAM_KEYS), "incomplete").when(
        ~_is_on_time(), "not_on_time"
    )
    rejected = (
        _filter_first_reports(messages)
        .withColumn("reason", reason)
        .filter(all_not_null("reason"))
    )
    return follow(
        rejected,
        store,
        lambda batch, draft: REJECTED_REPORTS.add(draft, REJECTED_REPORTS.merge(batch)),
        every,
    )
