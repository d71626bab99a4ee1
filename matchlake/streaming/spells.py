"""Sessionize live match events into spells of continuous play.

A streaming session window only emits a spell after the watermark has passed it. To include spells in progress, each
micro-batch is instead merged with the stored spells it could extend, and their previous rows are retracted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    session_window,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from matchlake.functions.football import PASS, SHOT, is_type
from matchlake.functions.frames import all_not_null
from matchlake.runtime import held
from matchlake.sources.live_tables import LiveTable, sum_by
from matchlake.sources.store import Draft, Store
from matchlake.streaming.first_reports import filter_on_time_reports, store_new_reports
from matchlake.streaming.runner import follow

_SPELL_KEYS = ["match_id", "spell_start", "spell_end"]
_COUNT_COLUMNS = ["event_count", "pass_count", "shot_count"]

SPELLS = LiveTable("spells", sum_by(_SPELL_KEYS))


def _events_to_spells(events: DataFrame) -> DataFrame:
    """Convert each event to a single-event spell."""
    event_time = col("occurred_at")
    return events.select(
        "match_id",
        event_time.alias("spell_start"),
        event_time.alias("spell_end"),
        lit(1).alias("event_count"),
        when(is_type(PASS), 1).otherwise(0).alias("pass_count"),
        when(is_type(SHOT), 1).otherwise(0).alias("shot_count"),
    )


def _merge_by_window(spells: DataFrame, window: Column) -> DataFrame:
    return (
        spells.groupBy("match_id", window)
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            *(F.sum(column).alias(column) for column in _COUNT_COLUMNS),
        )
        .select(*_SPELL_KEYS, *_COUNT_COLUMNS)
    )


def _merge_adjacent_spells(spells: DataFrame, gap_micros: int) -> DataFrame:
    """Merge spells that overlap or are at most ``gap_micros`` apart."""
    session_micros = unix_micros("spell_end") - unix_micros("spell_start") + gap_micros
    return _merge_by_window(
        spells,
        session_window("spell_start", concat(session_micros, lit(" microseconds"))),
    )


def _compute_spell_deltas(
    partial_spells: DataFrame, draft: Draft, gap_micros: int
) -> DataFrame:
    """Merge new partial spells with stored ones, returning the merged spells and retractions for those replaced."""
    if SPELLS.name not in draft:
        return _merge_adjacent_spells(partial_spells, gap_micros)
    cutoff_micros = partial_spells.agg(
        unix_micros(F.min("spell_start")) - gap_micros
    ).first()[0]
    recent = draft.read(SPELLS.name).filter(
        col("spell_end") >= timestamp_micros(lit(cutoff_micros).cast("bigint"))
    )
    candidates = SPELLS.merge(
        recent.join(
            partial_spells.select("match_id").distinct(), "match_id", "left_semi"
        )
    )
    retractions = candidates.withColumns(
        {column: -col(column) for column in _COUNT_COLUMNS}
    )
    return SPELLS.merge(
        _merge_adjacent_spells(
            candidates.unionByName(partial_spells), gap_micros
        ).unionByName(retractions)
    )


def start_spells_stream(
    messages: DataFrame, store: Store, every: str | None = None, gap_seconds: int = 20
) -> StreamingQuery:
    """Maintain each match's spells of play. A gap longer than ``gap_seconds`` starts a new spell."""

    def update_spells(batch: DataFrame, draft: Draft) -> None:
        event_spells = _events_to_spells(store_new_reports(batch, draft))
        # Events in the same gap-sized window share a spell, so pre-aggregate them to leave fewer rows to sessionize.
        with held(
            _merge_by_window(
                event_spells, F.window("spell_start", f"{gap_seconds} seconds")
            )
        ) as partial_spells:
            SPELLS.add(
                draft,
                _compute_spell_deltas(partial_spells, draft, gap_seconds * 1_000_000),
            )

    reports = filter_on_time_reports(
        messages.filter(all_not_null("match_id")), ["match_id", "event_type"]
    )
    return follow(reports, store, update_spells, every)
