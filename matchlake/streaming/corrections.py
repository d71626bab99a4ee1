"""Live tables that apply event corrections.

An event's highest revision takes precedence, however late it arrives. Spark's state store tracks the revisions of each
event and is seeded with historical rows, which rank below every revision. Each micro-batch looks up state only for its
own events and writes only the resulting changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    exists,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from matchlake.functions import football
from matchlake.functions.football import PASS, SHOT, is_type
from matchlake.functions.frames import all_not_null, union_all, anti_join_keys
from matchlake.functions.numeric import null_to_zero, apply_sign
from matchlake.operators import flatten
from matchlake.operators.passing import completion_rate, pass_conditions
from matchlake.schemas import PLAYER_COLUMNS
from matchlake.sources.live_tables import LiveTable, latest_by, sum_by
from matchlake.sources.store import Draft, Store, Version
from matchlake.streaming.keyed_state import (
    replay_as_stream,
    state_partition_conf,
    accumulate_facts_by_key,
)
from matchlake.streaming.runner import follow

HISTORY = "history"
ORIGINALS = "originals"
REVISIONS = LiveTable("revisions", latest_by(["event_id"], "version"))
MIN_ROWS_TO_FOLD = 100_000

_MATCH_TEAM_KEYS = ["match_id", "team"]
SCOREBOARD = LiveTable("scoreboard", sum_by(_MATCH_TEAM_KEYS))
PASSING = LiveTable("passing", sum_by(PLAYER_COLUMNS))


def _apply_revisions(
    history: DataFrame, revisions: DataFrame, at_most: int
) -> DataFrame:
    return anti_join_keys(history, revisions.select("event_id"), at_most).unionByName(
        revisions
    )


def _write_history(draft: Draft, events: DataFrame) -> None:
    draft.replace({HISTORY: events})
    draft.notes.update(history_rows=draft.read(HISTORY).count(), revised_rows=0)


def start_event_upsert_stream(
    messages: DataFrame, events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert live messages into a stored events table, initialized as a copy of ``events``.

    Revisions are compacted into the history once they exceed both 10% of its rows and ``MIN_ROWS_TO_FOLD``. This keeps
    merge-on-read cheap and the amortized rewrite cost per message constant.
    """
    if HISTORY not in store.current():
        with store.publish() as draft:
            _write_history(
                draft,
                events.withColumns(
                    {"revision": lit(None).cast("int"), "change": lit("kept")}
                ),
            )
    outcome = when(is_type(SHOT), col("shot_detail.outcome")).when(
        is_type(PASS), col("pass_detail.outcome")
    )
    flattened = messages.withColumns(
        {**flatten.split_location("coords"), "outcome": outcome}
    )
    revisions = flattened.select(
        "event_id", struct("revision", *events.drop("event_id").columns).alias("row")
    )
    # Seed the state with event ids only, since a revision replaces the entire row.
    original_ids = replay_as_stream(events.select("event_id"), store, ORIGINALS)
    state_updates = accumulate_facts_by_key(
        union_all([revisions, original_ids]), ["event_id"], col("row")
    )

    def get_latest_revision(facts_column: str) -> Column:
        change_type = when(exists(facts_column, isnull), "updated").otherwise(
            "inserted"
        )
        return array_max(facts_column).withField("change", change_type)

    changed_events = state_updates.filter(
        ~get_latest_revision("after").eqNullSafe(get_latest_revision("before"))
    )
    latest_revisions = changed_events.select(
        "event_id", get_latest_revision("after").alias("row")
    ).select("event_id", "row.*")

    def upsert_batch(batch: DataFrame, draft: Draft) -> None:
        draft.notes["revised_rows"] += REVISIONS.add(
            draft, batch.withColumn("version", lit(draft.number))
        ).count()
        if draft.notes["revised_rows"] > max(
            MIN_ROWS_TO_FOLD, draft.notes["history_rows"] / 10
        ):
            _write_history(draft, read_current_events(draft))
            draft.replace({REVISIONS.name: draft.read(REVISIONS.name).limit(0)})

    return follow(
        latest_revisions,
        store,
        upsert_batch,
        every,
        state_partition_conf(store),
        has_state=True,
    )


def read_current_events(version: Version) -> DataFrame:
    """Read the current events, with each row's ``revision`` and ``change`` type (inserted, updated or kept)."""
    history = version.read(HISTORY)
    if REVISIONS.name not in version:
        return history
    return _apply_revisions(
        history, REVISIONS.read(version).drop("version"), version.notes["revised_rows"]
    )


def _start_totals_stream(
    contributions: DataFrame,
    totals: LiveTable,
    keys: Sequence[str],
    store: Store,
    every: str | None,
) -> StreamingQuery:
    """Maintain totals by ``keys``, adding each event's latest contribution and retracting its previous one."""
    metric_columns = contributions.drop("event_id", "revision", *keys).columns
    # Historical rows have a null revision, which sorts below every revision number.
    state_updates = accumulate_facts_by_key(
        contributions, ["event_id"], struct("revision", *keys, *metric_columns)
    )

    def get_signed_contribution(facts_column: str, sign: int) -> Column:
        return array_max(facts_column).withField("sign", lit(sign))

    signed_rows = state_updates.select(
        inline(
            array_compact(
                array(
                    get_signed_contribution("after", 1),
                    get_signed_contribution("before", -1),
                )
            )
        )
    )
    deltas = signed_rows.select(
        *keys, *(apply_sign(column, col("sign") > 0) for column in metric_columns)
    )

    def update_totals(batch: DataFrame, draft: Draft) -> None:
        totals.add(draft, totals.merge(batch))

    return follow(
        deltas, store, update_totals, every, state_partition_conf(store), has_state=True
    )


def _indicator_columns(
    row_filter: Column, conditions: dict[str, Column]
) -> list[Column]:
    return [
        when(row_filter & condition, 1).otherwise(0).cast("bigint").alias(name)
        for name, condition in conditions.items()
    ]


def start_scoreboard_stream(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain shot, goal and xG totals for each team in each live match."""
    is_shot = is_type(SHOT) & all_not_null("shot_detail")
    shot_conditions = {
        "shot_count": lit(True),
        "shots_on_target": football.is_on_target("shot_detail.outcome"),
        "goals": football.is_goal("shot_detail.outcome"),
    }
    xg = (
        null_to_zero(when(is_shot, col("shot_detail.xg")))
        .cast("decimal(30,12)")
        .alias("xg")
    )
    contributions = messages.select(
        "event_id",
        "revision",
        *_MATCH_TEAM_KEYS,
        *_indicator_columns(is_shot, shot_conditions),
        xg,
    )
    return _start_totals_stream(
        contributions, SCOREBOARD, _MATCH_TEAM_KEYS, store, every
    )


def scoreboard(version: Version) -> DataFrame:
    """Read the stored scoreboard, with xG rounded as in the KPI views."""
    return SCOREBOARD.read(version).withColumn("xg", F.round("xg", 2))


def start_passing_stream(
    messages: DataFrame, passes: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain passing counts per player, seeded from ``passes`` and updated with live events and corrections."""
    historical = passes.select(
        "event_id", *PLAYER_COLUMNS, *_indicator_columns(lit(True), pass_conditions())
    )
    flattened = messages.withColumns(
        {
            "pass_length": col("pass_detail.yards"),
            "pass_outcome": col("pass_detail.outcome"),
            "pass_through_ball": col("pass_detail.technique") == football.THROUGH_BALL,
            "pass_switch": col("pass_detail.is_switch"),
        }
    )
    indicators = _indicator_columns(
        is_type(PASS) & all_not_null("pass_detail"), pass_conditions()
    )
    revisions = flattened.select("event_id", "revision", *PLAYER_COLUMNS, *indicators)
    return _start_totals_stream(
        union_all([revisions, replay_as_stream(historical, store, ORIGINALS)]),
        PASSING,
        PLAYER_COLUMNS,
        store,
        every,
    )


def read_passing_stats(version: Version) -> DataFrame:
    """Read the stored passing counts and add the completion rate."""
    return PASSING.read(version).select("*", completion_rate())
