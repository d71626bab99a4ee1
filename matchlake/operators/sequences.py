"""Event sequences within a match: data quality checks, possessions, assists and frequent patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    shiftright,
    struct,
    when,
)

from matchlake.functions import football, pitch
from matchlake.functions.football import (
    BALL_RECOVERY,
    CARRY,
    DRIBBLE,
    PASS,
    SHOT,
    is_type,
)
from matchlake.functions.frames import null_safe_join, all_not_null, union_all
from matchlake.functions.numeric import null_to_zero, total
from matchlake.operators.ordering import order_groups
from matchlake.runtime import checkpoint_to_shared_dir
from matchlake.schemas import PLAYER_COLUMNS

ON_BALL_TYPES = (PASS, CARRY, DRIBBLE, BALL_RECOVERY, SHOT)
EVENT_POSITION_KEY = ["match_id", "match_period", "event_index"]
EVENT_ORDER = ["event_index", "event_id"]


def events_of_type(events: DataFrame, event_type: str) -> DataFrame:
    """Return the events of one type with their match, team and index."""
    return events.filter(is_type(event_type)).select(
        "event_id", "match_id", "team", "event_index", "event_type"
    )


def event_sequence_audit(events: DataFrame) -> DataFrame:
    """Count the data quality issues per match that would distort KPIs based on event order or location."""
    # Indexes are dense, so packing them into 64-bit bitmaps cuts the rows shuffled for the distinct count by about 64x.
    bitmap_counts = (
        events.filter(all_not_null("event_index"))
        .select("match_id", (col("event_index").cast("bigint") - 1).alias("bit"))
        .groupBy("match_id", shiftright("bit", 6).alias("word"))
        .agg(bit_count(bit_or(expr("shiftleft(1L, int(bit & 63))"))).alias("indexes"))
    )
    distinct_counts = bitmap_counts.groupBy("match_id").agg(
        F.sum("indexes").alias("distinct"),
        F.sum(when(col("word") >= 0, col("indexes"))).alias("positive"),
    )
    counts = events.groupBy("match_id").agg(
        count("*").alias("event_rows"),
        count("event_index").alias("indexed"),
        greatest(F.max("event_index"), lit(0)).alias("highest"),
        count_if(~pitch.is_on_pitch()).alias("off_pitch"),
        count_if(col("event_type").isNull()).alias("untyped"),
        count_distinct("team").alias("team_names"),
    )
    return null_safe_join(counts, distinct_counts, ["match_id"], "left").select(
        "match_id",
        "event_rows",
        (col("event_rows") - col("indexed")).alias("null_indexes"),
        (col("indexed") - null_to_zero("distinct")).alias("repeated_indexes"),
        (col("highest") - null_to_zero("positive")).alias("skipped_indexes"),
        "off_pitch",
        "untyped",
        "team_names",
    )


def on_ball_actions(events: DataFrame) -> DataFrame:
    """Return on-ball events with a non-null match, period, index and team."""
    return events.filter(
        is_type(*ON_BALL_TYPES) & all_not_null(*EVENT_POSITION_KEY, "team")
    )


def possession_sequences(events: DataFrame, shots: DataFrame) -> DataFrame:
    """Sessionize on-ball events into one row per possession, ending at a shot, a change of team or the period's end."""
    actions = on_ball_actions(events).select(
        "event_id",
        *EVENT_POSITION_KEY,
        "team",
        is_type(PASS).alias("is_pass"),
        is_type(SHOT).alias("is_shot"),
    )
    state = struct("team", "match_period", "is_shot")
    is_same_possession = col("before")[0].eqNullSafe(
        state.withField("is_shot", lit(False))
    )
    possessions = (
        order_groups(actions, ["match_id"], EVENT_ORDER, sized_by=events)
        .with_preceding("before", state, 1)
        .with_running_sum("possession_no", (~is_same_possession).cast("int"))
        .to_frame()
        .groupBy("match_id", "possession_no", "team", "match_period")
        .agg(
            F.min("event_index").alias("first_index"),
            F.max("event_index").alias("last_index"),
            count("*").alias("actions"),
            count_if("is_pass").alias("pass_count"),
            bool_or("is_shot").alias("ends_in_shot"),
            F.max(when(col("is_shot"), col("event_id"))).alias("shot_id"),
            any_value("event_id").alias("any_id"),
        )
    )
    # Most possessions have no shot. Fall back to one of their own event ids as the join key to avoid null-key skew.
    keyed = possessions.withColumn("event_id", coalesce("shot_id", "any_id"))
    return (
        keyed.join(shots.select("event_id", "xg"), "event_id", "left")
        .withColumn("xg", when(col("ends_in_shot"), col("xg")))
        .drop("event_id", "shot_id", "any_id")
    )


def shot_assists(shots: DataFrame, passes: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate assisted shots per passer. A shot is assisted if the last preceding pass reached the shooter."""
    recipient = when(football.is_completed(), col("pass_recipient")).alias("reached")
    shot = struct("team", "player_name", "xg", football.is_goal().alias("scored"))
    actions = union_all(
        [
            passes.select("event_id", struct(*PLAYER_COLUMNS, recipient).alias("pass")),
            shots.select("event_id", shot.alias("shot")),
        ]
    ).join(
        events.filter(all_not_null(*EVENT_POSITION_KEY)).select(
            "event_id", *EVENT_POSITION_KEY
        ),
        "event_id",
    )
    # Sort shots first on ties, so a pass with the same index does not count as preceding the shot.
    sort_order = ["event_index", all_not_null("pass"), "event_id"]
    timeline = (
        order_groups(actions, ["match_id", "match_period"], sort_order, sized_by=events)
        .with_last_known("previous", col("pass"))
        .to_frame()
    )
    is_assisted = (col("previous.team") == col("shot.team")) & (
        col("previous.reached") == col("shot.player_name")
    )
    return (
        timeline.filter(is_assisted)
        .groupBy(*(f"previous.{column}" for column in PLAYER_COLUMNS))
        .agg(
            count("*").alias("shots_set_up"),
            count_if("shot.scored").alias("assists"),
            total("shot.xg").alias("expected_assists"),
        )
    )


def frequent_event_patterns(
    events: DataFrame, length: int = 5, support_denominator: int = 500
) -> DataFrame:
    """Return exact counts of the event-type n-grams of size ``length`` with support >= ``1 / support_denominator``."""
    valid_events = events.filter(
        all_not_null(*EVENT_POSITION_KEY, "event_type")
    ).select("event_id", *EVENT_POSITION_KEY, "event_type")
    ngrams = (
        order_groups(
            valid_events, ["match_id", "match_period"], EVENT_ORDER, sized_by=events
        )
        .with_following("following", col("event_type"), length - 1)
        .to_frame()
        .filter(col("following")[length - 2].isNotNull())
    )
    pattern = concat_ws(" > ", "event_type", "following").alias("pattern")
    counts = checkpoint_to_shared_dir(
        ngrams.groupBy(pattern).agg(count("*").alias("occurrences"))
    )
    with_total = counts.withColumn(
        "total_passages", counts.agg(F.sum("occurrences")).scalar()
    )
    return with_total.filter(
        col("occurrences") * support_denominator >= col("total_passages")
    )
