"""Team statistics by game state: leading, level or trailing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from matchlake.functions.football import (
    OWN_GOAL,
    PRESSURE,
    SHOOTOUT_PERIOD,
    is_completed,
    is_goal,
    is_type,
)
from matchlake.functions.frames import all_not_null
from matchlake.functions.numeric import total
from matchlake.operators.ordering import order_groups
from matchlake.operators.sequences import EVENT_ORDER


def game_state_splits(
    events: DataFrame, shots: DataFrame, passes: DataFrame
) -> DataFrame:
    """Aggregate each team's shots, passes and pressures by the game state before each event, excluding shoot-outs.

    A goal has a score delta of +1 for its team, and an own goal -1. A team's goal difference is the sum of its own
    deltas minus all other teams', which needs only two running sums however many teams appear in a match.
    """
    in_play = col("match_period").between(1, SHOOTOUT_PERIOD - 1)
    valid_events = events.filter(
        in_play & all_not_null("match_id", "event_index", "team")
    )
    shot_outcomes = shots.select("event_id", "xg", is_goal().alias("scored"))
    enriched = (
        valid_events.select("match_id", *EVENT_ORDER, "team", "event_type")
        .join(shot_outcomes, "event_id", "left")
        .join(
            passes.select("event_id", is_completed().alias("completed")),
            "event_id",
            "left",
        )
    )
    score_delta = when(is_type(OWN_GOAL), -1).when(col("scored"), 1).otherwise(0)
    for name, keys in {
        "all_swings": ["match_id"],
        "own_swings": ["match_id", "team"],
    }.items():
        enriched = (
            order_groups(enriched, keys, EVENT_ORDER, sized_by=valid_events)
            .with_running_sum(name, score_delta)
            .to_frame()
        )
    goal_difference = 2 * col("own_swings") - col("all_swings") - score_delta
    game_state = (
        when(goal_difference > 0, "leading")
        .when(goal_difference == 0, "level")
        .otherwise("trailing")
    )
    return enriched.groupBy("team", game_state.alias("game_state")).agg(
        count("*").alias("event_count"),
        count("scored").alias("shot_count"),
        count_if("scored").alias("goals"),
        total("xg").alias("xg"),
        count("completed").alias("pass_count"),
        count_if("completed").alias("completed_passes"),
        count_if(is_type(PRESSURE)).alias("pressures"),
    )
