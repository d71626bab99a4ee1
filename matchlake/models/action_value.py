"""Value on-ball actions by their effect on goal probabilities.

A model estimates, after each action, the probabilities that the acting team or its opponent scores the next goal
within a few actions. An action's value is the increase in the scoring probability plus the decrease in the
conceding probability (Decroos et al., "Actions speak louder than goals", 2019).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    exp,
    lit,
    struct,
    when,
)

from matchlake.functions import football, pitch
from matchlake.functions.football import CARRY, DRIBBLE, PASS, SHOT, is_type
from matchlake.functions.frames import all_not_null
from matchlake.functions.numeric import decimals_to_doubles
from matchlake.models.classifier import Classifier, is_held_out
from matchlake.operators.ordering import order_groups, with_row_number
from matchlake.operators.sequences import (
    EVENT_ORDER,
    EVENT_POSITION_KEY,
    on_ball_actions,
)
from matchlake.runtime import checkpoint_to_shared_dir
from matchlake.schemas import PLAYER_COLUMNS
from matchlake.sources.store import Store, Version

_NO_GOAL, _SCORES, _CONCEDES = range(3)

# Columns of the game state after an action, mapped to their bin widths for training.
_STATE_INPUTS = {"event_type": None, "succeeded": None, "end_x": 2, "end_y": 4}


def _is_goal() -> Column:
    return is_type(SHOT) & col("succeeded")


def _build_classifier() -> Classifier:
    ball_xy = col("end_x"), col("end_y")
    succeeded = col("succeeded").cast("double")
    position = {
        "upfield": ball_xy[0] / pitch.LENGTH,
        "near_goal": exp(-pitch.distance_to_goal(ball_xy) / 15),
    }
    return Classifier(
        inputs=_STATE_INPUTS,
        features={
            "kept": succeeded,
            "goal": _is_goal(),
            **{f"kept_{name}": succeeded * value for name, value in position.items()},
            **{
                f"lost_{name}": (1 - succeeded) * value
                for name, value in position.items()
            },
        },
        categories=["event_type"],
        classes=3,
    )


def _located_actions(
    events: DataFrame, shots: DataFrame, passes: DataFrame
) -> DataFrame:
    """Return non-shootout on-ball actions that have a location, with a ``succeeded`` flag and pass end locations."""
    actions = on_ball_actions(events).filter(
        (col("match_period") < football.SHOOTOUT_PERIOD)
        & all_not_null("location_x", "location_y")
    )
    pass_details = decimals_to_doubles(
        passes.select("event_id", "pass_length", "pass_angle", "pass_outcome")
    )
    goals = shots.filter(football.is_goal()).select("event_id", "shot_outcome")
    succeeded = (
        when(is_type(SHOT), football.is_goal())
        .when(is_type(PASS), football.is_completed())
        .when(is_type(DRIBBLE), col("outcome").eqNullSafe(football.DRIBBLE_WON))
        .otherwise(True)
    )
    return (
        decimals_to_doubles(actions)
        .join(pass_details, "event_id", "left")
        .join(goals, "event_id", "left")
        .select(
            "event_id",
            *EVENT_POSITION_KEY,
            *PLAYER_COLUMNS,
            "event_type",
            succeeded.alias("succeeded"),
            array(*pitch.location()).alias("start"),
            when(
                all_not_null("pass_length", "pass_angle"), array(*pitch.pass_end())
            ).alias("played_to"),
        )
    )


def _state_after(action: Column, next_action: Column) -> Column:
    """Return the game state after ``action``.

    The feed has no end location for carries or dribbles, so use the next action's start if it is by the same team.
    """
    ends_at_next_action = action["event_type"].isin(CARRY, DRIBBLE) & (
        next_action["team"] == action["team"]
    )
    end = coalesce(
        action["played_to"],
        when(ends_at_next_action, next_action["start"]),
        action["start"],
    )
    values = [
        action["event_type"],
        action["succeeded"],
        *pitch.clamp_to_pitch((end[0], end[1])),
    ]
    return struct(*(value.alias(name) for name, value in zip(_STATE_INPUTS, values)))


def game_states(
    events: DataFrame, shots: DataFrame, passes: DataFrame, horizon: int = 10
) -> DataFrame:
    """Return the state after each action, labelled by the first goal within ``horizon`` actions, including itself.

    ``before`` is the previous state, or null at the start of a period or after a goal. ``turnover`` indicates
    whether that state belonged to the other team.
    """
    action = struct("team", "event_type", "succeeded", "start", "played_to")
    # Each period is sorted in reverse, so forward-filling gives each action the next goal to be scored.
    reversed_actions = (
        order_groups(
            _located_actions(events, shots, passes),
            ["match_id", "match_period"],
            [*map(desc, EVENT_ORDER)],
            events,
        )
        .with_running_sum("remaining", lit(1))
        .with_last_known("goal", when(_is_goal(), struct("team", "remaining")))
        .with_preceding("later", action, 1)
        .with_following("earlier", action, 1)
        .to_frame()
    )
    prev_action = col("earlier")[0]
    next_action = col("later")[0]
    goal_label = when(col("goal.team") == col("team"), _SCORES).otherwise(_CONCEDES)
    play_continued = ~((prev_action["event_type"] == SHOT) & prev_action["succeeded"])
    return reversed_actions.withColumn(
        "after", _state_after(action, next_action)
    ).select(
        *PLAYER_COLUMNS,
        "event_index",
        "after.*",
        when(play_continued, _state_after(prev_action, action)).alias("before"),
        (prev_action["team"] != col("team")).alias("turnover"),
        when(col("remaining") - col("goal.remaining") < horizon, goal_label)
        .otherwise(_NO_GOAL)
        .alias("label"),
        is_held_out(),
    )


def with_goal_probabilities(states: DataFrame, model_version: Version) -> DataFrame:
    """Add ``chances``: a saved model's probabilities of no goal, the acting team scoring, and it conceding."""
    return _build_classifier().predict(states, model_version)


def action_values(scored: DataFrame, model_version: Version) -> DataFrame:
    """Return the player, ``offensive_value`` and ``defensive_value`` for game states scored with ``chances``."""
    starting_states = scored.select(
        *PLAYER_COLUMNS, "turnover", col("chances").alias("after"), "before.*"
    )

    def probability_delta(outcome: int, opponent_outcome: int) -> Column:
        before = when(col("turnover"), col("chances")[opponent_outcome]).otherwise(
            col("chances")[outcome]
        )
        return col("after")[outcome] - when(
            all_not_null("event_type"), before
        ).otherwise(0.0)

    return with_goal_probabilities(starting_states, model_version).select(
        *PLAYER_COLUMNS,
        probability_delta(_SCORES, _CONCEDES).alias("offensive_value"),
        (-probability_delta(_CONCEDES, _SCORES)).alias("defensive_value"),
    )


def action_value_model(
    events: DataFrame, shots: DataFrame, passes: DataFrame, store: Store
) -> DataFrame:
    """Train the model and rank players by total action value, measured in goals.

    A goal's features leak its label, so goals are excluded from the stored evaluation.
    """
    scored = _build_classifier().fit_and_score(
        checkpoint_to_shared_dir(game_states(events, shots, passes)), store, _is_goal()
    )
    total_value = col("offensive_value") + col("defensive_value")
    player_totals = (
        action_values(scored.filter(all_not_null("player_id")), store.current())
        .groupBy(*PLAYER_COLUMNS)
        .agg(
            count("*").alias("actions"),
            F.sum("offensive_value").alias("offensive_value"),
            F.sum("defensive_value").alias("defensive_value"),
        )
        .withColumns(
            {
                "total_value": total_value,
                "value_per_100_actions": 100 * total_value / col("actions"),
            }
        )
    )
    return with_row_number(
        player_totals, [desc("total_value"), *map(asc_nulls_last, PLAYER_COLUMNS)]
    )
