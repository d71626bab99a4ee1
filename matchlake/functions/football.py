"""Football constants and business rules shared across KPIs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, when

# Event types as spelled in the feed. Matching is exact, so any other spelling is a different type.
PASS = "Pass"
SHOT = "Shot"
CARRY = "Carry"
DRIBBLE = "Dribble"
PRESSURE = "Pressure"
BALL_RECOVERY = "Ball Recovery"
OWN_GOAL = "Own Goal Against"
STARTING_ELEVEN = "Starting XI"
SUBSTITUTION = "Substitution"

# Outcomes and techniques as spelled in the feed.
GOAL = "Goal"
SAVED = "Saved"
DRIBBLE_WON = "Complete"
THROUGH_BALL = "Through Ball"

SHOOTOUT_PERIOD = 5
WIN_POINTS = 3

# Default KPI thresholds.
PROGRESSIVE_YARDS = 25
REGULAR_PASSER_MIN_PASSES = 50
PRESS_WINDOW_EVENTS = 5


def is_type(*event_types: str) -> Column:
    """Check whether an event has one of the given types."""
    return col("event_type").isin(*event_types)


def is_goal(outcome_col: str = "shot_outcome") -> Column:
    """Check whether a shot resulted in a goal. Return false if the outcome is null."""
    return col(outcome_col).eqNullSafe(GOAL)


def is_on_target(outcome_col: str = "shot_outcome") -> Column:
    """Check whether a shot was saved or scored. Blocked shots and those that hit the post are off target."""
    return col(outcome_col).isin(SAVED, GOAL)


def has_valid_xg() -> Column:
    """Check whether a shot's xG is a valid probability."""
    return col("xg").between(0, 1)


def is_completed(outcome_col: str = "pass_outcome") -> Column:
    """Check whether a pass was completed. The feed only populates the outcome for failed passes."""
    return col(outcome_col).isNull()


def clock_millis(clock_col: str = "clock") -> Column:
    """Parse ``HH:MM:SS.mmm`` into milliseconds since the start of the period. Return null for any other format."""
    hours, minutes, seconds, millis = (
        substring(clock_col, start, length).cast("int")
        for start, length in ((1, 2), (4, 2), (7, 2), (10, 3))
    )
    is_well_formed = col(clock_col).rlike(r"\A\d\d:\d\d:\d\d\.\d{3}\z")
    return when(is_well_formed, ((hours * 60 + minutes) * 60 + seconds) * 1000 + millis)
