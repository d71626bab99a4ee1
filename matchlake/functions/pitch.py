"""Pitch geometry, in yards from the top left. The acting team always attacks the goal at x = 120."""

from pyspark.sql import Column
from pyspark.sql.functions import atan2, col, cos, sin, sqrt

from matchlake.functions.numeric import clamp

LENGTH = 120
WIDTH = 80
GOAL_WIDTH = 8
PENALTY_DISTANCE = 12

ZONE_YARDS = 10
ZONES_ALONG = LENGTH // ZONE_YARDS
ZONES_ACROSS = WIDTH // ZONE_YARDS

Point = tuple[Column, Column]


def location() -> Point:
    """Return an event's (x, y) coordinates."""
    return col("location_x").cast("double"), col("location_y").cast("double")


def is_on_pitch() -> Column:
    """Check whether an event is within the pitch bounds. Return null if a missing coordinate makes this unknown."""
    return col("location_x").between(0, LENGTH) & col("location_y").between(0, WIDTH)


def clamp_to_pitch(point: Point) -> Point:
    """Clamp a point to the pitch bounds."""
    x, y = point
    return clamp(x, 0, LENGTH), clamp(y, 0, WIDTH)


def pass_end() -> Point:
    """Compute a pass's end location from its start, length and angle. The result may be off the pitch."""
    x, y = location()
    length = col("pass_length").cast("double")
    return x + length * cos("pass_angle"), y + length * sin("pass_angle")


def distance_to_goal(point: Point) -> Column:
    """Compute the Euclidean distance to the center of the opponent's goal."""
    x, y = point
    dx, dy = LENGTH - x, y - WIDTH / 2
    return sqrt(dx * dx + dy * dy)


def goal_mouth_angle(point: Point) -> Column:
    """Compute the angle between the goalposts as seen from a point on the pitch, in radians."""
    x, y = point
    dx, dy = LENGTH - x, y - WIDTH / 2
    return atan2(GOAL_WIDTH * dx, dx * dx + dy * dy - (GOAL_WIDTH / 2) ** 2)


def is_penalty_spot(point: Point) -> Column:
    """Check whether a point is exactly on the opponent's penalty spot. Used to identify penalty kicks."""
    x, y = point
    return (x == LENGTH - PENALTY_DISTANCE) & (y == WIDTH / 2)


def zone(point: Point) -> Point:
    """Return the column and row of the grid cell containing a point, or of the nearest cell if out of bounds."""
    x, y = point
    return (
        (clamp(x, 0, LENGTH - 1).cast("int") / ZONE_YARDS).cast("int"),
        (clamp(y, 0, WIDTH - 1).cast("int") / ZONE_YARDS).cast("int"),
    )
