"""BI measures: aggregates over the player KPI views that remain correct under any filter or grouping.

Each is a ratio or difference of sums, never an average of per-player rates::

    shooting.where(F.col("goals") > 0).groupBy("team").agg(goals_per_match(), xg_overperformance())
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.numeric import ratio, total


def goals_per_match() -> Column:
    """Goals per match in which a player shot, over ``player_shooting_stats``."""
    return ratio(F.sum("goals"), F.sum("matches_played")).alias("goals_per_match")


def xg_per_match() -> Column:
    """Expected goals per match in which a player shot, over ``player_shooting_stats``."""
    return ratio(F.sum("total_xg"), F.sum("matches_played")).alias("xg_per_match")


def xg_overperformance() -> Column:
    """Goals scored beyond those expected, over ``player_shooting_stats``. Unknown xG counts as none."""
    return (total("goals") - total("total_xg")).alias("xg_overperformance")


def pass_completion_pct() -> Column:
    """Compute the pass completion percentage from ``player_passing_stats``."""
    return ratio(F.sum("completed_passes") * 100, F.sum("total_passes")).alias(
        "pass_completion_pct"
    )
