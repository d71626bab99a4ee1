"""The five KPI views, their intermediate datasets and the BI measures derived from them.

Every plan covers all matches unless filtered by ``competition`` and ``season``, passed as ``tournament`` kwargs.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.football import (
    PRESS_WINDOW_EVENTS,
    PRESSURE,
    PROGRESSIVE_YARDS,
    REGULAR_PASSER_MIN_PASSES,
)
from matchlake.functions.numeric import decimals_to_doubles
from matchlake.jobs import tournaments
from matchlake.operators import matches, passing, pressing, reports, sequences, shooting
from matchlake.sources.inputs import Inputs


def player_shooting_stats(
    spark: SparkSession, data_dir: str, **tournament: str
) -> DataFrame:
    """Aggregate shots, goals and expected goals per player, team and name spelling."""
    return decimals_to_doubles(
        shooting.player_shooting_stats(Inputs(spark, data_dir, **tournament).shots)
    )


def player_passing_stats(
    spark: SparkSession,
    data_dir: str,
    progressive_yards: float = PROGRESSIVE_YARDS,
    **tournament: str
) -> DataFrame:
    """Aggregate pass volume, completion, length and special pass types per player, team and name spelling."""
    return decimals_to_doubles(
        passing.player_passing_stats(
            Inputs(spark, data_dir, **tournament).passes, progressive_yards
        )
    )


def team_pressing_stats(
    spark: SparkSession,
    data_dir: str,
    within_events: int = PRESS_WINDOW_EVENTS,
    **tournament: str
) -> DataFrame:
    """Compute each team's pressing volume and how often a pressure leads to a ball recovery."""
    return decimals_to_doubles(
        pressing.team_pressing_stats(
            Inputs(spark, data_dir, **tournament).events, within_events
        )
    )


def tournament_pressing_stats(
    spark: SparkSession, data_dir: str, **tournament: str
) -> DataFrame:
    """Compute pressing KPIs per team, competition and season, to track changes in a team's pressing."""
    data = Inputs(spark, data_dir, **tournament)
    return decimals_to_doubles(
        tournaments.tournament_pressing_stats(data.matches, data.events)
    )


def match_xg_summary(
    spark: SparkSession, data_dir: str, **tournament: str
) -> DataFrame:
    """Summarize both teams' goals and expected goals for every match."""
    data = Inputs(spark, data_dir, **tournament)
    return decimals_to_doubles(matches.match_xg_summary(data.matches, data.shots))


def top_chance_creators(
    spark: SparkSession, data_dir: str, team: str | None = None, **tournament: str
) -> DataFrame:
    """Rank players with at least one through ball by through ball count, optionally filtered by team."""
    passes = reports.filter_by_team(Inputs(spark, data_dir, **tournament).passes, team)
    return decimals_to_doubles(
        reports.top_chance_creators(passing.player_passing_stats(passes))
    )


def shots_on_target_pct(
    spark: SparkSession, data_dir: str, **tournament: str
) -> DataFrame:
    """Compute the percentage of each player's shots that were on target (saved or scored)."""
    player_stats = shooting.player_shooting_stats(
        Inputs(spark, data_dir, **tournament).shots
    )
    return decimals_to_doubles(shooting.shots_on_target_pct(player_stats))


def shooting_measures(
    spark: SparkSession, data_dir: str, **tournament: str
) -> DataFrame:
    """Compute goals and xG per player-match, and goals minus xG, by team and overall."""
    player_stats = shooting.player_shooting_stats(
        Inputs(spark, data_dir, **tournament).shots
    )
    return decimals_to_doubles(shooting.shooting_measures(player_stats))


def pass_completion_pct(
    spark: SparkSession, data_dir: str, **tournament: str
) -> DataFrame:
    """Compute the pass completion percentage, by team and overall."""
    return passing.pass_completion_pct(
        passing.player_passing_stats(Inputs(spark, data_dir, **tournament).passes)
    )


def qualified_passers(
    spark: SparkSession,
    data_dir: str,
    min_passes: int = REGULAR_PASSER_MIN_PASSES,
    **tournament: str
) -> DataFrame:
    """Return passing KPIs for players who meet the ``min_passes`` threshold for comparison."""
    player_stats = passing.player_passing_stats(
        Inputs(spark, data_dir, **tournament).passes
    )
    return decimals_to_doubles(passing.qualified_passers(player_stats, min_passes))


def match_team_xg(spark: SparkSession, data_dir: str, **tournament: str) -> DataFrame:
    """Aggregate shots and expected goals per match and team."""
    return decimals_to_doubles(
        matches.match_team_xg(Inputs(spark, data_dir, **tournament).shots)
    )


def events_of_type(
    spark: SparkSession, data_dir: str, event_type: str = PRESSURE, **tournament: str
) -> DataFrame:
    """Return the match, team and index of every event of the given type."""
    return sequences.events_of_type(
        Inputs(spark, data_dir, **tournament).events, event_type
    )


def pressure_success(
    spark: SparkSession,
    data_dir: str,
    within_events: int = PRESS_WINDOW_EVENTS,
    **tournament: str
) -> DataFrame:
    """Flag each pressure by whether its team recovered the ball in the next ``within_events`` events."""
    return pressing.pressure_success(
        Inputs(spark, data_dir, **tournament).events, within_events
    )


def team_match_pressing(
    spark: SparkSession,
    data_dir: str,
    within_events: int = PRESS_WINDOW_EVENTS,
    **tournament: str
) -> DataFrame:
    """Count total and successful pressures per match and team."""
    return pressing.team_match_pressing(
        Inputs(spark, data_dir, **tournament).events, within_events
    )
