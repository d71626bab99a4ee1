"""Leaderboards and datasets for each dashboard page.

Every plan covers all matches unless filtered by ``competition`` and ``season``, passed as ``tournament`` kwargs.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.football import REGULAR_PASSER_MIN_PASSES
from matchlake.functions.numeric import decimals_to_doubles
from matchlake.operators import matches, reports
from matchlake.operators.passing import player_passing_stats
from matchlake.operators.pressing import team_pressing_stats
from matchlake.operators.reports import PASSING_BOARDS
from matchlake.operators.shooting import player_shooting_stats
from matchlake.sources.inputs import Inputs


def _load_shooting_stats(
    spark: SparkSession, data_dir: str, team: str | None = None, **tournament: str
) -> DataFrame:
    return reports.filter_by_team(
        player_shooting_stats(Inputs(spark, data_dir, **tournament).shots), team
    )


def _load_passing_stats(
    spark: SparkSession, data_dir: str, team: str | None = None, **tournament: str
) -> DataFrame:
    return reports.filter_by_team(
        player_passing_stats(Inputs(spark, data_dir, **tournament).passes), team
    )


def _load_pressing_stats(
    spark: SparkSession, data_dir: str, **tournament: str
) -> DataFrame:
    return team_pressing_stats(Inputs(spark, data_dir, **tournament).events)


def _load_match_summary(
    spark: SparkSession, data_dir: str, **tournament: str
) -> DataFrame:
    data = Inputs(spark, data_dir, **tournament)
    return matches.match_xg_summary(data.matches, data.shots)


def tournament_overview(
    spark: SparkSession, data_dir: str, **tournament: str
) -> DataFrame:
    """Return the match count, total goals and mean xG per match."""
    return decimals_to_doubles(
        reports.tournament_overview(_load_match_summary(spark, data_dir, **tournament))
    )


def team_match_sides(
    spark: SparkSession, data_dir: str, **tournament: str
) -> DataFrame:
    """Return one row for each side of each match, with its xG and goals."""
    return decimals_to_doubles(
        reports.team_match_sides(_load_match_summary(spark, data_dir, **tournament))
    )


def team_xg_vs_goals(
    spark: SparkSession, data_dir: str, **tournament: str
) -> DataFrame:
    """Rank all teams by total xG and include their goals scored."""
    return decimals_to_doubles(
        reports.team_xg_vs_goals(_load_match_summary(spark, data_dir, **tournament))
    )


def matches_by_date(spark: SparkSession, data_dir: str, **tournament: str) -> DataFrame:
    """Return the match summary ordered by date."""
    return decimals_to_doubles(
        reports.matches_by_date(_load_match_summary(spark, data_dir, **tournament))
    )


def match_gap_table(spark: SparkSession, data_dir: str, **tournament: str) -> DataFrame:
    """Rank all matches by the gap between goals and xG, and separately by date."""
    return decimals_to_doubles(
        reports.match_gap_table(_load_match_summary(spark, data_dir, **tournament))
    )


def top_xg_discrepancies(
    spark: SparkSession, data_dir: str, count: int = 10, **tournament: str
) -> DataFrame:
    """Return the matches with the largest gap between goals and xG."""
    return decimals_to_doubles(
        reports.top_xg_discrepancies(
            _load_match_summary(spark, data_dir, **tournament), count
        )
    )


def top_players_by_xg(
    spark: SparkSession,
    data_dir: str,
    team: str | None = None,
    count: int = 10,
    **tournament: str,
) -> DataFrame:
    """Return the players with the highest total xG, optionally filtered by team."""
    return decimals_to_doubles(
        reports.top_players_by_xg(
            _load_shooting_stats(spark, data_dir, team, **tournament), count
        )
    )


def xg_vs_goals_points(
    spark: SparkSession, data_dir: str, team: str | None = None, **tournament: str
) -> DataFrame:
    """Return scatter plot data of player xG against goals, optionally filtered by team."""
    return decimals_to_doubles(
        reports.xg_vs_goals_points(
            _load_shooting_stats(spark, data_dir, team, **tournament)
        )
    )


def shooting_page(spark: SparkSession, data_dir: str, **tournament: str) -> DataFrame:
    """Precompute the shooting chart and top ten, by team and overall."""
    return decimals_to_doubles(
        reports.shooting_page(_load_shooting_stats(spark, data_dir, **tournament))
    )


def shots_with_match(
    spark: SparkSession, data_dir: str, **tournament: str
) -> DataFrame:
    """Join each shot to its match's date and label, dropping shots from unknown matches."""
    data = Inputs(spark, data_dir, **tournament)
    return decimals_to_doubles(matches.shots_with_match(data.shots, data.matches))


def player_shot_map(
    spark: SparkSession,
    data_dir: str,
    player_name: str = "Tavrik Quillmere",
    **tournament: str,
) -> DataFrame:
    """Return one player's shots in chronological order, with the columns needed to plot a shot map."""
    data = Inputs(spark, data_dir, **tournament)
    return decimals_to_doubles(
        reports.player_shot_map(data.shots, data.matches, player_name)
    )


def top_pass_completion(
    spark: SparkSession,
    data_dir: str,
    team: str | None = None,
    count: int = 10,
    min_passes: int = REGULAR_PASSER_MIN_PASSES,
    **tournament: str,
) -> DataFrame:
    """Return the regular passers with the highest completion rate, optionally filtered by team."""
    return decimals_to_doubles(
        reports.top_pass_completion(
            _load_passing_stats(spark, data_dir, team, **tournament), count, min_passes
        )
    )


def through_ball_leaders(
    spark: SparkSession,
    data_dir: str,
    team: str | None = None,
    count: int = PASSING_BOARDS["through_balls"],
    **tournament: str,
) -> DataFrame:
    """Return the players with the most through balls, optionally filtered by team."""
    return decimals_to_doubles(
        reports.passing_leaders(
            _load_passing_stats(spark, data_dir, team, **tournament),
            "through_balls",
            count,
        )
    )


def switch_leaders(
    spark: SparkSession,
    data_dir: str,
    team: str | None = None,
    count: int = PASSING_BOARDS["switches"],
    **tournament: str,
) -> DataFrame:
    """Return the players with the most switches of play, optionally filtered by team."""
    return decimals_to_doubles(
        reports.passing_leaders(
            _load_passing_stats(spark, data_dir, team, **tournament), "switches", count
        )
    )


def passing_page(spark: SparkSession, data_dir: str, **tournament: str) -> DataFrame:
    """Precompute the four passing leaderboards, by team and overall."""
    return reports.passing_page(_load_passing_stats(spark, data_dir, **tournament))


def team_options(spark: SparkSession, data_dir: str, **tournament: str) -> DataFrame:
    """Return the team filter options for the shooting and passing pages."""
    data = Inputs(spark, data_dir, **tournament)
    return reports.team_options({"shooting": data.shots, "passing": data.passes})


def pressing_intensity_ranking(
    spark: SparkSession, data_dir: str, **tournament: str
) -> DataFrame:
    """Rank all teams by pressures per match."""
    return decimals_to_doubles(
        reports.pressing_ranking(
            _load_pressing_stats(spark, data_dir, **tournament),
            "avg_pressures_per_match",
        )
    )


def pressing_success_ranking(
    spark: SparkSession, data_dir: str, **tournament: str
) -> DataFrame:
    """Rank all teams by pressing success rate."""
    return decimals_to_doubles(
        reports.pressing_ranking(
            _load_pressing_stats(spark, data_dir, **tournament),
            "press_success_rate_pct",
        )
    )


def pressing_page(spark: SparkSession, data_dir: str, **tournament: str) -> DataFrame:
    """Return all teams with their pressing intensity and success ranks."""
    return decimals_to_doubles(
        reports.pressing_page(_load_pressing_stats(spark, data_dir, **tournament))
    )
