"""Leaderboards and dashboard pages, built on the KPI views.

Reports aggregate and rank the views' rounded values to stay consistent with the views. Every sort is
deterministic: ties are broken by player, team or match, and null ordering is explicit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    bround,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_first,
    explode,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from matchlake.functions.football import REGULAR_PASSER_MIN_PASSES
from matchlake.functions.frames import null_safe_join, all_not_null, union_all
from matchlake.functions.numeric import exact_ratio, total
from matchlake.operators.matches import one_row_per_side, shots_with_match
from matchlake.operators.ordering import (
    with_row_number,
    with_group_row_number,
    top_n,
    top_n_per_group,
)
from matchlake.operators.passing import chance_creators, qualified_passers
from matchlake.operators.skew import with_group_summary
from matchlake.runtime import checkpoint_to_shared_dir
from matchlake.schemas import PLAYER_COLUMNS

# Row limit for each top-N leaderboard on the passing page.
PASSING_BOARDS = {"completion": 20, "through_balls": 15, "switches": 15}


def _player_sort_order(score_col: str) -> list[Column]:
    """Sort by score descending, then by player. Null scores sort first so they are easy to spot."""
    return [desc_nulls_first(score_col), *map(asc_nulls_last, PLAYER_COLUMNS)]


def _team_sort_order(score_col: str) -> list[Column]:
    return [desc(score_col), asc_nulls_last("team")]


def filter_by_team(kpis: DataFrame, team: str | None) -> DataFrame:
    """Filter to one team, or return all rows if ``team`` is ``None``. Apply before ranking."""
    return kpis if team is None else kpis.filter(col("team") == team)


def _expand_team_filters(players: DataFrame) -> DataFrame:
    """Emit each row once per matching ``team_filter`` value: null (all teams) and its own team."""
    return players.select(
        explode(array_distinct(array(lit(None), "team"))).alias("team_filter"), "*"
    )


def top_players_by_xg(shooting: DataFrame, count: int = 10) -> DataFrame:
    """Return the players with the most expected goals."""
    return top_n(
        shooting.select(*PLAYER_COLUMNS, "total_xg", "goals", "goals_minus_xg"),
        _player_sort_order("total_xg"),
        count,
    )


def top_pass_completion(
    passing: DataFrame, count: int = 10, min_passes: int = REGULAR_PASSER_MIN_PASSES
) -> DataFrame:
    """Return the qualified passers with the highest completion rate."""
    qualified = qualified_passers(passing, min_passes)
    columns = [
        *PLAYER_COLUMNS,
        "total_passes",
        "completed_passes",
        "completion_rate_pct",
    ]
    return top_n(
        qualified.select(columns), _player_sort_order("completion_rate_pct"), count
    )


def passing_leaders(passing: DataFrame, kpi: str, count: int) -> DataFrame:
    """Return the top players by a passing KPI. There is no minimum threshold, so zeros can appear."""
    return top_n(passing, _player_sort_order(kpi), count)


def top_chance_creators(passing: DataFrame) -> DataFrame:
    """Rank all chance creators by key passes."""
    return with_row_number(chance_creators(passing), _player_sort_order("key_passes"))


def pressing_ranking(
    pressing: DataFrame, kpi: str, rank_col: str = "place"
) -> DataFrame:
    """Rank all teams by a pressing KPI."""
    return with_row_number(pressing, _team_sort_order(kpi), rank_col)


def pressing_page(pressing: DataFrame) -> DataFrame:
    """Rank all teams separately by pressing intensity and by pressing success."""
    by_intensity = pressing_ranking(
        pressing.drop("matches"), "avg_pressures_per_match", "intensity_place"
    )
    return pressing_ranking(by_intensity, "press_success_rate_pct", "success_place")


def top_xg_discrepancies(summary: DataFrame, count: int = 10) -> DataFrame:
    """Return the matches with the largest absolute difference between goals and xG. Null scores sort first."""
    return top_n(
        summary, [F.abs("total_xg_diff").desc_nulls_first(), "match_id"], count
    )


def matches_by_date(summary: DataFrame, rank_col: str = "place") -> DataFrame:
    """Number all matches chronologically. Null dates sort last."""
    return with_row_number(
        summary, [asc_nulls_last("match_date"), "match_id"], rank_col
    )


def match_gap_table(summary: DataFrame) -> DataFrame:
    """Rank all matches separately by the absolute difference between goals and xG (nulls last) and by date."""
    gaps = summary.withColumnRenamed("total_xg_diff", "xg_diff")
    by_gap = with_row_number(
        gaps, [F.abs("xg_diff").desc_nulls_last(), "match_id"], "gap_place"
    )
    return matches_by_date(by_gap, "date_place")


def tournament_overview(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute total matches, total goals and mean xG. Unlike the KPIs, the mean xG is rounded half to even."""
    total_xg = F.sum(col("home_xg") + col("away_xg"))
    return summary.groupBy(*by).agg(
        F.count("*").alias("total_matches"),
        (total("home_goals") + total("away_goals")).alias("total_goals"),
        bround(exact_ratio(total_xg, F.count("*")), 2).alias("avg_xg"),
    )


def team_match_sides(summary: DataFrame) -> DataFrame:
    """Unpivot each match into a home row and an away row."""
    sides = one_row_per_side(summary, "xg", "goals")
    return sides.select(
        "match_id",
        "side",
        "team",
        col("xg_for").alias("xg"),
        col("goals_for").alias("goals"),
    )


def team_xg_vs_goals(summary: DataFrame) -> DataFrame:
    """Sum xG and goals per non-null team across home and away matches, and rank by xG."""
    teams = (
        team_match_sides(summary)
        .filter(all_not_null("team"))
        .groupBy("team")
        .agg(
            F.count("*").alias("sides"),
            F.sum("xg").alias("xg"),
            total("goals").alias("goals"),
        )
    )
    return with_row_number(teams, _team_sort_order("xg"))


def player_shot_map(
    shots: DataFrame, matches: DataFrame, player_name: str
) -> DataFrame:
    """Return a player's shots, numbered chronologically. ``player_name`` must match exactly."""
    detail_cols = [
        "location_x",
        "location_y",
        "xg",
        "shot_outcome",
        "shot_technique",
        "shot_body_part",
    ]
    columns = ["player_name", "match_date", "match_minute", *detail_cols, "match_label"]
    player_shots = shots_with_match(
        shots.filter(col("player_name") == player_name), matches
    )
    sort_order = [
        asc_nulls_last("match_date"),
        asc_nulls_last("match_minute"),
        "event_id",
    ]
    return with_row_number(
        player_shots.select("event_id", *columns), sort_order
    ).select("event_id", "place", *columns)


def team_options(pages: dict[str, DataFrame]) -> DataFrame:
    """Return the sorted team filter options per page. Each page maps to any of its DataFrames with a ``team`` column."""
    teams = union_all(
        df.select(lit(page).alias("page"), "team") for page, df in pages.items()
    )
    return with_group_row_number(
        teams.filter(all_not_null("team")).distinct(), ["page"], ["team"]
    )


def _scatter_points(shooting: DataFrame) -> DataFrame:
    return checkpoint_to_shared_dir(
        shooting.select(*PLAYER_COLUMNS, "total_shots", "total_xg", "goals")
    )


def _diagonal_extent() -> Column:
    """Return an aggregate expression for the end of the goals = xG reference line, just past the largest value."""
    return (
        greatest(F.max("total_xg"), F.max("goals")) + lit(0.5).cast("decimal(1,1)")
    ).alias("max_val")


def xg_vs_goals_points(shooting: DataFrame) -> DataFrame:
    """Return each player's xG and goals, with the extent of the chart's diagonal."""
    points = _scatter_points(shooting)
    return points.withColumn("max_val", points.agg(_diagonal_extent()).scalar())


def shooting_page(shooting: DataFrame, count: int = 10) -> DataFrame:
    """Build the scatter points, diagonal extent and top xG ranks for each team filter value."""
    filter_key = ["team_filter"]
    points = _expand_team_filters(_scatter_points(shooting))
    leaders = (
        top_n_per_group(points, filter_key, _player_sort_order("total_xg"), count)
        .groupBy(*filter_key)
        .agg(
            map_from_entries(
                collect_list(struct(struct(*PLAYER_COLUMNS), "place"))
            ).alias("places")
        )
    )
    chart_stats = points.groupBy(*filter_key).agg(
        F.count("*").alias("players"), _diagonal_extent()
    )
    return (
        with_group_summary(
            points,
            null_safe_join(chart_stats, leaders, filter_key),
            filter_key,
            "players",
        )
        .withColumn("top_place", try_element_at("places", struct(*PLAYER_COLUMNS)))
        .drop("players", "places")
    )


def passing_page(
    passing: DataFrame, min_passes: int = REGULAR_PASSER_MIN_PASSES
) -> DataFrame:
    """Build the four passing leaderboards for each team filter value."""
    players = checkpoint_to_shared_dir(
        passing.select(
            *PLAYER_COLUMNS,
            "total_passes",
            "completion_rate_pct",
            "through_balls",
            "switches"
        )
    )

    def build_candidates(board: str, eligible: DataFrame, score_col: str) -> DataFrame:
        score = col(score_col).cast("double").alias("score")
        return _expand_team_filters(
            eligible.select(
                lit(board).alias("board"), *PLAYER_COLUMNS, "total_passes", score
            )
        )

    candidates = union_all(
        [
            build_candidates(
                "completion",
                qualified_passers(players, min_passes),
                "completion_rate_pct",
            ),
            build_candidates("through_balls", players, "through_balls"),
            build_candidates("switches", players, "switches"),
        ]
    )
    board_key = ["team_filter", "board"]
    sort_order = _player_sort_order("score")
    row_limit = coalesce(
        *(when(col("board") == name, size) for name, size in PASSING_BOARDS.items())
    )
    leaders = top_n_per_group(
        candidates, board_key, sort_order, max(PASSING_BOARDS.values())
    ).filter(col("place") <= row_limit)
    creators = with_group_row_number(
        build_candidates("creators", chance_creators(players), "key_passes"),
        board_key,
        sort_order,
    )
    return leaders.unionByName(creators).select(
        *board_key, "place", *PLAYER_COLUMNS, "total_passes", "score"
    )
