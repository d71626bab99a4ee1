"""Competitions and seasons: standings, form, subtotals and ratings."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    struct,
    when,
)

from matchlake.functions.football import WIN_POINTS
from matchlake.functions.frames import all_not_null
from matchlake.functions.numeric import null_to_zero, percent, ratio
from matchlake.operators.matches import one_row_per_side, with_side_xg
from matchlake.operators.ordering import order_groups, with_group_row_number
from matchlake.operators.skew import salted_lookup, skewed_join
from matchlake.runtime import (
    checkpoint_to_shared_dir,
    iterate_with_checkpoints,
    written,
)

SEASON_KEY = ["competition", "season"]


def filter_by_tournament(
    df: DataFrame, competition: str | None, season: str | None
) -> DataFrame:
    """Filter by competition and season. Pass ``None`` to skip either filter."""
    conditions = [
        col(column) == value
        for column, value in zip(SEASON_KEY, (competition, season))
        if value is not None
    ]
    return reduce(lambda acc, condition: acc.filter(condition), conditions, df)


def filter_by_matches(
    df: DataFrame, matches: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the given ``matches`` with a skew-aware semi join. ``key_cols`` identifies a row of ``df``."""
    match_ids = written(matches.select("match_id"))
    return skewed_join(
        df, match_ids, ["match_id"], struct(*key_cols), "left_semi"
    ).select(df.columns)


def valid_matches(matches: DataFrame) -> DataFrame:
    """Return matches between two distinct, non-null teams."""
    return matches.filter(col("home_team") != col("away_team"))


def completed_matches(matches: DataFrame) -> DataFrame:
    """Return valid matches that have a final score."""
    return valid_matches(matches).filter(all_not_null("home_score", "away_score"))


def league_table(matches: DataFrame, shots: DataFrame) -> DataFrame:
    """Compute standings per competition and season, ranked by points, goal difference, goals scored and team name."""
    scored = col("goals_for")
    conceded = col("goals_against")
    teams = (
        one_row_per_side(with_side_xg(completed_matches(matches), shots), "goals", "xg")
        .groupBy(*SEASON_KEY, "team")
        .agg(
            count("*").alias("played"),
            count_if(scored > conceded).alias("won"),
            count_if(scored == conceded).alias("drawn"),
            count_if(scored < conceded).alias("lost"),
            F.sum(scored).alias("goals_for"),
            F.sum(conceded).alias("goals_against"),
            (
                WIN_POINTS * count_if(scored > conceded) + count_if(scored == conceded)
            ).alias("points"),
            F.sum("xg_for").alias("xg_for"),
            F.sum("xg_against").alias("xg_against"),
        )
    )
    return with_group_row_number(
        teams,
        SEASON_KEY,
        [desc("points"), (scored - conceded).desc(), scored.desc(), "team"],
    )


def team_form(matches: DataFrame, shots: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute each team's rolling mean goals and xG, for and against.

    The window covers the last ``window_size`` matches, including the current one.
    """
    dated_matches = completed_matches(matches).filter(all_not_null("match_date"))
    metrics = ["goals_for", "goals_against", "xg_for", "xg_against"]
    id_cols = ["team", "match_id", "match_date", "opponent"]
    sides = one_row_per_side(with_side_xg(dated_matches, shots), "goals", "xg").select(
        *id_cols, *metrics
    )
    history = (
        order_groups(
            sides,
            ["team"],
            ["match_date", "match_id"],
            sized_by=one_row_per_side(dated_matches),
        )
        .with_running_sum("match_no", lit(1))
        .with_preceding("before", struct(*metrics), max(window_size - 1, 1))
        .to_frame()
    )

    def rolling_mean(metric: str) -> Column:
        lagged_values = (
            null_to_zero(col("before")[offset][metric])
            for offset in range(window_size - 1)
        )
        rolling_sum = reduce(add, lagged_values, col(metric) + lit(0).cast("bigint"))
        return ratio(rolling_sum, least("match_no", lit(window_size))).alias(
            f"avg_{metric}"
        )

    return history.select(*id_cols, "match_no", *map(rolling_mean, metrics))


def _grain(levels: list[str]) -> Column:
    """Label each row of a rollup over ``levels`` with its finest grouping level, or "all" for the grand total."""
    finest_first = (when(grouping(level) == 0, level) for level in reversed(levels))
    return coalesce(*finest_first, lit("all")).alias("grain")


def season_kpi_rollup(matches: DataFrame, totals: DataFrame) -> DataFrame:
    """Roll up ``team_match_totals`` per team, season, competition and overall. Values are rounded once per grain."""
    levels = [*SEASON_KEY, "team"]
    aggregations = {
        "shot_count": F.sum("shot_count"),
        "goals": F.sum("shot_goals"),
        "xg": F.round(F.sum("xg"), 2),
        "pass_count": F.sum("pass_count"),
        "completed_passes": F.sum("completed_passes"),
        "completion_rate_pct": percent(F.sum("completed_passes"), F.sum("pass_count")),
        "pressures": F.sum("pressures"),
    }
    return (
        totals.filter(greatest("shot_count", "pass_count", "pressures") > 0)
        .join(matches.select("match_id", *SEASON_KEY), "match_id")
        .rollup(*levels)
        .agg(_grain(levels), *(expr.alias(name) for name, expr in aggregations.items()))
        .select("grain", *levels, *aggregations)
    )


def player_sketches(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Count events that have a player and build a HyperLogLog sketch of player ids, per competition and season."""
    return (
        events.filter(all_not_null("player_id"))
        .groupBy("match_id", "player_id")
        .count()
        .join(matches.select("match_id", *SEASON_KEY), "match_id")
        .groupBy(*SEASON_KEY)
        .agg(
            F.sum("count").alias("event_count"),
            hll_sketch_agg("player_id").alias("sketch"),
        )
    )


def active_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players per season, per competition and overall, using only ``player_sketches`` output."""
    return (
        sketches.rollup(*SEASON_KEY)
        .agg(
            _grain(SEASON_KEY),
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("players"),
        )
        .select("grain", *SEASON_KEY, "event_count", "players")
    )


def team_strength_ratings(
    matches: DataFrame, shots: DataFrame, iterations: int = 20, prior_matches: int = 2
) -> DataFrame:
    """Rate each team by its xG margin, iteratively adjusted for opponent strength.

    A prior of ``prior_matches`` drawn matches against an average team shrinks small-sample ratings towards zero.
    """
    matches_with_shots = with_side_xg(
        valid_matches(matches), shots, places=None
    ).filter(col("home_shot_count") + col("away_shot_count") > 0)
    # Pre-aggregate repeated fixtures to one row per ordered (team, opponent) pair.
    margin = F.sum(col("xg_for") - col("xg_against")).cast("double").alias("margin")
    matchups = (
        one_row_per_side(matches_with_shots, "xg")
        .groupBy("team", "opponent")
        .agg(count("*").alias("met"), margin)
    )
    matchups = checkpoint_to_shared_dir(matchups)
    join_on_opponent = salted_lookup(matchups, "opponent")
    played = F.sum("met")
    aggregations = [
        played.alias("played"),
        (F.sum("margin") / played).alias("mean_margin"),
        (
            F.sum(col("margin") + col("met") * col("rating")) / (played + prior_matches)
        ).alias("rating"),
    ]

    def update_ratings(ratings: DataFrame) -> DataFrame:
        return (
            join_on_opponent(ratings.select(col("team").alias("opponent"), "rating"))
            .groupBy("team")
            .agg(*aggregations)
        )

    initial_ratings = (
        matchups.withColumn("rating", lit(0.0)).groupBy("team").agg(*aggregations)
    )
    return iterate_with_checkpoints(update_ratings, initial_ratings, iterations - 1)
