"""Match-level metrics: expected vs. actual goals, box scores and outcome probabilities.

Teams have no id, so facts join to a side on match id and exact team name. A side whose name is null or spelled
differently matches no rows. Facts are aggregated to one row per match and team before joining to the matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from matchlake.functions import football
from matchlake.functions.football import BALL_RECOVERY, PRESSURE, is_goal, is_type
from matchlake.functions.frames import all_not_null, sum_metrics
from matchlake.functions.numeric import null_to_zero, percent, total
from matchlake.operators.goal_chances import probabilities_against_target
from matchlake.operators.skew import skewed_join

# Maps each side to its opponent.
SIDES = {"home": "away", "away": "home"}


def _join_side_metrics(matches: DataFrame, team_metrics: DataFrame) -> DataFrame:
    """Left-join each metric in ``team_metrics`` as ``home_<metric>`` and ``away_<metric>``, defaulting to zero."""
    metrics = [
        column for column in team_metrics.columns if column not in ("match_id", "team")
    ]
    for side in SIDES:
        renamed = team_metrics.withColumnsRenamed(
            {column: f"{side}_{column}" for column in ["team", *metrics]}
        )
        matches = matches.join(renamed, ["match_id", f"{side}_team"], "left")
    side_columns = [f"{side}_{metric}" for side in SIDES for metric in metrics]
    return matches.withColumns(
        {column: null_to_zero(column) for column in side_columns}
    )


def one_row_per_side(matches: DataFrame, *metrics: str) -> DataFrame:
    """Unpivot to two rows per match with ``side``, ``team``, ``opponent``, ``<metric>_for``, ``<metric>_against``."""

    def build_side_struct(side: str) -> Column:
        return struct(
            lit(side).alias("side"),
            col(f"{side}_team").alias("team"),
            col(f"{SIDES[side]}_team").alias("opponent"),
            *(col(f"{side}_{metric}").alias(f"{metric}_for") for metric in metrics),
            *(
                col(f"{SIDES[side]}_{metric}").alias(f"{metric}_against")
                for metric in metrics
            ),
        )

    return matches.select("*", inline(array(*map(build_side_struct, SIDES))))


def match_team_xg(shots: DataFrame, places: int | None = 2) -> DataFrame:
    """Aggregate shot count and xG per match and team, rounding xG to ``places`` unless it is ``None``."""
    xg = F.sum("xg") if places is None else F.round(F.sum("xg"), places)
    return shots.groupBy("match_id", "team").agg(
        count("*").alias("shot_count"), xg.alias("xg")
    )


def with_side_xg(
    matches: DataFrame, shots: DataFrame, places: int | None = 2
) -> DataFrame:
    """Return every match with ``goals``, ``shot_count`` and ``xg`` columns prefixed by ``home_`` and ``away_``."""
    matches_with_goals = matches.withColumnsRenamed(
        {f"{side}_score": f"{side}_goals" for side in SIDES}
    )
    return _join_side_metrics(matches_with_goals, match_team_xg(shots, places))


def match_xg_summary(
    matches: DataFrame, shots: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compare expected and actual goals per match. The difference is signed, so the two sides can cancel out."""
    goals = col("home_goals").cast("bigint") + col("away_goals")
    xg = col("home_xg") + col("away_xg")
    return with_side_xg(matches, shots).select(
        *keep,
        "match_id",
        "match_date",
        "home_team",
        "away_team",
        "home_xg",
        "away_xg",
        "home_goals",
        "away_goals",
        (goals - xg).alias("total_xg_diff"),
    )


def shots_with_match(shots: DataFrame, matches: DataFrame) -> DataFrame:
    """Inner-join shots to matches, adding the date and a ``match_label`` that is null if either team is null."""
    label = concat("home_team", lit(" vs "), "away_team").alias("match_label")
    return skewed_join(
        shots, matches.select("match_id", "match_date", label), ["match_id"], "event_id"
    )


def team_match_totals(
    shots: DataFrame,
    passes: DataFrame,
    events: DataFrame,
    lineups: DataFrame | None = None,
) -> DataFrame:
    """Aggregate additive shooting, passing and pressing metrics per match and team in a single shuffle."""
    one = lit(1)
    shooting = {
        "shot_count": one,
        "shots_on_target": football.is_on_target(),
        "shot_goals": is_goal(),
        "xg": col("xg"),
    }
    passing = {"pass_count": one, "completed_passes": football.is_completed()}
    pressing = {"pressures": is_type(PRESSURE), "recoveries": is_type(BALL_RECOVERY)}
    sources = [
        (shots, shooting),
        (passes, passing),
        (events.filter(is_type(PRESSURE, BALL_RECOVERY)), pressing),
    ]
    if lineups is not None:
        sources.append((lineups, {"players_used": all_not_null("first_position")}))
    return sum_metrics(["match_id", "team"], sources)


def match_report(matches: DataFrame, totals: DataFrame) -> DataFrame:
    """Build a box score for both sides of every match from ``team_match_totals`` computed with lineups."""
    leading_metrics = [
        "shot_count",
        "shots_on_target",
        "xg",
        "pass_count",
        "completed_passes",
    ]
    trailing_metrics = ["pressures", "recoveries", "players_used"]
    match_metrics = _join_side_metrics(
        matches, totals.withColumn("xg", F.round("xg", 2))
    )
    sides = one_row_per_side(
        match_metrics, "score", *leading_metrics, *trailing_metrics
    )
    return sides.select(
        "match_id",
        "side",
        "team",
        col("score_for").alias("goals"),
        *(col(f"{metric}_for").alias(metric) for metric in leading_metrics),
        percent(
            "pass_count_for", col("pass_count_for") + col("pass_count_against")
        ).alias("pass_share_pct"),
        *(col(f"{metric}_for").alias(metric) for metric in trailing_metrics),
    )


def score_reconciliation(
    matches: DataFrame, shots: DataFrame, events: DataFrame
) -> DataFrame:
    """Reconcile match scores with goals counted from shots. Own goals and misspelled teams cause mismatches."""
    shootout_events = events.filter(
        col("match_period") == football.SHOOTOUT_PERIOD
    ).select("event_id", "match_period")
    in_shootout = all_not_null("match_period")
    team_metrics = (
        shots.join(shootout_events, "event_id", "left")
        .groupBy("match_id", "team")
        .agg(
            count("*").alias("shot_count"),
            count_if(is_goal() & ~in_shootout).alias("goals"),
            count_if(is_goal() & in_shootout).alias("kicks_scored"),
        )
    )
    is_home, is_away = (
        (col("team") == col(f"{side}_team")).eqNullSafe(True) for side in SIDES
    )
    scores_agree = (col("home_score") == col("home_shot_goals")) & (
        col("away_score") == col("away_shot_goals")
    )
    return (
        matches.join(team_metrics, "match_id", "left")
        .groupBy("match_id", "home_score", "away_score")
        .agg(
            total(when(is_home, col("goals"))).alias("home_shot_goals"),
            total(when(is_away, col("goals"))).alias("away_shot_goals"),
            total("kicks_scored").alias("shootout_goals"),
            total(when(~is_home & ~is_away, col("shot_count"))).alias(
                "unassigned_shots"
            ),
        )
        .withColumn(
            "agrees", when(all_not_null("home_score", "away_score"), scores_agree)
        )
    )


def xg_timeline(shots: DataFrame) -> DataFrame:
    """Compute cumulative xG and goals per match and team. The window input is pre-aggregated by minute."""
    minute_totals = (
        shots.filter(all_not_null("match_id", "team", "match_minute"))
        .groupBy("match_id", "team", "match_minute")
        .agg(
            count("*").alias("shot_count"),
            total("xg").alias("minute_xg"),
            count_if(is_goal()).alias("goals"),
        )
    )
    window = Window.partitionBy("match_id", "team").orderBy("match_minute")
    running_totals = {
        "running_xg": F.sum("minute_xg").over(window),
        "running_goals": F.sum("goals").over(window),
    }
    return minute_totals.withColumns(running_totals).drop("goals")


def expected_points(matches: DataFrame, shots: DataFrame) -> DataFrame:
    """Compute outcome probabilities and expected points, assuming shots score independently with probability xG.

    Each shot is a Bernoulli trial where success is a home goal or an away miss. The match is a draw exactly
    when the number of successes equals the number of away shots, so one distribution covers both sides.
    """
    sides = one_row_per_side(matches).select(
        "match_id", "team", (col("side") == "away").alias("away")
    )
    trials = skewed_join(
        shots.filter(football.has_valid_xg()), sides, ["match_id", "team"], "event_id"
    ).select(
        "match_id",
        when(col("away"), 1 - col("xg")).otherwise(col("xg")).alias("chance"),
        col("away").cast("int").alias("target"),
    )
    p_home = null_to_zero("p_above")
    p_draw = coalesce("p_equal", lit(1.0))
    p_away = null_to_zero("p_below")
    return matches.join(
        probabilities_against_target(trials, ["match_id"]), "match_id", "left"
    ).select(
        "match_id",
        "home_score",
        "away_score",
        p_home.alias("p_home"),
        p_draw.alias("p_draw"),
        p_away.alias("p_away"),
        (football.WIN_POINTS * p_home + p_draw).alias("home_xpoints"),
        (football.WIN_POINTS * p_away + p_draw).alias("away_xpoints"),
    )
