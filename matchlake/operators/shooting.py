"""Shooting: volume, accuracy and finishing against expected goals (xG)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    when,
)

from matchlake.functions import measures
from matchlake.functions.football import has_valid_xg, is_goal, is_on_target
from matchlake.functions.frames import aggregate_by_team_and_overall
from matchlake.functions.numeric import percent, ratio, rounded_ratio, total
from matchlake.operators.goal_chances import probabilities_against_target
from matchlake.schemas import PLAYER_COLUMNS


def shooting_sums(shots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the shooting KPI inputs, which are additive across matches. ``rated_shots`` counts non-null xG."""
    return shots.groupBy(*by, *PLAYER_COLUMNS).agg(
        count_distinct("match_id").alias("matches_played"),
        count("*").alias("total_shots"),
        count_if(is_on_target()).alias("shots_on_target"),
        count_if(is_goal()).alias("goals"),
        F.sum("xg").alias("xg"),
        count("xg").alias("rated_shots"),
    )


def shooting_kpis(sums: DataFrame) -> DataFrame:
    """Derive the shooting KPIs from ``shooting_sums`` output."""
    totals = sums.withColumn("xg", when(col("rated_shots") > 0, col("xg")))
    kpis = {
        "total_xg": F.round("xg", 2),
        "xg_per_shot": rounded_ratio("xg", "total_shots", 3),
        "goals_minus_xg": col("goals") - F.round("xg", 2),
        "shots_per_match": rounded_ratio("total_shots", "matches_played", 2),
    }
    return totals.withColumns(kpis).drop("xg", "rated_shots")


def player_shooting_stats(shots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute shooting KPIs grouped by player and the ``by`` columns. ``matches_played`` counts matches with a shot."""
    return shooting_kpis(shooting_sums(shots, by))


def shots_on_target_pct(shooting: DataFrame) -> DataFrame:
    """Compute the percentage of each player's shots that were saved or scored."""
    on_target_pct = percent("shots_on_target", "total_shots").alias(
        "shots_on_target_pct"
    )
    return shooting.select(
        *PLAYER_COLUMNS, "total_shots", "shots_on_target", on_target_pct
    )


def shooting_measures(shooting: DataFrame) -> DataFrame:
    """Aggregate the shooting measures per team and overall."""
    return aggregate_by_team_and_overall(
        shooting,
        total("matches_played").alias("player_matches"),
        measures.goals_per_match(),
        measures.xg_per_match(),
        measures.xg_overperformance(),
    )


def xg_calibration(shots: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compute mean xG, observed goal rate and Brier score by body part and xG band."""
    band = least((col("xg") * num_bands).cast("int"), lit(num_bands - 1))
    error = (col("xg") - is_goal().cast("int")).cast("double")
    return (
        shots.filter(has_valid_xg() & col("shot_outcome").isNotNull())
        .groupBy("shot_body_part", band.alias("band"))
        .agg(
            count("*").alias("shot_count"),
            count_if(is_goal()).alias("goals"),
            ratio(F.sum("xg"), count("*")).alias("mean_xg"),
            ratio(count_if(is_goal()), count("*")).alias("goal_rate"),
            avg(error * error).alias("brier"),
        )
    )


def finishing_luck(shots: DataFrame) -> DataFrame:
    """Compute the probabilities that an average finisher would score at least, and at most, each player's goal count."""
    trials = shots.filter(has_valid_xg()).select(
        *PLAYER_COLUMNS,
        col("xg").alias("chance"),
        is_goal().cast("int").alias("target"),
    )
    return probabilities_against_target(trials, PLAYER_COLUMNS).select(
        *PLAYER_COLUMNS,
        col("trials").alias("shot_count"),
        col("target").alias("goals"),
        col("expected").alias("xg"),
        (1 - col("p_below")).alias("p_at_least"),
        (1 - col("p_above")).alias("p_at_most"),
    )
