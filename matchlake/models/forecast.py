"""Forecast match results from both teams' historical performance."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, struct, when

from matchlake.functions.football import has_valid_xg
from matchlake.functions.frames import all_not_null
from matchlake.functions.numeric import null_to_zero
from matchlake.models.classifier import Classifier, evaluate
from matchlake.operators.matches import SIDES, one_row_per_side, with_side_xg
from matchlake.operators.seasons import valid_matches
from matchlake.operators.skew import skewed_join
from matchlake.runtime import held
from matchlake.sources.store import Store, Version

OUTCOMES = ["home", "draw", "away"]
TEAM_RECORDS = "team_records"

# Team strength is the mean relative advantage in each measure. Shots and xG converge much faster than goals.
_MEASURES = ["goals", "xg", "shot_count"]

# Smooth each team's record with this many zero-advantage matches, so a new team is treated as average.
_PRIOR_MATCHES = 4

# Mean advantages are a few tenths at most; this brings their differences to roughly unit scale.
_ADVANTAGE_SCALE = 4


def _relative_advantage(team_col: str, opponent_col: str) -> Column:
    """Return a team's lead relative to both teams' total, from -1 to 1, so an outlier cannot dominate its record."""
    team_value = col(team_col).cast("double")
    opponent_value = col(opponent_col).cast("double")
    return (team_value - opponent_value) / (
        F.abs(team_value) + F.abs(opponent_value) + 1
    )


def _label() -> Column:
    home = col("home_score")
    away = col("away_score")
    return when(home > away, 0).when(home == away, 1).when(home < away, 2)


def _build_classifier() -> Classifier:
    venue = col("venue")
    lead_cols = [f"{name}_lead" for name in _MEASURES]
    return Classifier(
        inputs={"venue": None, **dict.fromkeys(lead_cols, 0.02)},
        features={
            "venue": venue,
            **{
                lead_col: venue * col(lead_col) * _ADVANTAGE_SCALE
                for lead_col in lead_cols
            },
        },
        classes=len(OUTCOMES),
        prior_precision=50.0,
    )


def _team_records(matches: DataFrame) -> DataFrame:
    sums = (
        F.sum(_relative_advantage(f"{name}_for", f"{name}_against")).alias(
            f"{name}_edge"
        )
        for name in _MEASURES
    )
    return (
        one_row_per_side(matches, *_MEASURES)
        .groupBy("team")
        .agg(F.count("*").alias("played"), *sums)
    )


def _with_strength_differences(
    matches: DataFrame, team_records: DataFrame, in_records: bool
) -> DataFrame:
    """Add ``<measure>_lead``: the home team's strength minus the away team's.

    If ``in_records`` is set, each match is first subtracted from the team records (leave-one-out). Otherwise its
    result would leak into its own features and the model would overfit to them.
    """
    for side in SIDES:
        side_records = team_records.toDF(
            *(f"{side}_{name}" for name in team_records.columns)
        )
        matches = skewed_join(
            matches,
            side_records,
            [f"{side}_team"],
            struct("home_team", "away_team"),
            "left",
        )

    def strength(side: str, measure: str) -> Column:
        total = null_to_zero(f"{side}_{measure}_edge")
        count = null_to_zero(f"{side}_played")
        if in_records:
            total = total - _relative_advantage(
                f"{side}_{measure}", f"{SIDES[side]}_{measure}"
            )
            count = count - 1
        return total / (count + _PRIOR_MATCHES)

    return matches.withColumns(
        {
            f"{name}_lead": strength("home", name) - strength("away", name)
            for name in _MEASURES
        }
    )


def forecast(fixtures: DataFrame, model_version: Version) -> DataFrame:
    """Add ``chances``, the probabilities of the ``OUTCOMES``, to rows with a ``home_team`` and an ``away_team``."""
    features = _with_strength_differences(
        fixtures, model_version.read(TEAM_RECORDS), in_records=False
    ).withColumn("venue", lit(1.0))
    return (
        _build_classifier()
        .predict(features, model_version)
        .select(*fixtures.columns, "chances")
    )


def match_result_forecast(
    matches: DataFrame, shots: DataFrame, store: Store, from_date: date
) -> DataFrame:
    """Train on results before ``from_date`` and forecast every match on or after that date."""
    labelled = valid_matches(matches).withColumn("label", _label())
    history = labelled.filter((col("match_date") < from_date) & all_not_null("label"))
    with held(
        with_side_xg(history, shots.filter(has_valid_xg()), places=None)
    ) as train_set, store.publish() as draft:
        draft.replace({TEAM_RECORDS: _team_records(train_set)})
        # Augment with a mirrored copy of each match, so that only the venue feature can capture home advantage.
        augmented = (
            _with_strength_differences(
                train_set, draft.read(TEAM_RECORDS), in_records=True
            )
            .withColumn("venue", explode(lit([1.0, -1.0])))
            .withColumn("label", (1 + col("venue") * (col("label") - 1)).cast("int"))
        )
        _build_classifier().train(augmented, draft, baseline_from=train_set)
        scored = forecast(labelled.filter(col("match_date") >= from_date), draft)
        evaluate(scored, draft)
    return scored.select(
        "match_id",
        get(lit(OUTCOMES), col("label")).alias("outcome"),
        *(
            col("chances")[label].alias(f"p_{outcome}")
            for label, outcome in enumerate(OUTCOMES)
        ),
    )
