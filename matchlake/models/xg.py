"""Expected-goals (xG) model for validating the provider's xG and scoring shots where it is missing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p

from matchlake.functions import pitch
from matchlake.functions.football import is_goal
from matchlake.functions.frames import all_not_null
from matchlake.models.classifier import Classifier, is_held_out
from matchlake.sources.store import Store, Version


def _build_classifier() -> Classifier:
    location = pitch.location()
    distance = pitch.distance_to_goal(location)
    categorical_columns = ["shot_technique", "shot_body_part"]
    return Classifier(
        inputs={
            "location_x": 0.5,
            "location_y": 0.5,
            "from_spot": None,
            **dict.fromkeys(categorical_columns),
        },
        features={
            "distance": distance / 10,
            "log_distance": log1p(distance),
            "goal_mouth": pitch.goal_mouth_angle(location),
            "from_spot": col("from_spot"),
        },
        categories=categorical_columns,
    )


def _model_inputs(shots: DataFrame) -> DataFrame:
    x, y = pitch.clamp_to_pitch(pitch.location())
    located_shots = shots.filter(all_not_null("location_x", "location_y"))
    return located_shots.withColumns(
        {"location_x": x, "location_y": y, "from_spot": pitch.is_penalty_spot((x, y))}
    )


def with_model_xg(shots: DataFrame, model_version: Version) -> DataFrame:
    """Predict ``model_xg`` for each shot with a location, using a previously trained model."""
    predictions = _build_classifier().predict(_model_inputs(shots), model_version)
    return predictions.select("event_id", col("chances")[1].alias("model_xg"))


def xg_model(shots: DataFrame, store: Store) -> DataFrame:
    """Train an xG model on location, technique and body part, then score each shot with a location."""
    labelled_shots = _model_inputs(shots.filter(all_not_null("match_id"))).select(
        "*", is_held_out(), is_goal().cast("int").alias("label")
    )
    predictions = _build_classifier().fit_and_score(labelled_shots, store)
    return predictions.select(
        "event_id",
        "held_out",
        is_goal().alias("is_goal"),
        col("chances")[1].alias("model_xg"),
    )
