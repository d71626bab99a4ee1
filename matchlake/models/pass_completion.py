"""Estimate pass completion probability, so that completion rates can be adjusted for pass difficulty."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import acos, col, cos, log1p

from matchlake.functions import pitch
from matchlake.functions.football import is_completed
from matchlake.functions.frames import all_not_null
from matchlake.functions.numeric import clamp
from matchlake.models.classifier import Classifier, is_held_out
from matchlake.operators.passing import located_passes
from matchlake.runtime import checkpoint_to_shared_dir
from matchlake.sources.store import Store


def _build_classifier() -> Classifier:
    scaled_length = col("yards") / 20
    cos_angle = cos("turn")
    scaled_x = col("upfield") / pitch.LENGTH
    lateral_offset = 2 * col("wide") / pitch.WIDTH
    return Classifier(
        inputs={
            "upfield": 10,
            "wide": 10,
            "yards": 2,
            "turn": math.pi / 8,
            "through_ball": None,
            "switch": None,
        },
        features={
            "length": scaled_length,
            "log_length": log1p(scaled_length),
            "forward": cos_angle,
            "yards_forward": scaled_length * cos_angle,
            "upfield": scaled_x,
            "forward_upfield": cos_angle * scaled_x,
            "wide": lateral_offset,
            "through_ball": col("through_ball"),
            "switch": col("switch"),
        },
    )


def pass_completion_model(
    passes: DataFrame, events: DataFrame, store: Store
) -> DataFrame:
    """Train on start location, length, direction and type, and predict ``p_complete`` for each pass with a location.

    The flanks are assumed to be symmetric, so only the lateral distance from the centre and the absolute angle matter.
    """
    start_x, start_y = pitch.clamp_to_pitch(pitch.location())
    examples = located_passes(passes.filter(all_not_null("match_id")), events).select(
        "event_id",
        start_x.alias("upfield"),
        F.abs(start_y - pitch.WIDTH / 2).alias("wide"),
        clamp("pass_length", 0, pitch.LENGTH).alias("yards"),
        acos(cos("pass_angle")).alias("turn"),
        col("pass_through_ball").eqNullSafe(True).alias("through_ball"),
        col("pass_switch").eqNullSafe(True).alias("switch"),
        is_held_out(),
        is_completed().cast("int").alias("label"),
    )
    scored = _build_classifier().fit_and_score(
        checkpoint_to_shared_dir(examples), store
    )
    return scored.select(
        "event_id",
        "held_out",
        (col("label") == 1).alias("completed"),
        col("chances")[1].alias("p_complete"),
    )
