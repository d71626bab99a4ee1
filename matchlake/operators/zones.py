"""Team heatmaps and expected threat (xT) on a ten-yard grid of pitch zones."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from matchlake.functions import pitch
from matchlake.functions.football import is_completed, is_goal
from matchlake.functions.frames import all_not_null, union_all
from matchlake.operators.passing import located_passes

_NUM_ZONES = pitch.ZONES_ALONG * pitch.ZONES_ACROSS

# An action ends either in a pitch zone or in one of these two absorbing states.
_GOAL_STATE = _NUM_ZONES
_LOST_STATE = _NUM_ZONES + 1


def pitch_heatmap(events: DataFrame) -> DataFrame:
    """Compute the count and share of on-pitch events in each zone, per team and event type."""
    zone_x, zone_y = pitch.zone(pitch.location())
    counts = (
        events.where(pitch.is_on_pitch())
        .groupBy("team", "event_type", zone_x.alias("zone_x"), zone_y.alias("zone_y"))
        .agg(count("*").alias("event_count"))
    )
    total_events = F.sum("event_count").over(Window.partitionBy("team", "event_type"))
    return counts.withColumn("share", col("event_count") / total_events)


def _zone_number(point: pitch.Point) -> Column:
    zone_x, zone_y = pitch.zone(point)
    return zone_x * pitch.ZONES_ACROSS + zone_y


def _transitions(
    matches: DataFrame, events: DataFrame, passes: DataFrame, shots: DataFrame
) -> DataFrame:
    """Count transitions from each ``zone`` to each ``state`` by competition (under 10,000 rows per competition)."""
    start_zone = _zone_number(pitch.location()).alias("zone")
    end_x, end_y = pitch.pass_end()
    end_zone = _zone_number((F.round(end_x, 1), F.round(end_y, 1)))
    pass_transitions = located_passes(passes, events).select(
        "match_id",
        start_zone,
        when(is_completed(), end_zone).otherwise(_LOST_STATE).alias("state"),
    )
    shot_transitions = shots.where(all_not_null("location_x", "location_y")).select(
        "match_id",
        start_zone,
        when(is_goal(), _GOAL_STATE).otherwise(_LOST_STATE).alias("state"),
    )
    counts_per_match = (
        union_all([pass_transitions, shot_transitions])
        .groupBy("match_id", "zone", "state")
        .count()
    )
    action_counts = counts_per_match.join(
        matches.select("match_id", "competition"), "match_id"
    )
    return action_counts.groupBy("competition", "zone", "state").agg(
        F.sum("count").alias("actions")
    )


def zone_threat(
    matches: DataFrame,
    events: DataFrame,
    passes: DataFrame,
    shots: DataFrame,
    horizon: int = 10,
) -> DataFrame:
    """Compute the probability of scoring within ``horizon`` actions from each zone, per competition."""

    def compute_threat(key: tuple, transitions: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((_NUM_ZONES, _LOST_STATE + 1), dtype=np.int64)
        counts[transitions["zone"], transitions["state"]] = transitions["actions"]
        zone_totals = counts.sum(axis=1)
        threat = np.zeros(_NUM_ZONES)
        for _ in range(horizon):
            threat = (
                counts[:, _GOAL_STATE] + counts[:, :_NUM_ZONES] @ threat
            ) / np.maximum(zone_totals, 1)
        active_zones = np.flatnonzero(zone_totals)
        return pd.DataFrame(
            {
                "competition": key[0],
                "zone": active_zones,
                "actions": zone_totals[active_zones],
                "threat": threat[active_zones],
            }
        )

    threat_df = (
        _transitions(matches, events, passes, shots)
        .groupBy("competition")
        .applyInPandas(
            compute_threat,
            "competition string, zone int, actions bigint, threat double",
        )
    )
    zone_x = (col("zone") / pitch.ZONES_ACROSS).cast("int")
    zone_y = col("zone") % pitch.ZONES_ACROSS
    return threat_df.select(
        "competition",
        zone_x.alias("zone_x"),
        zone_y.alias("zone_y"),
        "actions",
        "threat",
    )
