"""A star schema for BI tools: a fact table at player-match grain, with team, player and match dimensions.

The dimensions have surrogate keys and include rows for null and unknown values. A plain inner join therefore matches
exactly one row per fact, and a measure sums to the same total however it is sliced.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from matchlake.functions.football import PRESSURE, is_completed, is_goal, is_type
from matchlake.functions.frames import sum_metrics
from matchlake.operators.ordering import with_row_number
from matchlake.operators.players import distinct_players
from matchlake.operators.skew import skewed_join
from matchlake.runtime import run_in_parallel, written
from matchlake.sources.store import Store, Version

FACTS = "fact_player_match"

# Maps each dimension table to its (surrogate key, natural key).
DIMENSIONS = {
    "dim_match": ("match_key", "match_id"),
    "dim_team": ("team_key", "team"),
    "dim_player": ("player_key", "player_id"),
}

MEASURES = [
    "event_count",
    "shot_count",
    "goals",
    "xg",
    "pass_count",
    "completed_passes",
    "pressures",
]

_KEYS, _GRAIN = map(list, zip(*DIMENSIONS.values()))


def _aggregate_measures(tables: Mapping[str, DataFrame]) -> DataFrame:
    one = lit(1)
    sources = [
        (tables["events"], {"event_count": one, "pressures": is_type(PRESSURE)}),
        (tables["shots"], {"shot_count": one, "goals": is_goal(), "xg": col("xg")}),
        (tables["passes"], {"pass_count": one, "completed_passes": is_completed()}),
        (tables["lineups"], {"listings": one}),
    ]
    return sum_metrics(_GRAIN, sources).select(
        *_GRAIN, (col("listings") > 0).alias("listed"), *MEASURES
    )


def _build_dimension(
    name: str, facts: DataFrame, attributes: DataFrame | None
) -> DataFrame:
    """Build one row, with a surrogate key, for each natural key in ``facts`` or ``attributes``."""
    surrogate_key, natural_key = DIMENSIONS[name]
    members = facts.select(natural_key).distinct()
    return with_row_number(
        (
            members
            if attributes is None
            else members.join(attributes, natural_key, "full")
        ),
        [natural_key],
        surrogate_key,
    )


def write_star_schema(tables: Mapping[str, DataFrame], output_dir: str) -> Version:
    """Atomically overwrite the ``FACTS`` and ``DIMENSIONS`` tables. Surrogate keys are regenerated on every run."""
    store = Store(tables["matches"].sparkSession, output_dir)
    facts = written(_aggregate_measures(tables))
    players = distinct_players(tables["events"]).withColumnRenamed("team", "first_team")
    attributes = {"dim_match": tables["matches"], "dim_player": players}
    with store.publish() as draft:
        run_in_parallel(
            store.spark,
            lambda name: draft.replace(
                {name: _build_dimension(name, facts, attributes.get(name))}
            ),
            DIMENSIONS,
        )
        joined = facts
        for name, (_, natural_key) in DIMENSIONS.items():
            # Wrap the key in a struct, which is never null, to make the join null-safe.
            join_key = struct(natural_key).alias("member")
            dimension = draft.read(name).select("*", join_key).drop(natural_key)
            joined = skewed_join(
                joined.select("*", join_key), dimension, ["member"], struct(*_GRAIN)
            ).drop("member")
        is_home, is_away = (
            col("team") == col(f"{side}_team") for side in ("home", "away")
        )
        side = when(is_home, "home").when(is_away, "away").alias("side")
        opponent = (
            when(is_home, col("away_team"))
            .when(is_away, col("home_team"))
            .alias("opponent")
        )
        draft.replace(
            {FACTS: joined.select(*_KEYS, side, opponent, "listed", *MEASURES)}
        )
    return store.current()


def join_facts_to_dimensions(star_schema: Version) -> DataFrame:
    """Join the stored facts to their dimensions on the surrogate keys, as a BI tool would."""
    df = star_schema.read(FACTS)
    for name, (surrogate_key, _) in DIMENSIONS.items():
        df = skewed_join(df, star_schema.read(name), [surrogate_key], struct(*_KEYS))
    attribute_cols = [
        "team_key",
        "player_name",
        "match_date",
        "competition",
        "season",
        "side",
        "opponent",
        "listed",
    ]
    return df.select(*_GRAIN, *attribute_cols, *MEASURES)
