"""Plus-minus: goals and xG for and against while a player was on the pitch.

Avoids joining players to shots by computing running totals per file in event order, then subtracting the total at a
player's entry from the total at their exit. Each window partition is bounded by one file, which a single task has
already parsed in full.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    transform,
    when,
)

from matchlake.functions import football
from matchlake.functions.frames import all_not_null
from matchlake.functions.numeric import apply_sign, total
from matchlake.operators import flatten
from matchlake.operators.ordering import top_n_per_group

# Tie-break order within an index: exits sort before shots and entries after, so the shot counts for neither player.
_LEAVES, _SHOOTS, _ENTERS = range(3)
_MAX_INDEX_SENTINEL = 2**31


def _events_in_play(event_files: DataFrame) -> DataFrame:
    """Deduplicate events by file and id, keeping the first, then drop shoot-outs and rows missing a team or index."""
    xg_field = flatten.xg_field(event_files)
    fields = f"""
        id: string, index: int, period: int, type: struct<name: string>, team: struct<name: string>,
        player: struct<id: bigint>, shot: struct<{xg_field}: double, outcome: struct<name: string>>,
        substitution: struct<replacement: struct<id: bigint>>,
        tactics: struct<lineup: array<struct<player: struct<id: bigint>>>>
    """
    events = flatten.parse_json_records(event_files, f"struct<{fields}>").select(
        "file_path", "position", "record.*"
    )
    deduplicated = top_n_per_group(
        events.filter(col("id") != "").repartition("file_path"),
        ["file_path", "id"],
        ["position"],
        1,
    )
    in_play = (
        col("period").between(1, football.SHOOTOUT_PERIOD - 1)
        & all_not_null("index")
        & (col("team.name") != "")
    )
    # Use decimals: with doubles, floating-point error can leave a nonzero difference between equal running sums.
    decimal_xg = col(f"shot.{xg_field}").try_cast("decimal(27,18)")
    return deduplicated.filter(in_play).withColumns(
        {"team": col("team.name"), "xg": decimal_xg}
    )


def _timeline(events: DataFrame) -> DataFrame:
    """Build a timeline with one row per team and shot index, plus entry and exit rows for each player who appeared."""

    def build_action(kind: int, player_id: Column) -> Column:
        return struct(
            lit(kind).alias("kind"), player_id.cast("bigint").alias("player_id")
        )

    def index_for_kind(kind: int) -> Column:
        return when(col("kind") == kind, col("index").cast("bigint"))

    event_type = col("type.name")
    starters = transform(
        "tactics.lineup", lambda starter: build_action(_ENTERS, starter["player"]["id"])
    )
    substitution = array(
        build_action(_LEAVES, col("player.id")),
        build_action(_ENTERS, col("substitution.replacement.id")),
    )
    actions = (
        when(event_type == football.STARTING_ELEVEN, starters)
        .when(event_type == football.SUBSTITUTION, substitution)
        .when(
            (event_type == football.SHOT) & all_not_null("shot"),
            array(build_action(_SHOOTS, lit(None))),
        )
    )
    is_shot = col("kind") == _SHOOTS
    stints_and_shots = (
        events.select("*", inline(actions))
        .groupBy(
            "file_path", "team", "player_id", index_for_kind(_SHOOTS).alias("shot_at")
        )
        .agg(
            F.min(index_for_kind(_ENTERS)).alias("entered"),
            coalesce(F.min(index_for_kind(_LEAVES)), lit(_MAX_INDEX_SENTINEL)).alias(
                "left"
            ),
            count_if(is_shot & football.is_goal("shot.outcome.name")).alias("goals"),
            total(when(is_shot, col("xg"))).alias("xg"),
        )
    )

    def build_markers(*specs: tuple[str, int]) -> Column:
        return array(
            *(
                struct(col(index_col).alias("index"), lit(kind).alias("kind"))
                for index_col, kind in specs
            )
        )

    has_entered = all_not_null("player_id", "entered")
    markers = (
        when(all_not_null("shot_at"), build_markers(("shot_at", _SHOOTS)))
        .when(
            has_entered & (col("left") > col("entered")),
            build_markers(("entered", _ENTERS), ("left", _LEAVES)),
        )
        .when(has_entered, build_markers(("entered", _ENTERS)))
    )
    return stints_and_shots.select("*", inline(markers))


def player_plus_minus(event_files: DataFrame) -> DataFrame:
    """Compute appearances (one per file) and on-pitch goals and xG, for and against, per player and team.

    A player enters as a starter or a substitute, and exits only by being substituted. Own goals are not shot events,
    so they are not counted for either team.
    """

    def running_total(metric: str, *partition_cols: str) -> Column:
        cumulative = F.sum(metric).over(
            Window.partitionBy("file_path", *partition_cols).orderBy("index", "kind")
        )
        return when(col("left") > col("entered"), cumulative)

    running_totals = {
        f"{metric}_for": running_total(metric, "team") for metric in ("goals", "xg")
    }
    running_totals |= {
        f"{metric}_against": running_total(metric) - running_total(metric, "team")
        for metric in ("goals", "xg")
    }
    stint_boundaries = (
        _timeline(_events_in_play(event_files))
        .withColumns(running_totals)
        .filter(col("kind") != _SHOOTS)
    )
    player_totals = stint_boundaries.groupBy("player_id", "team").agg(
        count_if(col("kind") == _ENTERS).alias("appearances"),
        *(
            total(apply_sign(name, col("kind") == _LEAVES)).alias(name)
            for name in running_totals
        ),
    )
    plus_minus = (col("goals_for") - col("goals_against")).alias("plus_minus")
    metrics = [
        "appearances",
        "goals_for",
        "goals_against",
        plus_minus,
        "xg_for",
        "xg_against",
    ]
    return player_totals.select("player_id", "team", *metrics)
