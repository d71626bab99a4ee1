"""Player attributes, career statistics, team history and entity resolution."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    struct,
    transform,
    when,
)

from matchlake.functions import football
from matchlake.functions.football import is_type
from matchlake.functions.frames import all_not_null, sum_metrics
from matchlake.functions.names import normalize_name
from matchlake.functions.numeric import null_to_zero, ratio, total
from matchlake.operators import flatten
from matchlake.operators.components import smallest_connected
from matchlake.operators.ordering import order_groups
from matchlake.operators.skew import with_group_summary
from matchlake.runtime import checkpoint_to_shared_dir
from matchlake.schemas import EVENTS, PLAYER_COLUMNS, PLAYERS

_FILE_KEY = ["file_path", "match_id"]


def distinct_players(events: DataFrame) -> DataFrame:
    """Deduplicate players by id, taking the name and team from their first event regardless of input row order."""
    match = col("match_id")
    index = col("event_index")
    first_event = F.min(
        struct(
            match.isNull(),
            match,
            index.isNull(),
            index,
            "event_id",
            "player_name",
            "team",
        )
    )
    players = (
        events.filter(all_not_null("player_id"))
        .groupBy("player_id")
        .agg(first_event.alias("first"))
    )
    return players.select("player_id", "first.player_name", "first.team")


def with_players_table(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the warehouse tables plus a ``players`` table derived from the events."""
    return {**tables, PLAYERS.name: distinct_players(tables[EVENTS.name])}


def _most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null ``value_col`` with the highest ``count_col``, breaking ties by smallest value."""
    return F.min(when(all_not_null(value_col), struct(-col(count_col), value_col)))[
        value_col
    ]


def main_positions(lineups: DataFrame) -> DataFrame:
    """Return each player's most frequent lineup position."""
    position_counts = (
        lineups.filter(all_not_null("first_position"))
        .groupBy("player_id", "first_position")
        .count()
    )
    return position_counts.groupBy("player_id").agg(
        _most_frequent("first_position", "count").alias("main_position")
    )


def player_main_team(events: DataFrame) -> DataFrame:
    """Return each player's most frequent name spelling and the team they played the most matches for."""
    player_events = events.filter(all_not_null("player_id"))
    teams = (
        player_events.groupBy("player_id", "team")
        .agg(count_distinct("match_id").alias("matches"))
        .groupBy("player_id")
        .agg(
            _most_frequent("team", "matches").alias("team"),
            null_to_zero(F.max(when(all_not_null("team"), col("matches")))).alias(
                "team_matches"
            ),
            count("team").alias("team_count"),
        )
    )
    names = (
        player_events.groupBy("player_id", "player_name")
        .count()
        .groupBy("player_id")
        .agg(
            _most_frequent("player_name", "count").alias("player_name"),
            count("player_name").alias("name_count"),
        )
    )
    return teams.join(names, "player_id").select(
        *PLAYER_COLUMNS, "team_matches", "team_count", "name_count"
    )


def player_team_spells(lineups: DataFrame, matches: DataFrame) -> DataFrame:
    """Group each player's consecutive lineup entries for a team into SCD Type 2 spells, valid until the next starts."""
    dates = matches.filter(all_not_null("match_date")).select("match_id", "match_date")
    dated_lineups = (
        lineups.filter(all_not_null("team"))
        .select("player_id", "match_id", "team")
        .join(dates, "match_id")
    )
    next_entry = col("following")[0]
    next_team_differs = (next_entry["team"] != col("team")).eqNullSafe(True)
    team_history = (
        order_groups(
            dated_lineups, ["player_id"], ["match_date", "match_id"], sized_by=lineups
        )
        .with_following("following", struct("team", "match_date"), 1)
        .with_running_sum("moves", next_team_differs.cast("int"))
        .to_frame()
    )
    spell_no = (col("moves") - next_team_differs.cast("int") + 1).alias("spell_no")
    return team_history.groupBy("player_id", spell_no, "team").agg(
        count("*").alias("match_count"),
        F.min("match_date").alias("valid_from"),
        F.max(when(next_team_differs, next_entry["match_date"])).alias("valid_to"),
    )


def player_profile(
    lineups: DataFrame, shots: DataFrame, passes: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate career totals per player id, with rates per lineup appearance."""
    one = lit(1)
    passing = {
        "pass_count": one,
        "completed_passes": football.is_completed(),
        "through_balls": col("pass_through_ball"),
    }
    dribble_won = is_type(football.DRIBBLE) & (col("outcome") == football.DRIBBLE_WON)
    sources = [
        (lineups, {"listed": one, "appearances": all_not_null("first_position")}),
        (shots, {"shot_count": one, "goals": football.is_goal(), "xg": col("xg")}),
        (passes, passing),
        (
            events,
            {"pressures": is_type(football.PRESSURE), "dribbles_won": dribble_won},
        ),
    ]
    rates = {
        "xg_per_appearance": ratio("xg", "appearances"),
        "passes_per_appearance": ratio("pass_count", "appearances"),
    }
    return (
        sum_metrics(["player_id"], sources)
        .filter(all_not_null("player_id"))
        .withColumns(rates)
    )


def _player_moments(event_files: DataFrame) -> DataFrame:
    """Extract one row per player ``moment`` (``enters``, ``leaves`` or ``shoots``), with the file's last minute."""
    xg_field = flatten.xg_field(event_files)
    fields = f"""
        period: int, minute: int, type: struct<name: string>, player: struct<id: bigint>,
        shot: struct<{xg_field}: double>, substitution: struct<replacement: struct<id: bigint>>,
        tactics: struct<lineup: array<struct<player: struct<id: bigint>>>>
    """
    events = (
        flatten.parse_json_records(event_files, f"struct<{fields}>")
        .select(*_FILE_KEY, "record.*")
        .filter(
            col("period").between(1, football.SHOOTOUT_PERIOD - 1)
            & all_not_null("minute")
        )
        .withColumn("last_minute", F.max("minute").over(Window.partitionBy(*_FILE_KEY)))
    )

    def build_moment(moment_type: str, player_id: Column, minute: Column) -> Column:
        return struct(
            lit(moment_type).alias("moment"),
            player_id.alias("player_id"),
            minute.cast("bigint").alias("at"),
        )

    event_type = col("type.name")
    player = col("player.id")
    minute = col("minute")
    starters = transform(
        "tactics.lineup",
        lambda entry: build_moment("enters", entry["player"]["id"], lit(0)),
    )
    substitution = array(
        build_moment("leaves", player, minute),
        build_moment("enters", col("substitution.replacement.id"), minute),
    )
    moments = (
        when(event_type == football.STARTING_ELEVEN, starters)
        .when(event_type == football.SUBSTITUTION, substitution)
        .when(
            (event_type == football.SHOT) & all_not_null("shot"),
            array(build_moment("shoots", player, minute)),
        )
    )
    is_starter = (event_type == football.STARTING_ELEVEN).alias("started")
    return events.select(
        *_FILE_KEY,
        "last_minute",
        is_starter,
        col(f"shot.{xg_field}").alias("xg"),
        inline(moments),
    )


def player_per_90(event_files: DataFrame) -> DataFrame:
    """Compute minutes played from starting lineups and substitutions, plus shots and xG per 90 minutes."""

    def when_moment(moment_type: str, value_col: str) -> Column:
        return when(col("moment") == moment_type, col(value_col))

    appearances = (
        _player_moments(event_files)
        .filter(all_not_null("player_id"))
        .groupBy(*_FILE_KEY, "last_minute", "player_id")
        .agg(
            when(bool_or("started"), 0)
            .otherwise(F.min(when_moment("enters", "at")))
            .alias("entered"),
            coalesce(F.min(when_moment("leaves", "at")), "last_minute").alias("left"),
            count(when_moment("shoots", "at")).alias("shot_count"),
            total(when_moment("shoots", "xg")).alias("xg"),
        )
        .filter(all_not_null("entered"))
    )
    career_totals = appearances.groupBy("player_id").agg(
        count("*").alias("appearances"),
        F.sum(greatest(col("left") - col("entered"), lit(0))).alias("minutes_played"),
        F.sum("shot_count").alias("shot_count"),
        F.sum("xg").alias("xg"),
    )
    rates = {
        "shots_per_90": ratio(90 * col("shot_count"), "minutes_played"),
        "xg_per_90": ratio(90 * col("xg"), "minutes_played"),
    }
    return career_totals.withColumns(rates)


def player_identity_groups(events: DataFrame) -> DataFrame:
    """Group potential duplicate player records, linked transitively by id or by normalized name within a team."""
    records = checkpoint_to_shared_dir(
        events.filter(all_not_null("player_id")).select(*PLAYER_COLUMNS).distinct()
    )
    name_keys = ["team", "folded"]
    named = records.filter(all_not_null("team", "player_name"))
    normalized_names = checkpoint_to_shared_dir(
        named.select("player_id", "team", normalize_name("player_name").alias("folded"))
    )
    # Linking each id to the smallest id with the same name gives the same connected components as linking all pairs.
    shared_names = (
        normalized_names.filter(col("folded") != "")
        .groupBy(*name_keys)
        .agg(
            F.min("player_id").alias("anchor"),
            F.max("player_id").alias("last"),
            count("*").alias("records"),
        )
        .filter(col("anchor") < col("last"))
    )
    edges = with_group_summary(
        normalized_names, shared_names, name_keys, "records"
    ).select("player_id", "anchor")
    components = smallest_connected(edges).toDF("player_id", "root")
    grouped = records.join(components, "player_id", "left").select(
        *PLAYER_COLUMNS, coalesce("root", "player_id").alias("group_id")
    )
    group_sizes = grouped.groupBy("group_id").agg(
        count("*").alias("group_records"),
        count_distinct("player_id").alias("group_ids"),
    )
    return with_group_summary(grouped, group_sizes, ["group_id"], "group_records")
