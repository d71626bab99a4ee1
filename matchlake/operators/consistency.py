"""Cross-table consistency checks that key constraints do not cover, and team name repair."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    lit,
    lower,
    struct,
    trim,
    when,
)

from matchlake.functions.football import PASS, SHOT, is_type
from matchlake.functions.frames import all_not_null, union_all
from matchlake.operators.skew import skewed_join
from matchlake.runtime import written
from matchlake.schemas import EVENTS, LINEUPS, PASSES, SHOTS, TABLES, Table


def _findings(
    df: DataFrame, table: Table, checks: Mapping[str, Column], *extra_columns: Column
) -> DataFrame:
    """Return one finding per input row and failed check. A check fails when its condition is true."""
    failed_checks = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return df.select(
        lit(table.name).alias("table_name"),
        "event_id",
        explode(failed_checks).alias("problem"),
        *extra_columns
    )


def _detail_findings(
    details: DataFrame, table: Table, event_type: str, events: DataFrame
) -> DataFrame:
    """Reconcile shots or passes with their events, in both directions."""
    shared_columns = sorted(set(table.columns) & set(EVENTS.columns) - {"event_id"})
    joined = details.join(
        events.select("event_id", struct("event_type", *shared_columns).alias("event")),
        "event_id",
        "left",
    )
    mismatches = concat_ws(
        ",",
        *(
            when(~col(name).eqNullSafe(col("event")[name]), name)
            for name in shared_columns
        )
    )
    checks = {
        "no_event": ~all_not_null("event"),
        "wrong_type": all_not_null("event")
        & ~col("event.event_type").eqNullSafe(event_type),
        "differs": all_not_null("event") & (mismatches != ""),
    }
    reported_mismatches = when(col("problem") == "differs", col("differing_columns"))
    detail_findings = _findings(
        joined, table, checks, mismatches.alias("differing_columns")
    )
    unmatched_events = events.filter(is_type(event_type)).join(
        details, "event_id", "left_anti"
    )
    event_findings = _findings(unmatched_events, EVENTS, {"no_detail": lit(True)})
    return union_all(
        [
            detail_findings.withColumn("differing_columns", reported_mismatches),
            event_findings,
        ]
    )


def _roster_findings(
    events: DataFrame, matches: DataFrame, lineups: DataFrame
) -> DataFrame:
    """Validate events against matches and lineups.

    Each distinct (match, player, team) is checked once, and only failures are joined back to the events.
    """
    roster_key = struct("match_id", "player_id", "team").alias("actor")
    lineup_entry = struct("team").alias("entry")
    participants = (
        events.select("match_id", "player_id", "team")
        .distinct()
        .join(
            matches.select("match_id", lit(True).alias("has_match")), "match_id", "left"
        )
        .join(
            lineups.select("match_id", lit(True).alias("has_lineups")).distinct(),
            "match_id",
            "left",
        )
        .join(lineups.select(*LINEUPS.key, lineup_entry), list(LINEUPS.key), "left")
    )
    checks = {
        "no_match": ~all_not_null("has_match"),
        "unlisted_player": all_not_null("has_lineups", "player_id")
        & ~all_not_null("entry"),
        "other_team": col("entry.team") != col("team"),
    }
    failures = written(
        participants.withColumns(checks)
        .select(roster_key, *checks)
        .filter(greatest(*checks))
    )
    affected_events = skewed_join(
        events.select("event_id", roster_key), failures, ["actor"], "event_id"
    )
    return _findings(affected_events, EVENTS, {name: col(name) for name in checks})


def consistency_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``problem`` in each event, shot or pass. ``differs`` rows list the ``differing_columns``."""
    events = tables[EVENTS.name]
    return union_all(
        [
            _detail_findings(tables[SHOTS.name], SHOTS, SHOT, events),
            _detail_findings(tables[PASSES.name], PASSES, PASS, events),
            _roster_findings(events, tables["matches"], tables[LINEUPS.name]),
        ]
    )


def _repair_team_names(df: DataFrame, matches: DataFrame, salt_by: Column) -> DataFrame:
    """Resolve non-null team names against the match's home and away teams, adding ``repair_kind`` and ``new_team``."""
    team = col("team")
    match_teams = array_distinct(array_compact(array("home_team", "away_team"))).alias(
        "sides"
    )
    candidates = F.filter(
        "sides", lambda match_team: lower(trim(match_team)) == lower(trim(team))
    )
    repair_kind = when(array_contains("sides", team), "kept").when(
        array_size(candidates) == 1, "respelled"
    )
    return (
        skewed_join(
            df.filter(all_not_null("team")),
            matches.select("match_id", match_teams),
            ["match_id"],
            salt_by,
            "left",
        )
        .withColumn("repair_kind", repair_kind.otherwise("unresolved"))
        .withColumn(
            "new_team",
            when(col("repair_kind") == "respelled", get(candidates, 0)).otherwise(team),
        )
        .drop("sides")
    )


def _repair_key() -> Column:
    """Build the join key for repairs: match and team, plus the player only when the team is null."""
    player_id = when(col("team").isNull(), col("player_id")).alias("player_id")
    return struct("match_id", "team", player_id).alias("naming")


def team_repairs(tables: Mapping[str, DataFrame], matches: DataFrame) -> DataFrame:
    """Return the ``row_count``, ``new_team`` and ``repair_kind`` for each table and repair key.

    A team name is ``kept`` if it equals the match's home or away team, and ``respelled`` if it matches exactly one
    of them ignoring case and surrounding spaces. A null team is ``filled`` from the player's lineup entry, if that
    entry's team was kept or respelled. Everything else is ``unresolved``.
    """
    lineup_key = list(LINEUPS.key)
    team_refs = union_all(
        df.select(lit(name).alias("table_name"), _repair_key())
        for name, df in tables.items()
    )
    grouped = team_refs.select("table_name", "naming.*").groupBy(
        "table_name", *lineup_key, "team"
    )
    team_counts = written(grouped.agg(count("*").alias("row_count")))
    repaired_lineups = _repair_team_names(
        tables[LINEUPS.name], matches, col("player_id")
    )
    team_lookup = repaired_lineups.filter(col("repair_kind") != "unresolved").select(
        *lineup_key, "new_team"
    )
    repair_kind = when(all_not_null("new_team"), "filled").otherwise("unresolved")
    null_repairs = (
        team_counts.filter(col("team").isNull())
        .join(team_lookup, lineup_key, "left")
        .withColumn("repair_kind", repair_kind)
    )
    return written(
        _repair_team_names(team_counts, matches, col("team")).unionByName(null_repairs)
    )


def with_repaired_teams(
    tables: Mapping[str, DataFrame], repairs: DataFrame
) -> dict[str, DataFrame]:
    """Apply ``team_repairs`` in a single pass over each table, joining only the names that change."""
    changed = repairs.filter(~col("new_team").eqNullSafe(col("team")))
    updates = written(changed.select(_repair_key(), "new_team").distinct())

    def apply_repairs(df: DataFrame, table: Table) -> DataFrame:
        joined = skewed_join(
            df.select("*", _repair_key()),
            updates,
            ["naming"],
            struct(*table.key),
            "left",
        )
        return joined.withColumn("team", coalesce("new_team", "team")).select(
            table.columns
        )

    return {name: apply_repairs(df, TABLES[name]) for name, df in tables.items()}
