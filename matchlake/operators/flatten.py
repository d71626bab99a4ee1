"""Flatten JSON feed files into rows.

The input is one row per file, as selected by ``sources.feeds``. Each element is parsed with an explicit
schema, so unknown fields are ignored. Missing values and empty strings become null. Every row keeps its
file's columns and its ``position``, so that downstream steps can recover the original order.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    inline,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    translate,
    when,
)

from matchlake.functions.football import PASS, SHOT, THROUGH_BALL
from matchlake.functions.frames import evaluate_once
from matchlake.functions.json_text import is_nonempty_object_field, object_fields
from matchlake.functions.text import empty_to_null, parse_as
from matchlake.schemas import EVENTS, PASSES, SHOTS, Table
from matchlake.sources.feeds import EVENT_FEED, LINEUP_FEED

# The name of a shot's expected-goals field varies by provider.
XG_FIELD_CONF_KEY = "spark.matchlake.xgField"

_NAME_STRUCT = "struct<name: string>"

_MATCH_FIELDS = """
    match_id: bigint, match_date: string, home_score: int, away_score: int,
    home_team: struct<home_team_name: string>, away_team: struct<away_team_name: string>,
    competition: struct<competition_name: string>, season: struct<season_name: string>
"""

_EVENT_FIELDS = f"""
    id: string, index: int, period: int, timestamp: string, minute: int, second: int,
    type: {_NAME_STRUCT}, team: {_NAME_STRUCT}, player: struct<id: bigint, name: string>, location: array<double>,
    shot: struct<{{xg}}: double, outcome: {_NAME_STRUCT}, technique: {_NAME_STRUCT}, body_part: {_NAME_STRUCT}>,
    pass: struct<length: double, angle: double, switch: boolean,
                 recipient: {_NAME_STRUCT}, outcome: {_NAME_STRUCT}, technique: {_NAME_STRUCT}>
"""

_LINEUP_FIELDS = """
    team_name: string,
    lineup: array<struct<player_id: bigint, player_name: string, jersey_number: int,
                         positions: array<struct<position: string>>>>
"""


def xg_field(df: DataFrame) -> str:
    """Return the configured name of a shot's xG field, quoted for use in a schema or column path."""
    return f"`{df.sparkSession.conf.get(XG_FIELD_CONF_KEY, 'xg')}`"


def explode_json_array(files: DataFrame, outer: bool = False) -> DataFrame:
    """Return one row per array element, with the file's columns, a zero-based ``position`` and the JSON ``text``.

    If ``outer`` is true, a file with no elements produces one row with a null position.
    """
    # posexplode_outer stops Spark from inferring a filter before the explode, which would validate each file again.
    elements = files.select(
        "*", posexplode_outer("elements").alias("position", "text")
    ).drop("elements")
    return elements if outer else elements.filter(col("position").isNotNull())


def _with_parsed_record(elements: DataFrame, schema: str) -> DataFrame:
    return elements.withColumn("record", evaluate_once(from_json("text", schema)))


def parse_json_records(files: DataFrame, schema: str) -> DataFrame:
    """Parse each array element into a ``record`` separately, so that a malformed one cannot affect the others."""
    return _with_parsed_record(explode_json_array(files), schema).drop("text")


def _text_contains(token: str) -> Column:
    """Check for a quoted token, as a cheap pre-filter that avoids parsing most elements.

    The JSON text is normalised, so escape sequences cannot cause false negatives.
    """
    return col("text").contains(f'"{token}"')


def _string_field(field: str) -> Column:
    return empty_to_null(col(f"record.{field}"))


def flatten_matches(files: DataFrame) -> DataFrame:
    """Return one row per match list entry. Invalid dates become null."""
    columns = {
        "match_id": col("record.match_id"),
        "match_date": parse_as(col("record.match_date"), "date"),
        "home_team": _string_field("home_team.home_team_name"),
        "away_team": _string_field("away_team.away_team_name"),
        "home_score": col("record.home_score"),
        "away_score": col("record.away_score"),
        "competition": _string_field("competition.competition_name"),
        "season": _string_field("season.season_name"),
    }
    return (
        parse_json_records(files, f"struct<{_MATCH_FIELDS}>")
        .withColumns(columns)
        .drop("record")
    )


def match_listings(files: DataFrame) -> DataFrame:
    """Return the file's columns and ``match_id`` for each match list entry with a non-null id."""
    entries = parse_json_records(files, "struct<match_id: bigint>").withColumn(
        "match_id", col("record.match_id")
    )
    return entries.filter(col("match_id").isNotNull()).drop("record")


def listed_matches(files: DataFrame) -> DataFrame:
    """Return the distinct match ids in the match lists."""
    return match_listings(files).select("match_id").distinct()


def feed_manifest(match_ids: DataFrame) -> DataFrame:
    """Return the expected event and lineup files for each match, as ``match_id``, ``feed`` and ``file_path``."""
    expected_files = [
        struct(lit(feed.name).alias("feed"), feed.path().alias("file_path"))
        for feed in (EVENT_FEED, LINEUP_FEED)
    ]
    return match_ids.select("match_id", inline(array(*expected_files)))


def fixture_list(files: DataFrame) -> DataFrame:
    """Return one row per listed match, with the teams from its first entry and its event and lineup file paths."""
    first_entry = min_by(
        struct("home_team", "away_team"), struct("delivery_id", "position")
    )
    fixtures = (
        flatten_matches(files).filter(col("match_id").isNotNull()).groupBy("match_id")
    )
    paths = (
        feed.path().alias(f"{feed.name}_path") for feed in (EVENT_FEED, LINEUP_FEED)
    )
    return fixtures.agg(first_entry.alias("teams")).select(
        "match_id", "teams.*", *paths
    )


def split_location(coordinates: Column | str) -> dict[str, Column]:
    """Extract ``location_x`` and ``location_y`` from an ``[x, y]`` array that may be short, empty or null."""
    return {"location_x": get(coordinates, 0), "location_y": get(coordinates, 1)}


def payload_key(event_type: Column) -> Column:
    """Return the JSON key of an event type's payload, e.g. ``foul_committed`` for ``Foul Committed``."""
    # Nearly all types are ASCII. Skipping lower() for them avoids loading the Unicode case tables in each JVM.
    is_ascii = octet_length(event_type) == length(event_type)
    type_name = when(is_ascii, event_type).otherwise(lower(event_type))
    return translate(type_name, f"{ascii_uppercase} ", f"{ascii_lowercase}_")


def outcome_name(field: Column) -> Column:
    """Extract ``outcome.name`` from an ``object_fields`` entry; null unless its value and outcome are objects."""
    may_have_outcome = field["value"].contains('"outcome"') & is_nonempty_object_field(
        col("text"), field
    )
    return empty_to_null(
        when(
            may_have_outcome,
            from_json(field["value"], f"outcome {_NAME_STRUCT}")["outcome"]["name"],
        )
    )


def _parse_event_rows(elements: DataFrame) -> DataFrame:
    xg_name = xg_field(elements)
    event_type = col("record.type.name")
    payload_fields = F.filter(
        object_fields(col("text")),
        lambda field: field["key"] == payload_key(event_type),
    )
    columns = {
        "event_id": _string_field("id"),
        "event_index": col("record.index"),
        "match_period": col("record.period"),
        "clock": _string_field("timestamp"),
        "match_minute": col("record.minute"),
        "match_second": col("record.second"),
        "event_type": empty_to_null(event_type),
        "team": _string_field("team.name"),
        "player_id": col("record.player.id"),
        "player_name": _string_field("player.name"),
        **split_location("record.location"),
        "outcome": when(
            _text_contains("outcome"), get(transform(payload_fields, outcome_name), 0)
        ),
        "is_shot": event_type.eqNullSafe(SHOT) & col("record.shot").isNotNull(),
        "xg": col(f"record.shot.{xg_name}"),
        "shot_outcome": _string_field("shot.outcome.name"),
        "shot_technique": _string_field("shot.technique.name"),
        "shot_body_part": _string_field("shot.body_part.name"),
        "is_pass": event_type.eqNullSafe(PASS) & col("record.pass").isNotNull(),
        "pass_length": col("record.pass.length"),
        "pass_angle": col("record.pass.angle"),
        "pass_recipient": _string_field("pass.recipient.name"),
        "pass_outcome": _string_field("pass.outcome.name"),
        "pass_through_ball": col("record.pass.technique.name").eqNullSafe(THROUGH_BALL),
        "pass_switch": col("record.pass.switch").eqNullSafe(True),
    }
    events = _with_parsed_record(
        elements, f"struct<{_EVENT_FIELDS.format(xg=xg_name)}>"
    )
    return events.withColumns(columns).drop("text", "record")


def flatten_events(files: DataFrame, outer: bool = False) -> DataFrame:
    """Return one row per event with the columns of ``events``, ``shots`` and ``passes``.

    ``is_shot`` and ``is_pass`` flag events that have both the type and its payload, even if the payload is empty.
    See ``explode_json_array`` for ``outer``.
    """
    return _parse_event_rows(explode_json_array(files, outer))


def extract_shots(files: DataFrame) -> DataFrame:
    """Extract only the shots table from the event files."""
    return (
        _parse_event_rows(explode_json_array(files).filter(_text_contains(SHOT)))
        .filter("is_shot")
        .select(SHOTS.columns)
    )


def extract_passes(files: DataFrame) -> DataFrame:
    """Extract only the passes table from the event files."""
    return (
        _parse_event_rows(explode_json_array(files).filter(_text_contains(PASS)))
        .filter("is_pass")
        .select(PASSES.columns)
    )


def flatten_lineups(files: DataFrame) -> DataFrame:
    """Return one row per listed player. ``slot`` is the player's zero-based index in the team's lineup."""
    lineups = parse_json_records(files, f"struct<{_LINEUP_FIELDS}>").withColumn(
        "team", _string_field("team_name")
    )
    players = lineups.select("*", posexplode("record.lineup").alias("slot", "player"))
    columns = {
        "player_id": col("player.player_id"),
        "player_name": empty_to_null(col("player.player_name")),
        "jersey_number": col("player.jersey_number"),
        "first_position": empty_to_null(get("player.positions", 0)["position"]),
    }
    return players.withColumns(columns).drop("record", "player")


def conform_to_schema(
    df: DataFrame, table: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the table's columns in schema order, then append ``keep``. Empty strings and NaN become null."""
    cast_exprs = (
        (
            f"nullif(string({name}), '') AS {name}"
            if dtype == "string"
            else f"try_cast({name} AS {dtype}) AS {name}"
        )
        for name, dtype in table.types.items()
    )
    return df.selectExpr(*cast_exprs, *keep)


def split_event_tables(
    events: DataFrame, keep: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Split the output of ``flatten_events`` into the events, shots and passes tables."""
    return {
        EVENTS.name: conform_to_schema(events, EVENTS, keep),
        SHOTS.name: conform_to_schema(events.filter("is_shot"), SHOTS, keep),
        PASSES.name: conform_to_schema(events.filter("is_pass"), PASSES, keep),
    }
