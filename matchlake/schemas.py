"""The data model: schemas and keys of the six warehouse tables, and schemas of the raw inputs."""

from dataclasses import dataclass, field

# Measures are exact decimals, so that sums round the same way regardless of partitioning.
DECIMAL = "decimal(20,12)"


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. ``parents`` maps each foreign key column to the table it references."""

    name: str
    entity: str
    comment: str
    types: dict[str, str]
    key: tuple[str, ...]
    parents: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def count_name(self) -> str:
        """The name used for this table's row count in reports."""
        return f"{self.entity}_rows"

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers and ``CREATE TABLE``."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())


MATCHES = Table(
    name="matches",
    entity="match",
    comment="Fixtures with their final scores, which include own goals and exclude shoot-outs.",
    types={
        "match_id": "bigint",
        "match_date": "date",
        "home_team": "string",
        "away_team": "string",
        "home_score": "int",
        "away_score": "int",
        "competition": "string",
        "season": "string",
    },
    key=("match_id",),
)

PLAYERS = Table(
    name="players",
    entity="player",
    comment="Everyone who has an event, under the name and team of the first one.",
    types={"player_id": "bigint", "player_name": "string", "team": "string"},
    key=("player_id",),
)

EVENTS = Table(
    name="events",
    entity="event",
    comment="Everything that happened on the pitch, ordered within a match by event_index.",
    types={
        "event_id": "string",
        "match_id": "bigint",
        "event_index": "int",
        "match_period": "int",
        "clock": "string",
        "match_minute": "int",
        "match_second": "int",
        "event_type": "string",
        "team": "string",
        "player_id": "bigint",
        "player_name": "string",
        "location_x": DECIMAL,
        "location_y": DECIMAL,
        "outcome": "string",
    },
    key=("event_id",),
    parents={"match_id": "matches"},
)

SHOTS = Table(
    name="shots",
    entity="shot",
    comment="The details of each attempt on goal, shoot-out kicks included.",
    types={
        "event_id": "string",
        "match_id": "bigint",
        "team": "string",
        "player_id": "bigint",
        "player_name": "string",
        "match_minute": "int",
        "location_x": DECIMAL,
        "location_y": DECIMAL,
        "xg": DECIMAL,
        "shot_outcome": "string",
        "shot_technique": "string",
        "shot_body_part": "string",
    },
    key=("event_id",),
    parents={"match_id": "matches", "event_id": "events"},
)

PASSES = Table(
    name="passes",
    entity="pass",
    comment="The details of each pass. A pass without an outcome reached its recipient.",
    types={
        "event_id": "string",
        "match_id": "bigint",
        "team": "string",
        "player_id": "bigint",
        "player_name": "string",
        "match_minute": "int",
        "pass_length": DECIMAL,
        "pass_angle": DECIMAL,
        "pass_recipient": "string",
        "pass_outcome": "string",
        "pass_through_ball": "boolean",
        "pass_switch": "boolean",
    },
    key=("event_id",),
    parents={"match_id": "matches", "event_id": "events"},
)

LINEUPS = Table(
    name="lineups",
    entity="lineup",
    comment="The team sheets. A player who stayed on the bench has no position.",
    types={
        "match_id": "bigint",
        "team": "string",
        "player_id": "bigint",
        "player_name": "string",
        "jersey_number": "int",
        "first_position": "string",
    },
    key=("match_id", "player_id"),
    parents={"match_id": "matches"},
)

# In dependency order: parent tables come before the tables that reference them.
TABLES = {
    table.name: table for table in (MATCHES, PLAYERS, EVENTS, SHOTS, PASSES, LINEUPS)
}

# The tables populated from an event file.
EVENT_TABLES = (EVENTS.name, SHOTS.name, PASSES.name)

# The KPIs group players by all three columns, so a transfer or a new spelling produces a separate row.
PLAYER_COLUMNS = ["player_id", "player_name", "team"]

# One row per delivered JSON file. For a given path, a higher delivery_id is a later delivery.
DELIVERY_LOG_SCHEMA = (
    "delivery_id bigint, file_path string, landed_at timestamp, json_text string"
)

# One row per line of a CSV export. Line 1 of each file is its header.
STAGED_LINES_SCHEMA = (
    "batch_id bigint, file_name string, line_no bigint, csv_text string"
)

# One row per message from a live match. A higher revision replaces an event in full.
LIVE_MESSAGES_SCHEMA = f"""
    event_id string, revision int, match_id bigint, occurred_at timestamp, sent_at timestamp,
    event_index int, match_period int, clock string, match_minute int, match_second int,
    event_type string, team string, player_id bigint, player_name string, coords array<{DECIMAL}>,
    shot_detail struct<xg: {DECIMAL}, outcome: string, technique: string, body_part: string>,
    pass_detail struct<yards: {DECIMAL}, angle: {DECIMAL}, recipient: string, outcome: string,
                       technique: string, is_switch: boolean>
"""
