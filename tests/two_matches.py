"""Synthetic tournament data with two matches and 22 events, small enough to calculate every KPI by hand."""

import json

from tests.support import deliveries

_NAMES = {1: "Ana", 2: "Ben", 3: "Cy", 4: "Dee", 5: "Eli"}


def named(name: str) -> dict:
    return {"name": name}


def listing(
    match_id: int,
    match_date: str,
    home_team: str,
    away_team: str,
    home_score: int,
    away_score: int,
) -> dict:
    return {
        "match_id": match_id,
        "match_date": match_date,
        "home_team": {"home_team_name": home_team},
        "away_team": {"away_team_name": away_team},
        "home_score": home_score,
        "away_score": away_score,
        "competition": {"competition_name": "Test Cup"},
        "season": {"season_name": "2018"},
    }


def event(
    match_id: int,
    index: int,
    event_type: str,
    team: str,
    player_id: int | None,
    extra: dict | None = None,
) -> dict:
    player_fields = (
        {"player": {"id": player_id, "name": _NAMES[player_id]}} if player_id else {}
    )
    time_fields = {
        "period": 1,
        "minute": index,
        "second": 0,
        "timestamp": f"00:{index:02d}:00.000",
    }
    base_fields = {
        "id": f"{match_id}-{index}",
        "index": index,
        "type": named(event_type),
        "team": named(team),
    }
    return {
        **base_fields,
        **time_fields,
        **player_fields,
        "location": [60.0, 40.0],
        **(extra or {}),
    }


MATCHES = [
    listing(1001, "2018-06-14", "Alba", "Borea", 1, 1),
    listing(1002, "2018-06-19", "Borea", "Corva", 0, 0),
]

FIRST_MATCH = [
    event(1001, 1, "Half Start", "Alba", None, {"location": None}),
    event(
        1001,
        2,
        "Pass",
        "Alba",
        1,
        {"pass": {"length": 25.0, "recipient": named("Ben")}},
    ),
    event(
        1001,
        3,
        "Pass",
        "Alba",
        2,
        {
            "pass": {
                "length": 25.1,
                "recipient": named("Ana"),
                "technique": named("Through Ball"),
            }
        },
    ),
    event(
        1001, 4, "Shot", "Alba", 1, {"shot": {"xg": 0.105, "outcome": named("Goal")}}
    ),
    event(1001, 5, "Pressure", "Borea", 3),
    event(1001, 6, "Pressure", "Borea", 3),
    event(1001, 7, "Pressure", "Alba", 2),
    event(
        1001,
        8,
        "Pass",
        "Alba",
        2,
        {"pass": {"length": 40.0, "switch": True, "outcome": named("Incomplete")}},
    ),
    event(1001, 9, "Dribble", "Borea", 3, {"dribble": {"outcome": named("Complete")}}),
    event(
        1001,
        10,
        "Ball Receipt*",
        "Borea",
        3,
        {"ball_receipt": {"outcome": named("Incomplete")}},
    ),
    event(1001, 11, "Ball Recovery", "Borea", 3),
    event(
        1001, 12, "Shot", "Borea", 3, {"shot": {"xg": 0.76, "outcome": named("Goal")}}
    ),
    event(
        1001, 13, "Shot", "Alba", 1, {"shot": {"xg": 0.02, "outcome": named("Blocked")}}
    ),
]

SECOND_MATCH = [
    event(1002, 1, "Pressure", "Borea", 3),
    event(1002, 2, "Ball Recovery", "Borea", 3),
    event(1002, 3, "Ball Recovery", "Borea", 3),
    event(1002, 4, "Pressure", "Corva", 5),
    event(1002, 20, "Ball Recovery", "Corva", 5),
    event(
        1002,
        21,
        "Shot",
        "Borea",
        4,
        {"location": [100.0], "shot": {"outcome": named("Saved")}},
    ),
    event(1002, 22, "Shot", "Corva", 5, {"location": []}),
    event(1002, 23, "Duel", "Corva", 5, {"duel": {"outcome": "Won"}}),
    event(
        1002,
        24,
        "Shot",
        "Borea",
        3,
        {"period": 5, "shot": {"xg": 0.76, "outcome": named("Goal")}},
    ),
]

FIRST_LINEUPS = [
    {
        "team_name": "Alba",
        "lineup": [
            {
                "player_id": 1,
                "player_name": "Ana",
                "jersey_number": 9,
                "positions": [{"position": "Forward"}, {"position": "Wing"}],
            },
            {"player_id": 2, "player_name": "Ben", "jersey_number": 8, "positions": []},
        ],
    },
    {"team_name": "Borea", "lineup": [{"player_id": 3, "player_name": "Cy"}]},
]

SECOND_LINEUPS = [
    {
        "team_name": "Borea",
        "lineup": [
            {
                "player_id": 4,
                "player_name": "Dee",
                "jersey_number": 11,
                "positions": [{}],
            }
        ],
    },
    {"team_name": "Corva"},
]


def log(files: dict[str, list], first_id: int = 1) -> list[dict]:
    """Build a delivery log of valid JSON files."""
    return deliveries(
        *(
            (path, json.dumps(content, indent=2, ensure_ascii=False))
            for path, content in files.items()
        ),
        first_id=first_id,
    )


LOGS = {
    "match_files": log({"matches/43/3.json": MATCHES}),
    "event_files": log(
        {"events/1001.json": FIRST_MATCH, "events/1002.json": SECOND_MATCH}
    ),
    "lineup_files": log(
        {"lineups/1001.json": FIRST_LINEUPS, "lineups/1002.json": SECOND_LINEUPS}
    ),
}
