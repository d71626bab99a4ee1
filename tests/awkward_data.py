"""Random input datasets sampled from small pools of edge-case values to produce many nulls, ties and duplicates.

All names and malformed files here are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import date, timedelta

from matchlake.schemas import TABLES
from tests.support import KICK_OFF

LARGE_ID = 5_000_000_000
MATCH_IDS = [LARGE_ID, LARGE_ID + 1, LARGE_ID + 2, LARGE_ID + 3, 7, 3000]
TEAMS = [
    "Alba",
    "Alba",
    "Alba",
    "Borea",
    "Borea",
    "Borea",
    "alba",
    "Alba ",
    'Cörva, "the Crows"',
    "",
    None,
]
PLAYER_IDS = [1, 1, 2, 2, 3, 4, LARGE_ID + 9, None]
NAMES = [
    "Ana",
    "Ana",
    "Ben",
    "Ben",
    "Tavrik Quillmere",
    "NA",
    "\U0001f600",
    "\uff5e",
    None,
]
EVENT_TYPES = [
    *["Pass"] * 5,
    *["Pressure", "Ball Recovery", "Shot"] * 3,
    "Carry",
    "Dribble",
    "pressure",
    "Shot ",
    "Ball Receipt*",
    "",
    None,
]
SHOT_OUTCOMES = ["Goal", "Goal", "Saved", "Saved to Post", "Blocked", "goal", "", None]
PASS_OUTCOMES = [None, None, None, None, "Incomplete", ""]
XG_VALUES = [
    0.0,
    0.005,
    0.02,
    0.1,
    0.105,
    0.333333333333,
    0.76,
    0.9,
    1.0,
    1.5,
    -0.125,
    None,
]
LENGTHS = [0.0, 4.05, 12.5, 25.0, 25.000000000001, 31.3, 70.0, None]
ANGLES = [0.0, 0.31, -0.77, 1.5708, 3.1416, None]
X_COORDINATES = [
    0.0,
    9.999999999999,
    10.0,
    60.0,
    87.3,
    108.0,
    119.9,
    120.0,
    120.1,
    -0.5,
    None,
]
Y_COORDINATES = [0.0, 18.2, 40.0, 40.0, 70.0, 80.0, 80.5, None]
FLAGS = [True, False, False, None]
CLOCKS = [
    f"00:00:{second:02d}.{millis}"
    for second in (0, 3, 5, 8, 10, 15)
    for millis in ("000", "001")
]


class _RandomDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sparse(self, fields: dict) -> dict:
        """Return a copy of the fields, dropping each with 10% probability."""
        return {
            key: value for key, value in fields.items() if self.random.random() > 0.1
        }

    def match(self, match_id: int) -> dict:
        pick = self.pick
        return {
            "match_id": match_id,
            "match_date": pick(
                [
                    date(2022, 5, 1),
                    date(2022, 5, 1),
                    date(2023, 6, 30),
                    date(2023, 7, 1),
                    date(2024, 2, 29),
                    None,
                ]
            ),
            "home_team": pick(TEAMS),
            "away_team": pick(TEAMS),
            "home_score": pick([0, 0, 1, 1, 2, 3, None]),
            "away_score": pick([0, 0, 1, 1, 2, 3, None]),
            "competition": pick(["Cup", "Cup", "League", None]),
            "season": pick(["2023", "2023", "2022/2023", None]),
        }

    def actor(self) -> dict:
        pick = self.pick
        frequent_player = {
            "team": "Alba",
            "player_id": pick([1, 2]),
            "player_name": "Ana",
        }
        random_player = {
            "team": pick(TEAMS),
            "player_id": pick(PLAYER_IDS),
            "player_name": pick(NAMES),
        }
        return {
            "match_id": pick([*MATCH_IDS, LARGE_ID, LARGE_ID, 99, None]),
            "match_minute": pick([0, 1, 45, 46, 90, None]),
            **pick([frequent_player, random_player, random_player]),
        }

    def event(self, event_id: str) -> dict:
        pick = self.pick
        return {
            "event_id": event_id,
            **self.actor(),
            "event_index": pick(
                [*range(-1, 40), 64, 65, 2**31 - 1, 2**31 - 3, -(2**31), None]
            ),
            "match_period": pick([1, 1, 1, 1, 2, 2, 5, None]),
            "clock": pick(
                [*CLOCKS, "00:00:05.000\n", "0:00:01.000", "99:99:99.999", None]
            ),
            "match_second": pick([0, 30, None]),
            "event_type": pick(EVENT_TYPES),
            "location_x": pick(X_COORDINATES),
            "location_y": pick(Y_COORDINATES),
            "outcome": pick(["Complete", "Incomplete", None]),
        }

    def shot(self, event: dict) -> dict:
        pick = self.pick
        details = {
            "xg": pick(XG_VALUES),
            "shot_outcome": pick(SHOT_OUTCOMES),
            "shot_technique": pick(["Normal", "Lob", None]),
            "shot_body_part": pick(["Head", "Left Foot", None]),
        }
        return {**event, **pick([{}, {}, self.actor()]), **details}

    def pass_(self, event: dict) -> dict:
        pick = self.pick
        details = {
            "pass_length": pick(LENGTHS),
            "pass_angle": pick(ANGLES),
            "pass_recipient": pick(NAMES),
            "pass_outcome": pick(PASS_OUTCOMES),
            "pass_through_ball": pick(FLAGS),
            "pass_switch": pick(FLAGS),
        }
        return {**event, **pick([{}, {}, self.actor()]), **details}

    def listing(self, match_id: int, player_id: int) -> dict:
        position = self.pick(["Back", "Back", "Wing", None])
        return {
            **self.actor(),
            "match_id": match_id,
            "player_id": player_id,
            "jersey_number": 9,
            "first_position": position,
        }

    def message(self, event_id: str, revision: int) -> dict:
        pick = self.pick
        occurred_at = KICK_OFF + timedelta(
            seconds=10 * self.random.randrange(130), microseconds=pick([0, 0, 0, 1])
        )
        delay = timedelta(
            seconds=pick([0, 1, 1, 2.5, 30, 30, 599, 600, 600.000001, 7200, -1])
        )
        shot = {"xg": pick(XG_VALUES), "outcome": pick(SHOT_OUTCOMES)}
        pass_ = {
            "yards": pick(LENGTHS),
            "outcome": pick(PASS_OUTCOMES),
            "technique": pick(["Through Ball", None]),
            "is_switch": pick(FLAGS),
        }
        return {
            **self.event(event_id),
            "revision": revision,
            "occurred_at": pick([occurred_at] * 15 + [None]),
            "sent_at": occurred_at + delay,
            "coords": pick([[1.5, 2.5], [1.5], [], [None, 3.0], None]),
            "shot_detail": pick([shot, shot, shot, {}, None]),
            "pass_detail": pick([pass_, pass_, pass_, {}, None]),
        }

    def named(self, names: list) -> dict | None:
        return self.pick([{"name": self.pick(names)}] * 8 + [{}, None])

    def match_json(self) -> dict:
        match = self.match(self.pick([*MATCH_IDS, 8, 12345, None]))
        return self.sparse(
            {
                **match,
                "match_date": self.pick(
                    [
                        "2022-05-01",
                        "2024-02-29",
                        "2023-02-29",
                        "2023-7-1",
                        "2023-07-01T10:00",
                        "",
                        None,
                    ]
                ),
                **{
                    key: {f"{key}_name": match[key]}
                    for key in ("home_team", "away_team", "competition", "season")
                },
                "referee": {"name": "Zed"},
            }
        )

    def event_json(self) -> dict:
        pick, named = self.pick, self.named
        payloads = [
            {"outcome": named(["Won", ""])},
            {"outcome": "Won"},
            '{"outcome": {"name": "Won"}}',
            [1],
            None,
        ]
        shot = {
            "xg": pick([*XG_VALUES, 1e-7]),
            "outcome": named(SHOT_OUTCOMES),
            "technique": named(["Lob"]),
            "body_part": named(["Head", ""]),
        }
        pass_ = {
            "length": pick([*LENGTHS, 12]),
            "angle": pick(ANGLES),
            "switch": pick(FLAGS),
            "recipient": named(NAMES),
            "outcome": named(PASS_OUTCOMES),
            "technique": named(["Through Ball", "through ball"]),
        }
        return self.sparse(
            {
                "id": pick([f"j{self.random.randrange(400)}"] * 6 + ["twin", "", None]),
                "index": pick([1, 2, None]),
                "period": pick([1, 1, 2, 4, 5, 0, None]),
                "timestamp": pick(["00:00:01.000", ""]),
                "minute": pick([0, 30, 60, 60, 90, -5, None]),
                "second": 0,
                "type": named(
                    [
                        *EVENT_TYPES,
                        *["Substitution", "Starting XI", "Foul Won", "50/50"] * 2,
                    ]
                ),
                "team": named(TEAMS),
                "player": pick(
                    [
                        {
                            "id": pick(PLAYER_IDS),
                            "name": pick([*NAMES, "", " two\nlines "]),
                        }
                    ]
                    * 5
                    + [None]
                ),
                "location": pick(
                    [[60.5, 40], [60.5, 40.25, 1], [7.0], [], [None, 2.0], None]
                ),
                "shot": pick([self.sparse(shot)] * 4 + [{}, None]),
                "pass": pick([self.sparse(pass_)] * 4 + [{}, None]),
                "substitution": {"replacement": {"id": pick(PLAYER_IDS)}},
                "tactics": pick(
                    [
                        {
                            "lineup": [
                                {"player": {"id": pick(PLAYER_IDS)}},
                                {"player": None},
                                {},
                            ]
                        },
                        {"lineup": None},
                    ]
                ),
                **{
                    key: pick(payloads)
                    for key in ("foul_won", "50/50", "ball_receipt", "Dribble", "shot_")
                },
            }
        )

    def sheet_json(self) -> dict:
        pick = self.pick

        def make_player() -> dict:
            positions = pick(
                [
                    [{"position": "Back"}, {"position": "Wing"}],
                    [{}, {"position": "Wing"}],
                    [{"position": ""}],
                    [],
                    None,
                ]
            )
            return self.sparse(
                {
                    "player_id": pick(PLAYER_IDS),
                    "player_name": pick([*NAMES, ""]),
                    "jersey_number": 9,
                    "positions": positions,
                }
            )

        return self.sparse(
            {
                "team_name": pick(TEAMS),
                "lineup": pick([[make_player() for _ in range(5)]] * 4 + [[], None]),
            }
        )

    def log(self, paths: list[str], make_record, records_per_file: int) -> list[dict]:
        """Generate 40 file deliveries in random order, mixing valid, duplicate, malformed and misnamed files."""
        first_text_by_path, records = {}, []
        for delivery_id in self.random.sample(range(LARGE_ID, LARGE_ID + 1000), 40):
            path = self.pick(paths)
            text = json.dumps(
                [make_record() for _ in range(records_per_file)],
                indent=self.pick([2, None]),
                ensure_ascii=self.pick([True, False]),
            )
            malformed_text = self.pick(
                [
                    text[:-9],
                    text + " x",
                    text + "]",
                    "",
                    " \n",
                    None,
                    '{"message": "Not Found"}',
                    "null",
                    '"[]"',
                    "[]",
                ]
            )
            invalid_path = self.pick(
                [
                    path + ".tmp",
                    path.upper(),
                    "/" + path,
                    path + "\n",
                    path.replace(".json", "0" * 18 + ".json"),
                ]
            )
            records.append(
                {
                    "delivery_id": delivery_id,
                    "file_path": self.pick([path] * 6 + [invalid_path]),
                    "landed_at": KICK_OFF + timedelta(hours=self.random.randrange(50)),
                    "json_text": self.pick(
                        [
                            text,
                            text,
                            first_text_by_path.setdefault(path, text),
                            malformed_text,
                            malformed_text,
                        ]
                    ),
                }
            )
        return records

    def export(self, batch_id: int) -> list[dict]:
        """Generate a valid CSV export, then inject up to two record-level faults and at most one file-level fault."""
        events = [
            {**self.event(f"c{i}"), "match_id": self.pick([7, 7, None])}
            for i in range(6)
        ]
        tables = {
            "matches": [self.match(7)],
            "players": [self.listing(7, player_id) for player_id in (1, LARGE_ID)],
            "events": events,
            "shots": self.pick([[self.shot(events[0]) | {"match_id": 7}], []]),
            "passes": [
                self.pass_(event) | {"match_id": self.pick([7, "7.0", "+07"])}
                for event in events[1:5]
            ],
            "lineups": [self.listing(7, player_id) for player_id in (1, 2)],
        }
        faults = [
            {"match_id": None},
            {"match_id": 8},
            {"match_id": "7.5"},
            {"event_id": "c1"},
            {"event_id": "c1 "},
            {"event_id": None},
            {"player_id": "1.0"},
        ]
        faults += [
            {"match_minute": "45+2"},
            {"match_minute": 2**31},
            {"pass_switch": "true"},
            {"pass_length": " 1"},
            {"match_date": "2023-02-30"},
        ]
        for _ in range(self.pick([0, 1, 1, 2])):
            for record in tables[self.pick([*tables, "passes"])][-1:]:
                record.update(self.pick(faults))
        files = {
            f"{name}.csv": csv_lines(name, records) for name, records in tables.items()
        }
        target_file = self.pick(list(files))
        random_value = self.random.random()
        if random_value < 0.1:
            files[target_file.upper()] = files.pop(target_file)
        elif random_value < 0.25:
            files[target_file].append(
                self.pick(
                    [
                        files[target_file][-1] + ",",
                        '9,Ana,"Cörva, ',
                        "",
                        '9,"Ana"x,Alba',
                    ]
                )
            )
        return make_staged_lines(batch_id, files)


def csv_lines(table_name: str, records: list[dict]) -> list[str]:
    """Serialize a table's records as CSV lines, starting with the header."""
    columns, lines = TABLES[table_name].columns, []
    for fields in [
        columns,
        *([record.get(column) for column in columns] for record in records),
    ]:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    return lines


def make_staged_lines(batch_id: int, files: dict[str, list[str]]) -> list[dict]:
    return [
        {"batch_id": batch_id, "file_name": name, "line_no": line_no, "csv_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def build_datasets(seed: int) -> dict[str, list[dict]]:
    """Generate all input datasets. Only their keys are guaranteed to be valid."""
    generator = _RandomDataGenerator(seed)
    events = [generator.event(f"e{i}") for i in range(1500)]
    events_with_orphans = events + [generator.event(f"lost{i}") for i in range(30)]
    match_ids = [*MATCH_IDS, *range(100, 130)]
    event_revisions = [
        (f"e{i}", revision)
        for i in range(1200, 2000)
        for revision in generator.pick([[0], [0], [0, 1], [0, 2], [1, 3]])
    ]
    messages = [
        generator.message(*event_revision) for event_revision in event_revisions
    ]
    file_ids = [*MATCH_IDS[1:], "007", 99]
    return {
        "match_results": [
            generator.match(LARGE_ID) | {"home_team": "Alba", "away_team": "Borea"},
            *map(generator.match, match_ids[1:]),
        ],
        "match_events": events,
        "shots": [
            generator.shot(event)
            for event in events_with_orphans[20:]
            if event["event_type"] in ("Shot", "Dribble")
        ],
        "passes": [
            generator.pass_(event)
            for event in events_with_orphans[20:]
            if event["event_type"] in ("Pass", "Dribble", None)
        ],
        "lineups": [
            generator.listing(match_id, player_id)
            for match_id in [*match_ids, 99]
            for player_id in (1, 2, 3, 5)
        ],
        "live_events": generator.random.sample(messages, len(messages))
        + generator.random.choices(messages[:100], k=150),
        "match_files": generator.log(
            [f"matches/{path}.json" for path in ("43/3", "43/12", "043/3", "9/3")],
            generator.match_json,
            4,
        ),
        "event_files": generator.log(
            [f"events/{match_id}.json" for match_id in file_ids],
            generator.event_json,
            60,
        ),
        "lineup_files": generator.log(
            [f"lineups/{match_id}.json" for match_id in file_ids] + ["events/7.json"],
            generator.sheet_json,
            2,
        ),
        "staged_lines": [
            line
            for batch_id in range(40)
            for line in generator.export(LARGE_ID + 300 * batch_id)
        ],
    }
