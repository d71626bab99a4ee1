"""Tests that compare season simulations with exact probabilities for a league small enough to enumerate."""

from collections import Counter
from itertools import product
from math import prod

import pytest

from matchlake.plans import analysis
from tests.support import rows, write_data

# (home team, away team, actual home goals, actual away goals, xG per home shot, xG per away shot)
LEAGUE = [
    ("Alba", "Borea", 0, 1, [0.7, 0.4], [0.1]),
    ("Borea", "Corva", 2, 2, [0.3], [0.5, 0.5]),
    ("Corva", "Alba", 1, 0, [0.2], [1.0, 0.25]),
    ("Alba", "Dune", 0, 0, [], []),
]


def standings(scores: list[tuple[int, int]]) -> dict[str, int]:
    points = Counter()
    for (home, away, *_), (home_goals, away_goals) in zip(LEAGUE, scores):
        points[home] += 3 * (home_goals > away_goals) + (home_goals == away_goals)
        points[away] += 3 * (home_goals < away_goals) + (home_goals == away_goals)
    return {
        team: 1 + sum(other > team_points for other in points.values())
        for team, team_points in points.items()
    }


def goal_probabilities(shot_xgs: list[float]) -> list[tuple[int, float]]:
    outcomes = product([0, 1], repeat=len(shot_xgs))
    return [
        (
            sum(goals),
            prod(xg if is_goal else 1 - xg for xg, is_goal in zip(shot_xgs, goals)),
        )
        for goals in outcomes
    ]


def test_simulation_approximates_exact_probabilities_regardless_of_batch_size(
    spark, tmp_path, monkeypatch, hot_groups
):
    actual_ranks = standings([game[2:4] for game in LEAGUE])
    exact_probs = Counter()
    for scenario in product(
        *(goal_probabilities(shot_xgs) for game in LEAGUE for shot_xgs in game[4:])
    ):
        goals, probs = zip(*scenario)
        for team, rank in standings(list(zip(goals[::2], goals[1::2]))).items():
            for metric, occurred in enumerate(
                [rank == 1, rank < actual_ranks[team], rank > actual_ranks[team]]
            ):
                exact_probs[team, metric] += occurred * prod(probs)

    columns = ["home_team", "away_team", "home_score", "away_score"]
    matches = [dict(zip(columns, game), match_id=-i) for i, game in enumerate(LEAGUE)]
    shot_rows = [
        (-i, game[side], xg)
        for i, game in enumerate(LEAGUE)
        for side in (0, 1)
        for xg in game[4 + side]
    ]
    shots = [
        dict(zip(["match_id", "team", "xg"], shot), event_id=str(i))
        for i, shot in enumerate(shot_rows)
    ]
    data_dir = write_data(tmp_path, match_results=matches, shots=shots)
    simulated = sorted(
        rows(analysis.season_simulation(spark, data_dir).drop("competition", "season"))
    )
    expected_standings = [
        ("Alba", 3, 1, 3),
        ("Borea", 2, 4, 1),
        ("Corva", 2, 4, 1),
        ("Dune", 1, 1, 3),
    ]
    assert [row[:4] for row in simulated] == expected_standings
    simulated_probs = {
        (row[0], metric): prob
        for row in simulated
        for metric, prob in enumerate(row[4:])
    }
    assert simulated_probs == pytest.approx(dict(exact_probs), abs=0.02)

    monkeypatch.setattr("matchlake.operators.replays.CELLS_PER_RUN", 6_000)
    assert (
        sorted(
            rows(
                analysis.season_simulation(spark, data_dir).drop(
                    "competition", "season"
                )
            )
        )
        == simulated
    )
