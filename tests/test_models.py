"""Tests for the ML models: holdout performance, label leakage, and degenerate input."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from matchlake.models import action_value, forecast, styles, xg
from matchlake.models.classifier import EVALUATION
from matchlake.plans import learning
from matchlake.sources.inputs import Inputs
from matchlake.sources.store import Store
from tests.support import assert_same_rows, make_df, read_records, rows

CUT_OFF = date(2023, 7, 1)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def log_loss(labels, probs) -> float:
    return -np.mean(np.log(np.where(labels, probs, 1 - probs)))


@pytest.mark.parametrize(
    "plan, gain, bias",
    [(learning.xg_model, 0.08, 0.04), (learning.pass_completion_model, 0.03, 0.02)],
)
def test_models_beat_baseline_on_holdout_matches(
    spark, large_sample_dir, store, plan, gain, bias
):
    scored = (
        plan(spark, large_sample_dir, store.root.uri)
        .toDF("event_id", "held_out", "outcome", "chance")
        .toPandas()
    )
    training = scored[~scored["held_out"]]
    holdout = scored[scored["held_out"]]
    loss = log_loss(holdout["outcome"], holdout["chance"])
    baseline_loss = log_loss(
        holdout["outcome"], (training["outcome"].sum() + 1) / (len(training) + 2)
    )
    assert loss <= (1 - gain) * baseline_loss
    assert holdout["chance"].mean() == pytest.approx(
        holdout["outcome"].mean(), abs=bias
    )
    assert list(store.current().notes[EVALUATION].values()) == pytest.approx(
        [len(holdout), loss, baseline_loss]
    )


@pytest.mark.parametrize("plan", [learning.xg_model, learning.pass_completion_model])
def test_edge_case_rows_get_valid_probabilities(spark, awkward_dir, plan):
    scored = rows(plan(spark, awkward_dir))
    assert scored and all(0 < prob < 1 for *_, prob in scored)


def test_holdout_labels_and_provider_xg_do_not_leak_into_model(
    spark, sample_dir, store
):
    shots_df = Inputs(spark, sample_dir).shots
    outcome = when(col("match_id") % 5 == 0, "Goal").otherwise(col("shot_outcome"))
    modified_df = shots_df.withColumns({"shot_outcome": outcome, "xg": lit(None)})
    expected, actual = (
        rows(xg.xg_model(df, store), "event_id", "model_xg")
        for df in (shots_df, modified_df)
    )
    assert_same_rows(actual, expected, tolerance=1e-9)


def test_saved_model_scores_new_shots_with_unseen_categories(spark, sample_dir, store):
    xg.xg_model(Inputs(spark, sample_dir).shots, store)
    shots = [
        {
            "event_id": name,
            "location_x": x,
            "location_y": 41.0,
            "shot_technique": "Rabona",
        }
        for name, x in [("near", 116.0), ("far", 85.0)]
    ]
    probs = dict(
        rows(xg.with_model_xg(make_df(spark, "shots", shots), store.current()))
    )
    assert probs["near"] > 3 * probs["far"]


def test_xg_falls_back_to_baseline_when_training_set_has_no_goals(spark, store):
    outcomes = [(1, "Saved"), (2, None), (3, "Post"), (5, "Goal")]
    shots = [
        {
            "event_id": str(match),
            "match_id": match,
            "location_x": 99.0,
            "location_y": 9.0,
            "shot_outcome": outcome,
        }
        for match, outcome in outcomes
    ]
    assert (
        rows(xg.xg_model(make_df(spark, "shots", shots), store), "model_xg")
        == [(1 / 5,)] * 4
    )


def test_xg_learns_rarest_category_of_high_cardinality_feature(spark, store):
    samples = [(f"T{i}", "Saved") for i in range(80) for _ in range(30)] + [
        ("Rare", "Goal")
    ] * 20
    common = {"match_id": 1, "location_x": 100.0, "location_y": 40.0}
    shots = [
        {"event_id": name, "shot_technique": name, "shot_outcome": outcome, **common}
        for name, outcome in samples
    ]
    probs = dict(
        rows(xg.xg_model(make_df(spark, "shots", shots), store), "event_id", "model_xg")
    )
    assert probs.pop("Rare") > 0.5 > max(probs.values())


def model_and_baseline_losses(train_labels, labels, probs) -> tuple[float, float]:
    """Return the three-class log loss of the model and of a baseline using smoothed training class frequencies."""
    class_priors = (np.bincount(train_labels, minlength=3) + 1) / (
        len(train_labels) + 3
    )
    true_class_probs = np.array(probs)[np.arange(len(labels)), list(labels)]
    return -np.log(true_class_probs).mean(), -np.log(class_priors[list(labels)]).mean()


def gain_over_baseline(store, train_labels, labels, probs) -> float:
    """Check the stored evaluation against recomputed losses and return the relative reduction in log loss."""
    loss, baseline_loss = model_and_baseline_losses(train_labels, labels, probs)
    assert list(store.current().notes[EVALUATION].values()) == pytest.approx(
        [len(labels), loss, baseline_loss]
    )
    return 1 - loss / baseline_loss


def forecast_gain(store, matches: list[dict], forecasts_df) -> float:
    required_cols = ["match_date", "home_team", "away_team", "home_score", "away_score"]
    valid = [
        [match[c] for c in required_cols]
        for match in matches
        if all(match[c] is not None for c in required_cols)
    ]
    train_labels = [
        1 - np.sign(home_score - away_score)
        for day, home, away, home_score, away_score in valid
        if day < CUT_OFF and home != away
    ]
    played = rows(forecasts_df.dropna())
    labels = [forecast.OUTCOMES.index(row[1]) for row in played]
    return gain_over_baseline(store, train_labels, labels, [row[2:] for row in played])


def test_forecasts_use_only_data_before_cutoff(spark, large_sample_dir, store):
    inputs = Inputs(spark, large_sample_dir)
    prediction_cols = ["match_id", "p_home", "p_draw", "p_away"]
    forecasts_df = forecast.match_result_forecast(
        inputs.matches, inputs.shots, store, CUT_OFF
    )
    expected = rows(forecasts_df, *prediction_cols)
    assert (
        forecast_gain(
            store, read_records(large_sample_dir, "match_results"), forecasts_df
        )
        > 0
    )
    assert all(min(row[1:]) > 0 and math.isclose(sum(row[1:]), 1) for row in expected)
    is_before_cutoff = col("match_date") < CUT_OFF
    masked_matches_df = inputs.matches.withColumn(
        "home_score", when(is_before_cutoff, col("home_score"))
    )
    train_shots_df = inputs.shots.join(
        inputs.matches.where(is_before_cutoff), "match_id", "left_semi"
    )
    actual_df = forecast.match_result_forecast(
        masked_matches_df, train_shots_df, store, CUT_OFF
    )
    assert_same_rows(rows(actual_df, *prediction_cols), expected, tolerance=1e-9)


def test_forecasts_beat_baseline_on_simulated_league(spark, store):
    rng = np.random.default_rng(8)
    strength = rng.normal(0, 0.25, size=60)
    matches = []
    for match_id in range(2400):
        home, away = rng.choice(60, size=2, replace=False)
        advantage = strength[home] - strength[away] + 0.1
        scores = dict(
            zip(
                ["home_score", "away_score"],
                rng.poisson(1.3 * np.exp([advantage, -advantage])).tolist(),
            )
        )
        day = date(2022 + 2 * (match_id % 2), 1, 1)
        matches.append(
            {
                "match_id": match_id,
                "match_date": day,
                "home_team": f"T{home}",
                "away_team": f"T{away}",
                **scores,
            }
        )
    matches_df = make_df(spark, "match_results", matches)
    forecasts_df = forecast.match_result_forecast(
        matches_df, make_df(spark, "shots", []), store, CUT_OFF
    )
    assert forecast_gain(store, matches, forecasts_df) > 0.05


def test_forecast_is_uniform_without_training_matches(spark, store):
    match = {
        "match_id": 1,
        "match_date": CUT_OFF,
        "home_team": "Alba",
        "away_team": "Borea",
    }
    result_df = forecast.match_result_forecast(
        make_df(spark, "match_results", [match]),
        make_df(spark, "shots", []),
        store,
        CUT_OFF,
    )
    assert rows(result_df) == [(1, None, 1 / 3, 1 / 3, 1 / 3)]


def style_vectors(events) -> dict[int, np.ndarray]:
    player_features = defaultdict(list)
    for event in events:
        x, y = event["location_x"], event["location_y"]
        if None not in (event["player_id"], x, y) and 0 <= x <= 120 and 0 <= y <= 80:
            one_hot = [
                event["event_type"] == event_type
                for event_type in ("Pass", "Carry", "Pressure", "Shot")
            ]
            player_features[event["player_id"]].append([*one_hot, float(x), float(y)])
    means = {
        player: np.mean(features, axis=0)
        for player, features in player_features.items()
        if len(features) >= 50
    }
    matrix = np.array(list(means.values()))
    return dict(
        zip(
            means,
            (matrix - matrix.mean(axis=0))
            / np.where(matrix.std(axis=0) > 1e-12, matrix.std(axis=0), np.inf),
        )
    )


def test_style_clusters_are_compact_and_converged(spark, sample_dir, store):
    vectors = style_vectors(read_records(sample_dir, "match_events"))
    result = learning.player_style_clusters(
        spark, sample_dir, store.root.uri
    ).toPandas()
    points = np.array([vectors.pop(player) for player in result["player_id"]])
    assert not vectors and set(result["cluster"]) == set(range(6))
    centroids = np.array(
        [points[result["cluster"] == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        result["distance"],
        distances[np.arange(len(points)), result["cluster"]],
        atol=1e-9,
    )
    assert np.mean(distances.argmin(axis=1) == result["cluster"]) >= 0.95
    assert (result["distance"] ** 2).sum() <= 0.55 * (points**2).sum()
    metadata = store.current().notes
    assert (
        np.allclose(metadata["centres"], centroids)
        and list(metadata["scaling"]) == styles.FEATURES
    )


@pytest.mark.parametrize(
    "places, clusters",
    [([10], 1), ([10, 10, 30, 50], 3), ([10] * 40 + [11, 12, 13, 14, 119], 6)],
)
def test_creates_one_cluster_per_distinct_style_vector(spark, store, places, clusters):
    events = [
        {
            "event_id": f"{player}-{i}",
            "player_id": player,
            "event_type": "Pass",
            "location_x": x + 0.1,
            "location_y": 0.7,
        }
        for player, x in enumerate(places)
        for i in range(50 + player)
    ]
    result = rows(
        styles.player_style_clusters(make_df(spark, "match_events", events), store)
    )
    assert {cluster for _, _, cluster, _ in result} == set(range(clusters))
    assert (
        len({(places[player], cluster) for player, _, cluster, _ in result}) == clusters
    )
    assert all(distance < 1e-9 for *_, distance in result)


def test_similar_players_match_brute_force_nearest_neighbours(spark, sample_dir):
    vectors = style_vectors(read_records(sample_dir, "match_events"))
    expected = []
    for player, query in vectors.items():
        neighbours = sorted(
            (float(np.linalg.norm(vector - query)), other)
            for other, vector in vectors.items()
            if other != player
        )
        expected += [
            (player, rank, other, distance)
            for rank, (distance, other) in enumerate(neighbours[:5], start=1)
        ]
    assert_same_rows(
        rows(learning.similar_players(spark, sample_dir)), expected, tolerance=1e-9
    )


def test_game_states_clamp_end_location_and_label_first_goal_within_horizon(spark):
    actions = [
        ("Alba", "Pass", 1),
        ("Borea", "Pass", 1),
        ("Alba", "Carry", 1),
        ("Alba", "Shot", 1),
        ("Borea", "Pass", 1),
        ("Alba", "Shot", 2),
    ]
    events = [
        {
            "event_id": str(index),
            "match_id": 1,
            "event_index": index,
            "match_period": period,
            "team": team,
            "event_type": event_type,
            "location_x": 30.0 * index,
            "location_y": 40.0,
        }
        for index, (team, event_type, period) in enumerate(actions)
    ]
    goals_df = make_df(
        spark,
        "shots",
        [{"event_id": event_id, "shot_outcome": "Goal"} for event_id in "35"],
    )
    states_df = action_value.game_states(
        make_df(spark, "match_events", events),
        goals_df,
        make_df(spark, "passes", []),
        horizon=3,
    )
    assert rows(states_df.orderBy("event_index"), "label", "end_x") == [
        (0, 0.0),
        (2, 30.0),
        (1, 90.0),
        (1, 90.0),
        (0, 120.0),
        (1, 120.0),
    ]


def test_action_values_correlate_with_goals_scored(spark, sample_dir, store):
    ranking = learning.action_value_model(spark, sample_dir, store.root.uri).toPandas()
    assert (
        ranking["place"].tolist() == list(range(1, len(ranking) + 1))
        and ranking["total_value"].is_monotonic_decreasing
    )
    inputs = Inputs(spark, sample_dir)
    states_df = action_value.with_goal_probabilities(
        action_value.game_states(inputs.events, inputs.shots, inputs.passes),
        store.current(),
    )

    def get_evaluation_inputs(actions: list) -> tuple:
        holdout = [
            (action.label, action.chances) for action in actions if action.held_out
        ]
        return [action.label for action in actions if not action.held_out], *zip(
            *holdout
        )

    actions = states_df.collect()
    loss, baseline_loss = model_and_baseline_losses(*get_evaluation_inputs(actions))
    assert 1 - loss / baseline_loss > 0.05
    non_goal_actions = [
        action
        for action in actions
        if not (action.event_type == "Shot" and action.succeeded)
    ]
    assert (
        0
        < gain_over_baseline(store, *get_evaluation_inputs(non_goal_actions))
        < 1 - loss / baseline_loss
    )
    goals = defaultdict(int)
    for shot in read_records(sample_dir, "shots"):
        goals[shot["player_id"], shot["player_name"], shot["team"]] += (
            shot["shot_outcome"] == "Goal"
        )
    goal_counts = [
        goals[player]
        for player in zip(ranking["player_id"], ranking["player_name"], ranking["team"])
    ]
    assert np.corrcoef(goal_counts, ranking["total_value"])[0, 1] > 0.5
