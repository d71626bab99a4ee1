"""Edge cases of the analyses, each tested on a few rows with hand-calculated expected results."""

import math
from datetime import date

import pytest

from matchlake.plans import analysis, dashboard, kpis, warehouse
from matchlake.sources.store import Store
from tests.support import assert_same_rows, rows, settings, write_data
from tests.two_matches import event, log


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on the given datasets, generating a unique ``event_id`` for rows that lack one."""

    def run_plan(plan, **datasets):
        datasets_with_ids = {
            name: [
                {"event_id": f"{name}{index:03d}"} | record
                for index, record in enumerate(records)
            ]
            for name, records in datasets.items()
        }
        return plan(spark, write_data(tmp_path, **datasets_with_ids))

    return run_plan


def make_event(index: int, kind: str, team: str | None = "Alba", **fields) -> dict:
    base_fields = {
        "event_id": f"e{index}",
        "match_id": 1,
        "match_period": 1,
        "event_index": index,
    }
    return base_fields | {"event_type": kind, "team": team} | fields


def match(
    match_id: int, home: str | None, away: str | None, *score: int, **fields
) -> dict:
    base_fields = {
        "match_id": match_id,
        "match_date": date(2024, 1, match_id),
        "home_team": home,
        "away_team": away,
    }
    return base_fields | dict(zip(["home_score", "away_score"], score)) | fields


def test_possession_ends_on_shot_turnover_or_period_end_but_not_on_pressure(run):
    events = [
        make_event(1, "Pass"),
        make_event(2, "Pressure", "Borea"),
        make_event(3, "Shot"),
        make_event(4, "Ball Recovery"),
    ]
    events += [
        make_event(5, "Pass", "Borea"),
        make_event(6, "Carry", "Borea", match_period=2),
    ]
    assert sorted(
        rows(
            run(
                analysis.possession_sequences,
                match_events=events,
                shots=[events[2] | {"xg": 0.25}],
            )
        )
    ) == [
        (1, 1, "Alba", 1, 1, 3, 2, 1, True, 0.25),
        (1, 2, "Alba", 1, 4, 4, 1, 0, False, None),
        (1, 3, "Borea", 1, 5, 5, 1, 1, False, None),
        (1, 4, "Borea", 2, 6, 6, 1, 0, False, None),
    ]


def test_only_last_pass_counts_as_assist_and_can_assist_multiple_shots(run):
    pass_to_ana = {"pass_recipient": "Ana", "player_name": "Ben"}
    passes = [
        make_event(1, "Pass", **pass_to_ana),
        make_event(4, "Pass", "Borea"),
        make_event(6, "Pass", **pass_to_ana),
    ]
    shots = [
        make_event(index, "Shot", player_name="Ana", xg=0.125) for index in (2, 3, 5, 7)
    ]
    shots[1]["shot_outcome"], shots[3]["match_period"] = "Goal", 2
    assists_df = run(
        analysis.shot_assists, match_events=passes + shots, passes=passes, shots=shots
    )
    assert rows(assists_df) == [(None, "Ben", "Alba", 2, 1, 0.25)]


def test_minutes_played_account_for_substitutions_and_exclude_shootout(run):
    def make_substitution(minute: int, player_off: int, player_on: int) -> dict:
        return event(
            1,
            minute,
            "Substitution",
            "Alba",
            player_off,
            {"substitution": {"replacement": {"id": player_on}}},
        )

    events = [
        event(
            1,
            0,
            "Starting XI",
            "Alba",
            None,
            {"tactics": {"lineup": [{"player": {"id": 1}}]}},
        ),
        make_substitution(60, player_off=1, player_on=2),
        event(1, 70, "Shot", "Alba", 2, {"shot": {"xg": 0.25}}),
        make_substitution(90, player_off=2, player_on=3),
        event(1, 120, "Shot", "Alba", 3, {"period": 5, "shot": {"xg": 0.75}}),
    ]
    assert sorted(
        rows(run(analysis.player_per_90, event_files=log({"events/1.json": events})))
    ) == [
        (1, 1, 60, 0, 0.0, 0.0, 0.0),
        (2, 1, 30, 1, 0.25, 3.0, 0.75),
        (3, 1, 0, 0, 0.0, None, None),
    ]


def test_returning_to_a_team_starts_a_new_spell(run):
    teams = ["Alba", None, "Alba", "Borea", "Alba"]
    lineups = [
        {"match_id": day, "player_id": 7, "team": team}
        for day, team in enumerate(teams, start=1)
    ]
    matches = [match(day, None, None) for day in range(1, 6)]
    assert sorted(
        rows(run(analysis.player_team_spells, lineups=lineups, match_results=matches))
    ) == [
        (7, 1, "Alba", 2, date(2024, 1, 1), date(2024, 1, 4)),
        (7, 2, "Borea", 1, date(2024, 1, 4), date(2024, 1, 5)),
        (7, 3, "Alba", 1, date(2024, 1, 5), None),
    ]


def test_main_team_is_chosen_by_match_count_and_player_name_by_event_count(run):
    event_rows = [(1, "Alba", "ana")] * 3 + [
        (2, "Borea", "Ana"),
        (3, "Borea", "Ana"),
        (None, "Alba", None),
    ]
    events = [
        dict(zip(["match_id", "team", "player_name"], values), player_id=7)
        for values in event_rows
    ]
    assert rows(run(analysis.player_main_team, match_events=events)) == [
        (7, "ana", "Borea", 2, 2, 2)
    ]


def test_equal_completion_rates_share_a_percentile(run):
    pass_counts_by_player = {
        1: (20, 50),
        2: (30, 50),
        3: (40, 50),
        4: (80, 100),
        5: (49, 49),
    }
    passes = [
        {"player_id": player_id, "pass_outcome": None if attempt < completed else "Out"}
        for player_id, (completed, attempts) in pass_counts_by_player.items()
        for attempt in range(attempts)
    ]
    lineups = [
        {"match_id": 1, "player_id": player_id, "first_position": "Back"}
        for player_id in pass_counts_by_player
    ]
    completion_df = run(analysis.completion_by_role, passes=passes, lineups=lineups)
    expected = [
        (player_id, 4, 70.0, percentile)
        for player_id, percentile in enumerate([0.0, 25.0, 50.0, 50.0], start=1)
    ]
    assert (
        sorted(
            rows(
                completion_df,
                "player_id",
                "peers",
                "role_median_pct",
                "role_percentile",
            )
        )
        == expected
    )


def test_team_form_uses_five_match_rolling_window_and_rounds_xg_per_match(run):
    matches = [match(day, "Alba", "Borea", 60 * (day == 1), 0) for day in range(1, 7)]
    form_df = run(
        analysis.team_form,
        match_results=matches,
        shots=[{"match_id": 1, "team": "Borea", "xg": 0.595}],
    )
    expected = [
        (1, 60.0, 0.6),
        (2, 30.0, 0.3),
        (3, 20.0, 0.2),
        (4, 15.0, 0.15),
        (5, 12.0, 0.12),
        (6, 0.0, 0.0),
    ]
    assert_same_rows(
        rows(
            form_df.filter("team = 'Alba'"),
            "match_no",
            "avg_goals_for",
            "avg_xg_against",
        ),
        expected,
    )


def test_league_table_is_ordered_by_points_goal_difference_goals_and_name(run):
    winning_scores = {"Alba": (1, 0), "alba": (1, 0), "Borea": (3, 2), "Corva": (2, 0)}
    matches = [
        match(day, team, "Zed", *score)
        for day, (team, score) in enumerate(winning_scores.items(), start=1)
    ]
    matches += [match(5, "Zed", "Zed", 9, 0), match(6, "Zed", "Alba", 9)]
    standings_df = run(analysis.league_table, match_results=matches)
    expected = [
        (1, "Corva", 1),
        (2, "Borea", 1),
        (3, "Alba", 1),
        (4, "alba", 1),
        (5, "Zed", 4),
    ]
    assert sorted(rows(standings_df, "place", "team", "played")) == expected


def test_rollup_subtotals_are_rounded_once_and_distinct_from_null_grouping_keys(run):
    match_team_keys = [(1, "Alba"), (1, None), (9, "Alba")]
    shots = [
        {"match_id": match_id, "team": team, "xg": 0.005}
        for match_id, team in match_team_keys
    ]
    rollup_df = run(
        analysis.season_kpi_rollup,
        match_results=[match(1, "Alba", "Borea")],
        shots=shots,
    )
    subtotals = [(grain, None, 2, 0.01) for grain in ("season", "competition", "all")]
    expected = [("team", "Alba", 1, 0.01), ("team", None, 1, 0.01), *subtotals]
    assert_same_rows(rows(rollup_df, "grain", "team", "shot_count", "xg"), expected)


def test_match_report_attributes_rows_by_exact_team_name(run):
    match_team_keys = [(1, "Alba")] + [(1, "Borea")] * 15 + [(1, "alba"), (2, None)]
    passes = [
        {"match_id": match_id, "team": team} for match_id, team in match_team_keys
    ]
    matches = [match(1, "Alba", "Borea"), match(2, None, "Alba")]
    report_df = run(analysis.match_report, match_results=matches, passes=passes)
    expected = [
        (1, "away", 15, 93.8),
        (1, "home", 1, 6.3),
        (2, "away", 0, None),
        (2, "home", 0, None),
    ]
    assert (
        sorted(rows(report_df, "match_id", "side", "pass_count", "pass_share_pct"))
        == expected
    )


def test_reconciled_score_excludes_shootout_goals_and_unmatched_teams(run):
    goals = [
        make_event(1, "Shot"),
        make_event(2, "Shot", "Borea", match_period=5),
        make_event(3, "Shot", "borea"),
    ]
    reconciliation_df = run(
        analysis.score_reconciliation,
        match_results=[match(1, "Alba", "Borea", 1, 0), match(2, "Alba", "Borea", 1)],
        match_events=goals[1:],
        shots=[goal | {"shot_outcome": "Goal"} for goal in goals],
    )
    assert sorted(rows(reconciliation_df)) == [
        (1, 1, 0, 1, 0, 1, 1, True),
        (2, 1, None, 0, 0, 0, 0, None),
    ]


def test_long_pass_backwards_or_past_the_goal_is_not_progressive(run):
    pass_rows = [
        (60.0, 30.0, 0.0, None),
        (60.0, 26.0, round(math.pi, 12), None),
        (110.0, 30.0, 0.0, "Out"),
    ]
    columns = ["location_x", "pass_length", "pass_angle", "pass_outcome"]
    passes = [
        make_event(index, "Pass", location_y=40.0, **dict(zip(columns, values)))
        for index, values in enumerate(pass_rows)
    ]
    players_df = run(analysis.goalward_passes, match_events=passes, passes=passes)
    assert rows(players_df) == [(None, None, "Alba", 3, 3, 1, 1, 4.0)]


def test_pass_network_edge_includes_reverse_pass_count(run):
    ana_to_ben = {"player_name": "Ana", "pass_recipient": "Ben"}
    ben_to_ana = {"player_name": "Ben", "pass_recipient": "Ana"}
    passes = [
        make_event(1, "Pass", **ana_to_ben, location_x=10.0, location_y=20.0),
        make_event(2, "Pass", **ana_to_ben, location_x=90.0),
        make_event(3, "Pass", **ben_to_ana, pass_outcome="Out"),
        make_event(4, "Pass", "Borea", **ben_to_ana),
    ]
    assert sorted(
        rows(run(analysis.pass_network, match_events=passes, passes=passes))
    ) == [
        ("Alba", "Ana", "Ben", 2, 2, 0, 10.0, 20.0),
        ("Alba", "Ben", "Ana", 1, 0, 2, None, None),
        ("Borea", "Ben", "Ana", 1, 1, 0, None, None),
    ]


def test_sequence_audit_counts_gaps_from_index_one_and_treats_pitch_bounds_as_inclusive(
    run,
):
    indexes = [-3, 2, 2, 5, None]
    x_coords = [120.0, 120.1, 0.0, None, None]
    events = [
        {"match_id": 1, "event_index": index, "location_x": x}
        for index, x in zip(indexes, x_coords)
    ]
    assert rows(run(analysis.event_sequence_audit, match_events=events)) == [
        (1, 5, 1, 1, 3, 1, 5, 0)
    ]


def test_shooting_page_filters_before_ranking(run):
    shots = [
        {"player_id": player_id, "team": "Alba", "xg": None if player_id == 9 else 0.9}
        for player_id in range(10)
    ]
    page_df = run(
        dashboard.shooting_page,
        shots=[*shots, {"player_id": 20, "team": "Borea", "xg": 0.1}],
    )
    expected = [
        (None, 9, 1.4, 1),
        (None, 20, 1.4, None),
        ("Alba", 9, 1.4, 1),
        ("Borea", 20, 0.6, 1),
    ]
    assert_same_rows(
        rows(
            page_df.filter("player_id >= 9"),
            "team_filter",
            "player_id",
            "max_val",
            "top_place",
        ),
        expected,
    )


def test_each_passing_leaderboard_has_its_own_eligibility_rule(run):
    passes = [{"player_id": 1}] * 50 + [
        {"player_id": 2, "pass_through_ball": True}
    ] * 49
    page_df = run(dashboard.passing_page, passes=passes)
    assert sorted(rows(page_df, "board", "place", "player_id", "score")) == [
        ("completion", 1, 1, 100.0),
        ("creators", 1, 2, 49.0),
        ("switches", 1, 1, 0.0),
        ("switches", 2, 2, 0.0),
        ("through_balls", 1, 2, 49.0),
        ("through_balls", 2, 1, 0.0),
    ]


def test_pressing_page_ranks_by_two_metrics_with_null_team_last(run):
    events = [
        make_event(1, "Pressure"),
        make_event(2, "Pressure"),
        make_event(7, "Ball Recovery"),
    ]
    events += [
        make_event(8, "Pressure", "Borea"),
        make_event(9, "Ball Recovery", "Borea"),
    ]
    events += [make_event(10, "Pressure", None), make_event(11, "Ball Recovery", None)]
    expected = [
        ("Alba", 2, 2.0, 50.0, 1, 2),
        ("Borea", 1, 1.0, 100.0, 2, 1),
        (None, 1, 1.0, 0.0, 3, 3),
    ]
    assert_same_rows(rows(run(dashboard.pressing_page, match_events=events)), expected)


def test_goal_changes_game_state_starting_at_next_event(run):
    events = [
        make_event(1, "Shot"),
        make_event(2, "Pressure", "Borea"),
        make_event(3, "Own Goal Against"),
        make_event(4, "Pressure"),
    ]
    events += [make_event(5, "Shot", match_period=5)]
    goals = [events[index] | {"shot_outcome": "Goal"} for index in (0, 4)]
    splits_df = run(analysis.game_state_splits, match_events=events, shots=goals)
    expected = [
        ("Alba", "leading", 1, 0, 0),
        ("Alba", "level", 2, 1, 1),
        ("Borea", "trailing", 1, 0, 1),
    ]
    assert (
        sorted(
            rows(splits_df, "team", "game_state", "event_count", "goals", "pressures")
        )
        == expected
    )


def test_team_name_repair_skips_ambiguous_names_and_is_idempotent(spark, run, tmp_path):
    shot_rows = [
        (1, " ÉLAN ", None),
        (1, None, 7),
        (1, None, 8),
        (2, "ALBA", None),
        (2, "alba", None),
    ]
    first_report_df = run(
        lambda session, data_dir: warehouse.repair_team_names(
            session, data_dir, f"{data_dir}/repaired"
        ),
        match_results=[match(1, "Élan", "Borea"), match(2, "Alba", "alba")],
        lineups=[{"match_id": 1, "player_id": 7, "team": "borea"}],
        shots=[
            dict(zip(["match_id", "team", "player_id"], values)) for values in shot_rows
        ],
    )
    expected = [
        (" ÉLAN ", "Élan", "respelled"),
        (None, "Borea", "filled"),
        (None, None, "unresolved"),
    ]
    expected += [
        ("ALBA", "ALBA", "unresolved"),
        ("alba", "alba", "kept"),
        ("borea", "Borea", "respelled"),
    ]
    assert_same_rows(
        rows(first_report_df, "old_team", "new_team", "repair_kind"), expected
    )
    rerun_rows = rows(
        warehouse.repair_team_names(spark, f"{tmp_path}/repaired"),
        "old_team",
        "new_team",
    )
    assert_same_rows(rerun_rows, [(team, team) for _, team, _ in expected])


def test_repaired_skewed_match_agrees_with_report_that_does_not_scan_fact_tables(
    spark, run, tmp_path, hot_groups
):
    shot_rows = [
        (1, "ALBA", 7),
        (1, None, 7),
        (1, None, None),
        (1, "Borea", 7),
        (None, "ALBA", 7),
    ] * 8
    expected_teams = ["Alba", "Alba", None, "Borea", "ALBA"] * 8
    columns = ["event_id", "match_id", "team", "player_id"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = run(
            lambda session, data_dir: warehouse.repair_team_names(
                session, data_dir, f"{data_dir}/repaired"
            ),
            match_results=[match(1, "Alba", "Borea")],
            lineups=[{"match_id": 1, "player_id": 7, "team": "alba"}],
            shots=[
                dict(zip(columns, (f"{index:02d}", *values)))
                for index, values in enumerate(shot_rows)
            ],
        )
    repaired_df = Store(spark, f"{tmp_path}/repaired").current().read("shots")
    assert [
        team for _, team in sorted(rows(repaired_df, "event_id", "team"))
    ] == expected_teams
    counts = rows(report_df.filter("table_name = 'shots'"), "new_team", "row_count")
    assert_same_rows(counts, [(team, 8) for team in expected_teams[:5]])
    assert not any(str(tmp_path) in file for file in report_df.inputFiles())


def test_consistency_audit_reports_every_violation_per_row(run):
    events = [
        make_event(1, "Pass", player_id=7),
        make_event(2, "Carry", player_id=8),
        make_event(3, "Carry", match_id=None),
    ]
    findings_df = run(
        warehouse.warehouse_consistency_audit,
        match_results=[match(1, "Alba", "Borea")],
        lineups=[{"match_id": 1, "player_id": 7, "team": "Borea"}],
        match_events=events,
        shots=[events[0] | {"team": None, "location_x": 1.0}, make_event(4, "Shot")],
    )
    assert sorted(rows(findings_df)) == [
        ("match_events", "e1", "no_detail", None),
        ("match_events", "e1", "other_team", None),
        ("match_events", "e2", "unlisted_player", None),
        ("match_events", "e3", "no_match", None),
        ("shots", "e1", "differs", "location_x,team"),
        ("shots", "e1", "wrong_type", None),
        ("shots", "e4", "no_event", None),
    ]


def test_kpis_and_dashboards_can_be_filtered_by_competition_and_season(spark, tmp_path):
    tournaments = [("Cup", "2023"), ("Cup", "2024"), ("League", "2024")]
    matches = [
        match(day, "Alba", "Borea", day, 0, competition=competition, season=season)
        for day, (competition, season) in enumerate(tournaments, start=1)
    ]
    shots = [make_event(day, "Shot", match_id=day, xg=day / 10) for day in (1, 2, 3, 4)]
    data_dir = write_data(tmp_path, match_results=matches, shots=shots)
    assert rows(
        kpis.player_shooting_stats(spark, data_dir, competition="Cup"), "total_xg"
    ) == [(0.3,)]
    assert rows(
        dashboard.top_players_by_xg(spark, data_dir, season="2024"), "total_xg"
    ) == [(0.5,)]
    assert rows(
        dashboard.tournament_overview(spark, data_dir, competition="Cup", season="2024")
    ) == [(1, 2, 0.2)]
