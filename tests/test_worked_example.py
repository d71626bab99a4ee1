"""End-to-end tests from delivered JSON to reports, checked against hand-calculated values."""

from datetime import date

import pytest

from matchlake.plans import dashboard, feeds, kpis, warehouse
from matchlake.schemas import TABLES
from matchlake.sources.store import Store
from tests.support import assert_same_rows, rows, write_data
from tests.two_matches import LOGS


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("delivered"), **LOGS)


@pytest.fixture(scope="module")
def cup(spark, delivered, tmp_path_factory):
    """Run the ingest, transform and load jobs in sequence and return the warehouse path."""
    raw_dir, export_dir, warehouse_dir = (
        str(tmp_path_factory.mktemp("stage") / name)
        for name in ("raw files", "export", "warehouse")
    )
    feeds.ingest_feeds(spark, delivered, raw_dir)
    feeds.transform_feeds(spark, raw_dir, export_dir)
    assert rows(
        warehouse.load_warehouse(spark, export_dir, warehouse_dir, batch_id=0)
    ) == [(0, "loaded", 2, 5, 22, 5, 3, 4)]
    return warehouse_dir


def test_end_to_end_refresh_matches_separate_etl_steps(spark, delivered, cup, tmp_path):
    report_df = warehouse.refresh_end_to_end(spark, delivered, str(tmp_path))
    assert sorted(rows(report_df)) == [
        (1001, "Alba", "Borea", 13, 3, 3, 3, 0.13, 0.76, 1.11),
        (1002, "Borea", "Corva", 9, 2, 0, 1, 0.76, 0.0, -0.76),
    ]
    refreshed = Store(spark, str(tmp_path)).current()
    loaded = Store(spark, cup).current()
    for name, table in TABLES.items():
        assert_same_rows(
            rows(refreshed.read(name)), rows(loaded.read(name), *table.columns)
        )


def test_outcome_is_parsed_only_from_object_matching_event_type(spark, cup):
    events_df = Store(spark, cup).current().read("events")
    assert dict(
        rows(events_df.filter("outcome IS NOT NULL"), "event_id", "outcome")
    ) == {
        "1001-4": "Goal",
        "1001-8": "Incomplete",
        "1001-9": "Complete",
        "1001-12": "Goal",
        "1001-13": "Blocked",
        "1002-21": "Saved",
        "1002-24": "Goal",
    }


def test_players_and_lineups(spark, cup):
    version = Store(spark, cup).current()
    assert dict(rows(version.read("players"), "player_name", "team")) == {
        "Ana": "Alba",
        "Ben": "Alba",
        "Cy": "Borea",
        "Dee": "Borea",
        "Eli": "Corva",
    }
    assert dict(rows(version.read("lineups"), "player_id", "first_position")) == {
        1: "Forward",
        2: None,
        3: None,
        4: None,
    }


def test_shooting(spark, cup):
    assert sorted(rows(kpis.player_shooting_stats(spark, cup))) == [
        (1, "Ana", "Alba", 1, 2, 1, 1, 0.13, 0.063, 0.87, 2.0),
        (3, "Cy", "Borea", 2, 2, 2, 2, 1.52, 0.76, 0.48, 1.0),
        (4, "Dee", "Borea", 1, 1, 1, 0, None, None, None, 1.0),
    ]


def test_passing(spark, cup):
    assert sorted(rows(kpis.player_passing_stats(spark, cup))) == [
        (1, "Ana", "Alba", 1, 1, 100.0, 25.0, 0, 0, 0),
        (2, "Ben", "Alba", 2, 1, 50.0, 32.6, 1, 1, 2),
    ]
    assert rows(kpis.top_chance_creators(spark, cup)) == [
        (2, "Ben", "Alba", 1, 2, 50.0, 1)
    ]


def test_pressing(spark, cup):
    successes = dict(rows(kpis.pressure_success(spark, cup), "event_id", "success"))
    assert successes == {
        "1001-5": 0,
        "1001-6": 1,
        "1001-7": 0,
        "1002-1": 1,
        "1002-4": 0,
    }
    assert sorted(rows(kpis.team_pressing_stats(spark, cup))) == [
        ("Alba", 1, 1, 1.0, 0.0),
        ("Borea", 2, 3, 1.5, 66.7),
        ("Corva", 1, 1, 1.0, 0.0),
    ]


def test_wider_pressing_window_marks_more_pressures_successful(spark, cup):
    assert (
        dict(
            rows(
                kpis.pressure_success(spark, cup, within_events=6),
                "event_id",
                "success",
            )
        )["1001-5"]
        == 1
    )


def test_match_summary(spark, cup):
    assert rows(dashboard.matches_by_date(spark, cup)) == [
        (1001, date(2018, 6, 14), "Alba", "Borea", 0.13, 0.76, 1, 1, 1.11, 1),
        (1002, date(2018, 6, 19), "Borea", "Corva", 0.76, 0.0, 0, 0, -0.76, 2),
    ]


def test_overview_rounds_half_to_even(spark, cup):
    assert rows(dashboard.tournament_overview(spark, cup)) == [(2, 2, 0.82)]


def test_report_rows_are_sorted(spark, cup):
    assert rows(dashboard.team_xg_vs_goals(spark, cup)) == [
        ("Borea", 2, 1.52, 1, 1),
        ("Alba", 1, 0.13, 1, 2),
        ("Corva", 1, 0.0, 0, 3),
    ]
    assert rows(dashboard.top_players_by_xg(spark, cup), "place", "player_name") == [
        (1, "Dee"),
        (2, "Cy"),
        (3, "Ana"),
    ]


def test_team_filter_applies_before_limit(spark, cup):
    assert rows(
        dashboard.top_players_by_xg(spark, cup, team="Alba", count=1),
        "place",
        "player_name",
    ) == [(1, "Ana")]
    assert set(rows(dashboard.xg_vs_goals_points(spark, cup), "max_val")) == {(2.5,)}
    assert rows(dashboard.xg_vs_goals_points(spark, cup, team="Alba"), "max_val") == [
        (1.5,)
    ]


def test_measures(spark, cup):
    assert_same_rows(
        rows(kpis.shooting_measures(spark, cup).filter("all_teams")),
        [(True, None, 4, 0.75, 0.4125, 1.35)],
    )
    assert_same_rows(
        rows(kpis.pass_completion_pct(spark, cup).filter("all_teams")),
        [(True, None, 3, 2, 200 / 3)],
    )
