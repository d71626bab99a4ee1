"""Tests that every plan with a SQL equivalent matches DuckDB on realistic, edge-case and empty data."""

import pytest

from matchlake.functions.frames import BROADCAST_IDS_SETTING
from matchlake.plans.directory import PLANS
from matchlake.plans.sql import load_statement, load_statements
from tests.support import assert_matches_sql, run_sql, settings

PLANS_WITH_SQL = list(load_statements())

# Plans that handle skewed groups separately or assign row numbers across partitions.
SKEW_AWARE = [
    "completion_by_role",
    "feed_file_audit",
    "frequent_event_patterns",
    "game_state_splits",
    "league_table",
    "match_gap_table",
    "passing_page",
    "player_shot_map",
    "player_team_spells",
    "possession_sequences",
    "pressing_page",
    "shooting_page",
    "shot_assists",
    "team_form",
    "team_options",
    "top_chance_creators",
]


@pytest.fixture(autouse=True)
def no_cached_views(spark):
    spark.catalog.clearCache()


def test_every_sql_statement_has_a_plan():
    assert set(PLANS_WITH_SQL) <= set(PLANS)


@pytest.mark.parametrize(
    "name, column, kinds",
    [
        ("feed_file_audit", "status", 7),
        ("kpi_restatement", "change", 3),
        ("load_warehouse", "status", 5),
        ("merge_match_results", "change", 3),
        ("missing_feed_files", "problem", 2),
        ("stream_upsert_events", "change", 3),
    ],
)
def test_edge_case_data_covers_every_outcome(awkward_dir, name, column, kinds):
    assert run_sql(
        f"SELECT count(DISTINCT {column}) FROM ({load_statement(name)})", awkward_dir
    )[1] == [(kinds,)]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(PLANS[name](spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_sql(PLANS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", SKEW_AWARE)
def test_matches_sql_with_hot_groups(spark, awkward_dir, hot_groups, name):
    assert_matches_sql(PLANS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "build_star_schema",
        "flatten_events",
        "ingest_feeds",
        "load_warehouse",
        "partition_by_tournament",
        "refresh_end_to_end",
        "repair_team_names",
        "shots_with_match",
        "timed_pressing_success",
        "warehouse_consistency_audit",
    ],
)
def test_matches_sql_with_hot_keys_and_broadcast_disabled(
    spark, awkward_dir, hot_groups, name
):
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_IDS_SETTING: "0"},
    ):
        assert_matches_sql(PLANS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_feed_lateness",
        "stream_team_momentum",
        "conform_staged_passes",
        "flatten_matches",
    ],
)
def test_matches_sql_with_non_utc_time_zone_and_ansi_disabled(spark, awkward_dir, name):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert_matches_sql(PLANS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", PLANS)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = PLANS[name](spark, empty_dir)
    if name in PLANS_WITH_SQL:
        assert_matches_sql(result_df, name, empty_dir)
    elif name == "analyze_tables":
        assert {tuple(row[2:]) for row in result_df.collect()} == {(0, 0, 0)}
    elif name == "refresh_once":
        assert result_df.collect() == [(1, *[0] * 9)]
    elif name == "approx_pass_length_quantiles":
        assert result_df.collect() == [(True, None, 0, None, None, None, None)]
    else:
        assert result_df.collect() == []
