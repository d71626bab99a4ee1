"""Tests for the physical plan properties that the queries rely on at scale."""

import re

import pytest

from matchlake.plans import analysis, dashboard, feeds, kpis, warehouse
from tests.support import physical_plan, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    spark.catalog.clearCache()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, flags=re.MULTILINE))


@pytest.mark.parametrize(
    "query, scans, shuffles",
    [
        (kpis.player_passing_stats, 1, 1),
        (kpis.player_shooting_stats, 1, 2),
        (kpis.team_pressing_stats, 1, 3),
        (dashboard.top_players_by_xg, 1, 1),
        (warehouse.distinct_players, 1, 1),
        (warehouse.primary_key_violations, 1, 1),
        (warehouse.foreign_key_violations, 1, 1),
        (analysis.player_profile, 4, 1),
        (analysis.pitch_heatmap, 1, 2),
    ],
)
def test_scan_and_shuffle_counts(spark, sample_dir, query, scans, shuffles):
    plan = physical_plan(query(spark, sample_dir))
    assert (operators(plan, "Scan parquet"), operators(plan, "Exchange")) == (
        scans,
        shuffles,
    )


@pytest.mark.parametrize(
    "query",
    [
        kpis.match_xg_summary,
        kpis.pressure_success,
        dashboard.shooting_page,
        analysis.expected_points,
        analysis.match_report,
        analysis.shot_assists,
        analysis.timed_pressing_success,
        feeds.feed_revision_diff,
    ],
)
def test_no_forced_broadcast_cartesian_product_or_python_udf(spark, sample_dir, query):
    assert not re.search(
        "Broadcast|Cartesian|Python|InPandas", physical_plan(query(spark, sample_dir))
    )


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    pressing_plan = physical_plan(kpis.team_pressing_stats(spark, sample_dir))
    assert "EqualTo(event_type,Pressure)" in pressing_plan
    assert (
        "ReadSchema: struct<match_id:bigint,event_index:int,event_type:string,team:string>"
        in pressing_plan
    )
    assert "EqualTo(team,Alba)" in physical_plan(
        dashboard.top_players_by_xg(spark, sample_dir, team="Alba")
    )
    assert "EqualTo(file_path,matches/43/3.json)" in physical_plan(
        feeds.scan_season_matches(spark, sample_dir)
    )


def test_missing_feed_files_reads_json_text_only_for_match_lists(spark, sample_dir):
    assert (
        len(
            re.findall(
                r"ReadSchema: .*json_text",
                physical_plan(feeds.missing_feed_files(spark, sample_dir)),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [feeds.flatten_events, feeds.extract_shots, feeds.extract_passes]
)
def test_flattening_events_exchanges_only_id_columns(spark, sample_dir, query):
    plan = physical_plan(query(spark, sample_dir))
    input_cols = re.findall(
        r"^\(\d+\) (?:\w*Exchange|Sort)\nInput \[\d+\]: \[(.*)\]",
        plan,
        flags=re.MULTILINE,
    )
    assert operators(plan, "Scan parquet") == 1
    assert input_cols and set(re.findall(r"(\w+)#", " ".join(input_cols))) <= {
        "file_path",
        "delivery_id",
        "min",
    }


def test_file_is_validated_once_and_parsed_once(spark, sample_dir):
    assert (
        physical_plan(feeds.extract_shots(spark, sample_dir)).count("from_json(") == 2
    )
