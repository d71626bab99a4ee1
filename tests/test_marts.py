"""Tests for the materialized KPI tables and the star schema after updates, reruns and crashes."""

import json

import pytest

from matchlake.jobs import restatement, star_schema
from matchlake.plans import analysis, warehouse
from matchlake.sources.inputs import TABLE_DATASETS, Inputs
from matchlake.sources.store import Store
from tests import awkward_data
from tests.support import (
    Crash,
    assert_matches_sql,
    assert_same_rows,
    crash_before_publishing,
    deliveries,
    read_all_files,
    rows,
    write_data,
)
from tests.two_matches import log


def test_restated_views_match_full_recomputation_without_historical_facts(
    spark, awkward_dir, tmp_path
):
    kpi_store = Store(spark, str(tmp_path / "kpis"))
    corrected_dir = str(tmp_path / "corrected")
    datasets = awkward_data.build_datasets(seed=1)
    facts_dir = write_data(tmp_path / "facts", **datasets | {"event_files": []})
    updates_dir = write_data(
        tmp_path / "files",
        **{name: datasets[name] for name in ("match_results", "event_files")},
    )
    assert (
        warehouse.kpi_restatement(spark, facts_dir, kpi_store.root.uri).collect() == []
    )
    with pytest.raises(Crash), crash_before_publishing():
        warehouse.kpi_restatement(spark, updates_dir, kpi_store.root.uri)
    for view in restatement.HEADLINE_METRICS:
        assert_matches_sql(kpi_store.current().read(view), view, awkward_dir)

    assert_matches_sql(
        warehouse.kpi_restatement(spark, updates_dir, kpi_store.root.uri),
        "kpi_restatement",
        awkward_dir,
    )
    warehouse.replace_match_events(spark, awkward_dir, corrected_dir)
    for name in ("events", "shots", "passes"):
        datasets[TABLE_DATASETS[name]] = (
            Inputs(spark, corrected_dir).table(name).toArrow().to_pylist()
        )
    recomputed_dir = write_data(tmp_path / "recomputed", **datasets)
    for view in restatement.HEADLINE_METRICS:
        assert_matches_sql(kpi_store.current().read(view), view, recomputed_dir)

    files_before_rerun = read_all_files(tmp_path / "kpis")
    assert (
        warehouse.kpi_restatement(spark, updates_dir, kpi_store.root.uri).collect()
        == []
    )
    assert read_all_files(tmp_path / "kpis") == files_before_rerun


def make_raw_event(
    index: int, event_type: str, team: str, player_id: int | None = None, **details
) -> dict:
    nested_fields = {
        "type": {"name": event_type},
        "team": {"name": team},
        "player": {"id": player_id},
    }
    return {
        "id": f"{event_type} {index}",
        "index": index,
        "period": 1,
        **nested_fields,
        **details,
    }


def test_second_restatement_supersedes_first_and_adds_new_match(spark, tmp_path):
    def restate(dir_name: str, match_ids: list[int], *shots: dict) -> list[tuple]:
        payloads = (
            json.dumps([make_raw_event(1, "Shot", "Alba", 7, shot=shot)])
            for shot in shots
        )
        files = deliveries(*(("events/1.json", payload) for payload in payloads))
        matches = [
            {"match_id": match_id, "home_team": "Alba"} for match_id in match_ids
        ]
        data_dir = write_data(
            tmp_path / dir_name, match_results=matches, event_files=files
        )
        changes_df = warehouse.kpi_restatement(spark, data_dir, str(tmp_path / "kpis"))
        return rows(
            changes_df, "match_id", "player_id", "change", "old_value", "new_value"
        )

    expected_first = [(1, None, "changed", 0.0, 0.13), (None, 7, "added", None, 0.13)]
    expected_second = [
        (1, None, "changed", 0.13, 0.0),
        (2, None, "added", None, 0.0),
        (None, 7, "changed", 0.13, None),
    ]
    assert_same_rows(restate("first", [1], {"xg": 0.125}), expected_first)
    assert_same_rows(restate("second", [1, 2], {"xg": 0.125}, {}), expected_second)
    history_df = restatement.RESTATEMENTS.read(
        Store(spark, str(tmp_path / "kpis")).current()
    )
    assert sorted(rows(history_df, "version")) == [(2,)] * 2 + [(3,)] * 3


def test_each_fact_joins_to_one_row_per_dimension_and_rerun_overwrites_all_tables(
    spark, awkward_dir, tmp_path
):
    store = Store(spark, str(tmp_path / "star"))
    single_event_dir = write_data(tmp_path, match_events=[{"event_id": "a"}])
    warehouse.build_star_schema(spark, awkward_dir, store.root.uri)
    with pytest.raises(Crash), crash_before_publishing():
        warehouse.build_star_schema(spark, single_event_dir, store.root.uri)
    snapshot = store.current()
    assert_matches_sql(
        star_schema.join_facts_to_dimensions(snapshot), "build_star_schema", awkward_dir
    )
    for name, (key, column) in star_schema.DIMENSIONS.items():
        keys, values = zip(*rows(snapshot.read(name), key, column))
        assert (
            len(set(keys) - {None}) == len(set(values)) == len(keys) and None in values
        )
        assert {
            foreign_key
            for (foreign_key,) in rows(snapshot.read(star_schema.FACTS), key)
        } <= set(keys)
    warehouse.build_star_schema(spark, single_event_dir, store.root.uri)
    assert [store.current().read(name).count() for name in snapshot.tables] == [1] * 4


def test_plus_minus_counts_only_shots_while_player_is_on_pitch(spark, tmp_path):
    def make_shot(
        index: int, team: str, xg: float, outcome: str = "Goal", **fields
    ) -> dict:
        return (
            make_raw_event(
                index, "Shot", team, shot={"xg": xg, "outcome": {"name": outcome}}
            )
            | fields
        )

    def make_substitution(index: int, player_off: int, player_on: int) -> dict:
        return make_raw_event(
            index,
            "Substitution",
            "Alba",
            player_off,
            substitution={"replacement": {"id": player_on}},
        )

    events = [
        make_raw_event(
            1,
            "Starting XI",
            "Alba",
            tactics={"lineup": [{"player": {"id": 1}}, {"player": {}}]},
        ),
        make_raw_event(
            2, "Starting XI", "Borea", tactics={"lineup": [{"player": {"id": 9}}]}
        ),
        *[
            make_shot(3, "Alba", 0.5),
            make_shot(3, "Alba", 0.9),
            make_shot(4, "Borea", 0.1, "Saved"),
        ],
        *[
            make_substitution(5, 1, 2),
            make_shot(5, "Borea", 0.2),
            make_shot(6, "Borea", 0.4),
        ],
        *[
            make_substitution(7, 3, 4),
            make_substitution(8, 4, 3),
            make_shot(9, "Alba", 0.03, "Post"),
            make_shot(10, "Alba", 0.75, period=5),
        ],
    ]
    data_dir = write_data(
        tmp_path,
        event_files=log({"events/1.json": events, "events/2.json": events[:1]}),
    )
    assert sorted(rows(analysis.player_plus_minus(spark, data_dir))) == [
        (1, "Alba", 2, 1, 0, 1, 0.5, 0.1),
        (2, "Alba", 1, 0, 1, -1, 0.03, 0.4),
        (3, "Alba", 1, 0, 0, 0, 0.0, 0.0),
        (4, "Alba", 1, 0, 0, 0, 0.0, 0.0),
        (9, "Borea", 1, 2, 1, 1, 0.7, 0.53),
    ]
