"""Tests for batch job output after an initial run, a rerun and a crash.

The malformed files and records in this module are synthetic test data.
"""

import json
from collections import Counter
from pathlib import Path

import pytest

from matchlake.jobs import layout, views
from matchlake.plans import feeds, warehouse
from matchlake.schemas import MATCHES, TABLES
from matchlake.sources.catalog import CatalogDatabase
from matchlake.sources.inputs import LOG_DATASETS, TABLE_DATASETS, Inputs
from matchlake.sources.raw_folder import RawFeed
from matchlake.sources.store import Store
from tests.awkward_data import csv_lines, make_staged_lines
from tests.support import (
    Crash,
    assert_matches_sql,
    assert_same_rows,
    crash_before_publishing,
    deliveries,
    read_feed_files,
    read_all_files,
    physical_plan,
    read_records,
    rows,
    settings,
    write_data,
)
from tests.two_matches import FIRST_MATCH, LOGS, MATCHES as LISTINGS, event, log


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def read_stored_rows(spark, location, table_name, *columns) -> list[tuple]:
    return rows(Store(spark, location).current().read(table_name), *columns)


def test_ingest_lands_exactly_the_reported_deliveries(spark, awkward_dir, target):
    landed_files = rows(
        feeds.ingest_feeds(spark, awkward_dir, target).filter("status = 'landed'"),
        "file_path",
        "feed",
        "delivery_id",
    )
    payloads = {
        (feed.name, record["delivery_id"]): record["json_text"]
        for feed, dataset in LOG_DATASETS.items()
        for record in read_records(awkward_dir, dataset)
    }
    assert read_feed_files(target) == {
        path: payloads[feed, delivery_id].encode()
        for path, feed, delivery_id in landed_files
    }


def test_ingest_resumes_interrupted_run_without_overwriting_existing_files(
    spark, tmp_path, target
):
    data_dir = write_data(tmp_path / "data", **LOGS)
    existing_file = Path(target, "events", "1001.json")
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("[]")
    report_rows = sorted(rows(feeds.ingest_feeds(spark, data_dir, target)))
    first_run_files = read_all_files(target)
    assert len(read_feed_files(target)) == 5 and existing_file.read_text() == "[]"
    assert (
        sorted(rows(feeds.ingest_feeds(spark, data_dir, target))) == report_rows
        and read_all_files(target) == first_run_files
    )


def test_ingest_rerun_skips_already_landed_files(spark, tmp_path, target, monkeypatch):
    data_dir = write_data(tmp_path / "data", **LOGS)
    land_calls = []
    feeds.ingest_feeds(spark, data_dir, target)
    monkeypatch.setattr(RawFeed, "land", lambda _, files: land_calls.append(files))
    assert feeds.ingest_feeds(spark, data_dir, target).count() == 5 and land_calls == []


def test_recurring_refresh_recovers_from_crash_and_skips_rewrites_on_rerun(
    spark, tmp_path, target
):
    data_dir = write_data(tmp_path / "data", **LOGS)
    raw_dir = str(tmp_path / "raw")
    with pytest.raises(Crash), crash_before_publishing(within=target):
        warehouse.refresh_once(spark, data_dir, raw_dir, target)
    warehouse.refresh_once(spark, data_dir, raw_dir, target)
    snapshot = Store(spark, target).current()
    runs_df = warehouse.refresh_once(spark, data_dir, raw_dir, target)
    assert sorted(rows(runs_df)) == [
        (run_no, 5, 0, 0, 2, 5, 22, 5, 3, 4) for run_no in (1, 2)
    ]
    assert all(
        Store(spark, target).current().folders(name) == snapshot.folders(name)
        for name in TABLES
    )


def test_ingest_can_be_filtered_by_season(spark, tmp_path, target):
    match_files = log(
        {"matches/43/3.json": LISTINGS[:1], "matches/43/30.json": LISTINGS[1:]}
    )
    feeds.ingest_feeds(
        spark,
        write_data(tmp_path / "data", **LOGS | {"match_files": match_files}),
        target,
        43,
        3,
    )
    assert sorted(read_feed_files(target)) == [
        "events/1001.json",
        "lineups/1001.json",
        "matches/43/3.json",
    ]


def test_strings_and_numbers_round_trip_through_export_and_load(
    spark, tmp_path, target
):
    names = [
        'O\'Neil, "Junior"',
        " padded ",
        "two\nlines",
        "two\r\nlines",
        "back\\slash\\",
        '\\"',
        "NA",
        "null",
        "#1",
        "Zoë \U0001f600",
    ]
    shots = [
        event(
            1001,
            index,
            "Shot",
            name,
            1,
            {
                "id": name,
                "shot": {"xg": 1e-9 * index},
                "location": [100, 0.000000000001],
            },
        )
        for index, name in enumerate(names)
    ]
    export_dir = str(tmp_path / "export")
    feeds.transform_feeds(
        spark,
        write_data(
            tmp_path / "data",
            **LOGS | {"event_files": log({"events/1001.json": shots})},
        ),
        export_dir,
    )
    warehouse.load_warehouse(spark, export_dir, target)
    expected = [
        (name, name, float(f"{index}e-9"), 100.0, 1e-12)
        for index, name in enumerate(names)
    ]
    assert sorted(
        read_stored_rows(
            spark, target, "shots", "event_id", "team", "xg", "location_x", "location_y"
        )
    ) == sorted(expected)


def test_second_export_overwrites_first_and_quarantines_bad_files(
    spark, tmp_path, target
):
    feeds.transform_feeds(spark, write_data(tmp_path / "first", **LOGS), target)
    bad_files = deliveries(
        ("events/1.json", "[{"),
        ("events/1.json", "{}"),
        ("events/1.json", None),
        ("events/notes.json", "[]"),
        ("events/1.json", "[{}]"),
    )
    report_df = feeds.transform_feeds(
        spark, write_data(tmp_path / "second", event_files=bad_files), target
    )
    assert dict(rows(report_df, "table_name", "row_count")) == {
        **dict.fromkeys(TABLES, 0),
        "events": 1,
    }
    assert dict(
        read_stored_rows(spark, target, "quarantined_files", "reason", "json_text")
    ) == {
        "malformed": "[{",
        "not_array": "{}",
        "empty": None,
        "bad_path": "[]",
    }


def test_xg_field_name_is_configurable(spark, tmp_path):
    files = log(
        {
            "events/1.json": [
                event(1, 1, "Shot", "Alba", 1, {"shot": {"provider_xg": 0.25}})
            ]
        }
    )
    with settings(spark, {"spark.matchlake.xgField": "provider_xg"}):
        assert rows(
            feeds.extract_shots(spark, write_data(tmp_path, event_files=files)), "xg"
        ) == [(0.25,)]


def test_outcomes_are_extracted_for_non_ascii_event_types(spark, tmp_path):
    duel = event(
        1, 1, "Élan Duel", "Alba", 1, {"élan_duel": {"outcome": {"name": "Won"}}}
    )
    data_dir = write_data(tmp_path, event_files=log({"events/1.json": [duel]}))
    assert rows(feeds.flatten_events(spark, data_dir), "outcome") == [("Won",)]


def test_malformed_event_does_not_invalidate_its_file(spark, tmp_path):
    json_text = '[{"id": "a", "index": "abc"}, 7, {"id": "b", "type": {"name": "\\u0053hot"}, "shot": {}}]'
    data_dir = write_data(
        tmp_path, event_files=deliveries(("events/1.json", json_text))
    )
    assert rows(feeds.flatten_events(spark, data_dir), "event_id") == [
        ("a",),
        (None,),
        ("b",),
    ]
    assert rows(feeds.extract_shots(spark, data_dir), "event_id") == [("b",)]


def export(batch_id: int, **tables) -> list[dict]:
    return make_staged_lines(
        batch_id,
        {f"{name}.csv": csv_lines(name, tables.get(name, [])) for name in TABLES},
    )


def test_batch_replaces_its_own_rows_atomically_across_tables(spark, tmp_path, target):
    def make_batch(batch_id, event_ids, match_id=None):
        events = [
            {"event_id": event_id, "match_id": match_id or batch_id}
            for event_id in event_ids
        ]
        return export(
            batch_id, matches=[{"match_id": batch_id}], events=events, shots=events[1:]
        )

    def read_stored_keys():
        return [
            sorted(read_stored_rows(spark, target, name, "batch_id", "event_id"))
            for name in ("events", "shots")
        ]

    warehouse.load_warehouse(
        spark,
        write_data(
            tmp_path / "first",
            staged_lines=make_batch(1, "ab") + make_batch(2, "cd") + make_batch(3, "e"),
        ),
        target,
    )
    initial_keys = read_stored_keys()
    second_dir = write_data(
        tmp_path / "second",
        staged_lines=make_batch(1, "x") + make_batch(2, "yz", match_id=99),
    )
    with pytest.raises(Crash), crash_before_publishing():
        warehouse.load_warehouse(spark, second_dir, target)
    assert read_stored_keys() == initial_keys
    report_df = warehouse.load_warehouse(spark, second_dir, target)
    assert sorted(rows(report_df)) == [
        (1, "loaded", 1, 0, 1, 0, 0, 0),
        (2, "orphan", 0, 0, 0, 0, 0, 0),
    ]
    assert read_stored_keys() == [[(1, "x"), (2, "c"), (2, "d"), (3, "e")], [(2, "d")]]
    assert Counter(
        read_stored_rows(spark, target, "rejected_lines", "batch_id", "reason")
    ) == {(2, "orphan"): 10}
    assert ("events", "match_id", 4, 0, 3) in read_stored_rows(
        spark, target, "statistics"
    )


def test_plain_csv_files_are_read_by_column_name(spark, tmp_path, target):
    for name in TABLES:
        (tmp_path / f"{name}.csv").write_text(csv_lines(name, [])[0] + "\n")
    (tmp_path / "players.csv").write_text(
        'team,note,player_name,player_id\r\n"Alba, ""B""",x,NA,5503.0\r\n'
    )
    assert rows(
        warehouse.load_warehouse(spark, str(tmp_path), target, batch_id=0), "status"
    ) == [("loaded",)]
    assert read_stored_rows(spark, target, "players") == [(0, 5503, "NA", 'Alba, "B"')]
    (tmp_path / "players.csv").write_text(
        "team,note,player_name,player_id\n7,cut,off\n"
    )
    assert rows(warehouse.load_warehouse(spark, str(tmp_path), target), "status") == [
        ("bad_record",)
    ]


def test_reloading_a_csv_directory_replaces_only_its_own_rows(spark, tmp_path, target):
    for dir_name, match_id in [("first", 1), ("second", 2), ("first", 3)]:
        (tmp_path / dir_name).mkdir(exist_ok=True)
        for name in TABLES:
            lines = csv_lines(name, [{"match_id": match_id}] * (name == "matches"))
            (tmp_path / dir_name / f"{name}.csv").write_text("\n".join(lines))
        with settings(spark, {"spark.matchlake.csvLineBreaks": "false"}):
            warehouse.load_warehouse(spark, str(tmp_path / dir_name), target)
    assert sorted(read_stored_rows(spark, target, "matches", "match_id")) == [
        (2,),
        (3,),
    ]
    assert ("matches", "match_id", 2, 0, 2) in read_stored_rows(
        spark, target, "statistics"
    )


def test_valid_and_rejected_pass_records_reconcile_with_input(
    spark, awkward_dir, target
):
    valid_keys = rows(
        warehouse.conform_staged_passes(spark, awkward_dir, target),
        "batch_id",
        "line_no",
    )
    rejected_keys = read_stored_rows(
        spark, target, "bad_records", "batch_id", "line_no"
    )
    lines = [
        line
        for line in read_records(awkward_dir, "staged_lines")
        if line["file_name"] == "passes.csv"
    ]
    assert rejected_keys and sorted(valid_keys + rejected_keys) == [
        (line["batch_id"], line["line_no"]) for line in lines if line["line_no"] > 1
    ]


def test_feed_audit_quarantines_invalid_files(spark, awkward_dir, target):
    invalid_df = (
        feeds.feed_file_audit(spark, awkward_dir, target)
        .filter("records IS NULL")
        .drop("records")
    )
    assert_same_rows(
        read_stored_rows(spark, target, "quarantined_files", *invalid_df.columns),
        rows(invalid_df),
    )


def test_refresh_quarantines_invalid_rows_and_recovers_from_crash(
    spark, tmp_path, target
):
    warehouse.refresh_end_to_end(spark, write_data(tmp_path / "first", **LOGS), target)
    original_event = FIRST_MATCH[3]
    duplicate_id_event = {**FIRST_MATCH[1], "id": FIRST_MATCH[3]["id"]}
    files = log(
        {
            "events/9.json": [duplicate_id_event],
            "events/1002.json": [{"id": ""}, original_event],
            "events/1001.json": [duplicate_id_event],
        }
    )
    second_dir = write_data(
        tmp_path / "second",
        **LOGS
        | {"event_files": files + deliveries(("events/1.json", "[{"), first_id=9)},
    )
    with pytest.raises(Crash), crash_before_publishing():
        warehouse.refresh_end_to_end(spark, second_dir, target)
    assert (
        len(read_stored_rows(spark, target, "events")) == 22
        and spark.table("player_shooting_stats").count() == 3
    )
    warehouse.refresh_end_to_end(spark, second_dir, target)
    assert read_stored_rows(spark, target, "events", "match_id", "event_type") == [
        (1002, "Shot")
    ]
    assert spark.table("player_shooting_stats").count() == 1
    quarantined_rows = read_stored_rows(
        spark, target, "quarantined_rows", "reason", "row"
    )
    assert {
        reason: json.loads(row)["match_id"] for reason, row in quarantined_rows
    } == {"unlisted_match": 9, "null_key": 1002, "repeated_key": 1001}
    assert read_stored_rows(spark, target, "quarantined_files", "reason") == [
        ("malformed",)
    ]


def test_dataset_with_key_violations_is_not_published(spark, tmp_path, target):
    def publish(dir_name, **datasets):
        data_dir = write_data(
            tmp_path / dir_name, match_results=[{"match_id": 1}], **datasets
        )
        return rows(warehouse.publish_dataset(spark, data_dir, target))

    valid_event = {"event_id": "a", "match_id": 1}
    assert ("shots", 1, 0, 0, True) in publish(
        "sound", match_events=[valid_event], shots=[valid_event]
    )
    assert ("events", 2, 2, 0, False) in publish(
        "repeat", match_events=[valid_event, valid_event]
    )
    assert ("passes", 1, 0, 1, False) in publish("orphan", passes=[valid_event])
    assert (
        Store(spark, target).current().number == 1
        and len(read_stored_rows(spark, target, "shots")) == 1
    )


@pytest.mark.parametrize(
    "plan", [warehouse.merge_match_results, warehouse.replace_match_events]
)
def test_updates_are_idempotent_after_crash_and_after_success(
    spark, awkward_dir, tmp_path, target, plan
):
    base_datasets = {
        dataset: read_records(awkward_dir, dataset)
        for dataset in TABLE_DATASETS.values()
    }
    plan(spark, write_data(tmp_path / "earlier", **base_datasets), target)
    with pytest.raises(Crash), crash_before_publishing():
        plan(spark, awkward_dir, target)
    snapshot_after_crash = Store(spark, target).current()
    assert snapshot_after_crash.number == 1
    for name in snapshot_after_crash.tables:
        assert_same_rows(
            rows(snapshot_after_crash.read(name)),
            rows(Inputs(spark, awkward_dir).table(name)),
        )
    for _ in range(2):
        assert_matches_sql(plan(spark, awkward_dir, target), plan.__name__, awkward_dir)


def test_catalog_tables_retain_rows_until_overwritten_by_reload(
    spark, awkward_dir, empty_dir, target
):
    warehouse.create_warehouse(spark, awkward_dir, "declared", target, loads=1)
    for database in ("declared", "declared_in_a_later_session"):
        CatalogDatabase(spark, database, target).declare(MATCHES)
        assert_same_rows(
            rows(spark.table(f"{database}.matches")),
            rows(Inputs(spark, awkward_dir).matches),
        )
    for name, table in TABLES.items():
        assert spark.catalog.getTable(f"declared.{name}").description == table.comment
    assert set(
        rows(
            warehouse.create_warehouse(spark, empty_dir, "declared", target, loads=1),
            "row_count",
        )
    ) == {(0,)}


def test_views_are_cached_until_republished(spark, sample_dir, awkward_dir):
    for data_dir in (sample_dir, awkward_dir):
        warehouse.publish_kpi_views(spark, data_dir)
        for name in views.CONTROL_COLUMNS:
            assert spark.catalog.isCached(name)
            assert_matches_sql(spark.sql(f"SELECT * FROM {name}"), name, data_dir)
    views.drop_views(spark)
    assert not spark.catalog.tableExists("match_xg_summary")


def test_views_can_be_filtered_by_season(spark, sample_dir):
    competition = "Belmylgek League"
    season = "2022/2023"
    matches = read_records(sample_dir, "match_results")
    season_match_ids = {
        match["match_id"]
        for match in matches
        if (match["competition"], match["season"]) == (competition, season)
    }
    shots = [
        shot
        for shot in read_records(sample_dir, "shots")
        if shot["match_id"] in season_match_ids
    ]
    warehouse.publish_kpi_views(spark, sample_dir, competition, season)
    assert (
        0
        < len(season_match_ids)
        == spark.table("match_xg_summary").count()
        < len(matches)
    )
    assert rows(spark.sql("SELECT sum(total_shots) FROM player_shooting_stats")) == [
        (len(shots),)
    ]


def test_clustered_layout_preserves_all_rows_and_enables_data_skipping(
    spark, awkward_dir, empty_dir, target, hot_groups
):
    tables = Inputs(spark, awkward_dir).tables("events", "shots", "passes")
    clustered_snapshot = layout.write_clustered(tables, target)
    for name, source_df in tables.items():
        assert_same_rows(
            rows(clustered_snapshot.read(name), *source_df.columns), rows(source_df)
        )
    for event_type in ("Shot", "Shot ", "Ball Receipt*", "", None):
        events_df = layout.run_lookup(clustered_snapshot, "events_by_type", event_type)
        assert_same_rows(
            rows(events_df),
            rows(
                tables["events"].filter(
                    tables["events"].event_type.eqNullSafe(event_type)
                )
            ),
        )
        assert "PartitionFilters: [isnotnull(type_folder" in physical_plan(events_df)
    passes_df = layout.run_lookup(clustered_snapshot, "passes_by_player", 4)
    assert (
        len(set(rows(passes_df, "_metadata.file_name")))
        <= 2
        < len(passes_df.inputFiles())
    )
    assert warehouse.clustered_layout(spark, empty_dir, target).count() == 0
