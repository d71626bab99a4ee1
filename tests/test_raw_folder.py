"""Tests for the raw folder manifest: no directory listing, no reparsing, and recovery from crashes and manual edits.

The malformed and untracked files in this module are synthetic test data.
"""

import json
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from matchlake.plans import feeds, warehouse
from matchlake.sources.feeds import EVENT_FEED
from matchlake.sources.files import UnsupportedLocation
from matchlake.sources.raw_folder import MANIFEST, RawFeed, read_raw_feed
from tests.support import (
    KICK_OFF,
    Crash,
    assert_matches_sql,
    crash_before_publishing,
    deliveries,
    read_feed_files,
    read_all_files,
    make_df,
    rows,
    settings,
    write_data,
)
from tests.two_matches import LOGS


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_data(tmp_path / "data", **LOGS)


@pytest.fixture
def raw_dir(tmp_path) -> str:
    return str(tmp_path / "raw 100% #1")


def forbid_listing():
    return patch(
        "matchlake.sources.raw_folder._listed",
        side_effect=AssertionError("A feed's folder was listed."),
    )


def test_recovers_from_crash_before_manifest_commit_without_listing(
    spark, tmp_path, data_dir, raw_dir
):
    initial_logs = LOGS | {"event_files": LOGS["event_files"][:1]}
    target = str(tmp_path / "warehouse")
    warehouse.refresh_once(
        spark, write_data(tmp_path / "early", **initial_logs), raw_dir, target
    )
    with forbid_listing():
        with pytest.raises(Crash), crash_before_publishing(
            within=f"{MANIFEST}/events/files"
        ):
            warehouse.refresh_once(spark, data_dir, raw_dir, target)
        mtimes = {
            path: path.stat().st_mtime_ns for path in Path(raw_dir, "events").iterdir()
        }
        assert (
            len(mtimes) == 2
            and RawFeed(spark, raw_dir, EVENT_FEED).landed().count() == 1
        )
        warehouse.refresh_once(spark, data_dir, raw_dir, target)
        snapshot = read_all_files(raw_dir)
        runs_df = warehouse.refresh_once(spark, data_dir, raw_dir, target)
        assert_matches_sql(
            feeds.flatten_events(spark, raw_dir), "flatten_events", data_dir
        )
    assert sorted(rows(runs_df))[1:] == [
        (2, 4, 1, 0, 2, 5, 22, 5, 3, 4),
        (3, 5, 0, 0, 2, 5, 22, 5, 3, 4),
    ]
    assert read_all_files(raw_dir) == snapshot and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )


def test_validates_each_delivery_once_and_lands_redeliveries(spark, tmp_path, raw_dir):
    def ingest(folder: str, event_files: list[dict]) -> list[tuple]:
        data_dir = write_data(tmp_path / folder, **LOGS | {"event_files": event_files})
        report_df = (
            feeds.ingest_feeds(spark, data_dir, raw_dir)
            .filter("feed = 'events'")
            .orderBy("file_path")
        )
        return rows(report_df, "status", "delivery_id", "skipped")

    malformed = deliveries(("events/1001.json", "[{"), ("events/1002.json", "[{"))
    assert ingest("first", malformed) == [("rejected", None, 1)] * 2
    # The first delivery keeps its ID and timestamp, so only reparsing would detect its new content.
    # The second has a new timestamp and counts as a new delivery.
    already_seen = malformed[0]
    redelivered = malformed[1] | {"landed_at": KICK_OFF + timedelta(days=1)}
    new_deliveries = deliveries(("events/1001.json", "[{}]"), first_id=3)
    corrected = [
        already_seen | {"json_text": "[]"},
        redelivered | {"json_text": "[]"},
        *new_deliveries,
    ]
    assert ingest("second", corrected) == [("landed", 3, 1), ("landed", 2, 0)]


def test_reconcile_records_untracked_files_and_restores_missing_files(
    spark, data_dir, raw_dir
):
    feeds.ingest_feeds(spark, data_dir, raw_dir)
    original = read_feed_files(raw_dir)
    edits = {"events/7.json": b'[{"id": "x"}]', "lineups/1002.json": b"[]"}
    Path(raw_dir, "events/1001.json").unlink()
    for name, content in edits.items():
        Path(raw_dir, name).write_bytes(content)
    report_df = feeds.reconcile_raw_folder(spark, data_dir, raw_dir)
    statuses = {
        "events/7.json": "unrecorded",
        "events/1001.json": "vanished",
        "lineups/1002.json": "changed",
    }
    assert (
        dict(rows(report_df, "file_path", "status"))
        == dict.fromkeys(original, "recorded") | statuses
    )
    assert read_feed_files(raw_dir) == original | edits
    assert dict(rows(report_df, "file_path", "bytes")) == {
        name: len(text) for name, text in (original | edits).items()
    }
    with forbid_listing():
        assert feeds.flatten_events(spark, raw_dir).count() == 23


def test_missing_manifest_is_bootstrapped_on_first_landing_not_on_read(spark, raw_dir):
    Path(raw_dir, "events").mkdir(parents=True)
    Path(raw_dir, "events", "1.json").write_text("[1]")
    assert rows(read_raw_feed(spark, raw_dir, EVENT_FEED), "json_text") == [("[1]",)]
    assert list(read_all_files(raw_dir)) == ["events/1.json"]
    raw_feed = RawFeed(spark, raw_dir, EVENT_FEED)
    incoming_df = make_df(
        spark,
        "event_files",
        deliveries(("events/1.json", "[]"), ("events/2.json", '["é"]')),
    )
    raw_feed.land(raw_feed.not_landed(incoming_df))
    with forbid_listing():
        assert sorted(rows(read_raw_feed(spark, raw_dir, EVENT_FEED), "json_text")) == [
            ('["é"]',),
            ("[1]",),
        ]


def test_lands_and_reads_files_through_viewfs_mount(spark, tmp_path, data_dir):
    (tmp_path / "disk").mkdir()
    with settings(
        spark, {"fs.viewfs.mounttable.lake.link./feeds": (tmp_path / "disk").as_uri()}
    ):
        feeds.ingest_feeds(spark, data_dir, "viewfs://lake/feeds/raw")
        assert_matches_sql(
            feeds.flatten_events(spark, "viewfs://lake/feeds/raw"),
            "flatten_events",
            data_dir,
        )
    assert len(read_feed_files(tmp_path / "disk" / "raw")) == 5


@pytest.mark.parametrize(
    "job", [feeds.ingest_feeds, feeds.reconcile_raw_folder, warehouse.refresh_once]
)
@pytest.mark.parametrize("location", ["nofs://lake/raw", "http://archive.invalid/raw"])
def test_rejects_unsupported_location_before_running_spark_jobs(
    spark, data_dir, job, location
):
    existing_job_ids = set(spark.sparkContext.statusTracker().getJobIdsForGroup())
    with pytest.raises(UnsupportedLocation, match=location):
        job(spark, data_dir, location)
    assert (
        set(spark.sparkContext.statusTracker().getJobIdsForGroup()) <= existing_job_ids
    )


@pytest.fixture
def small_batches_only(spark, monkeypatch):
    """Fail any ``mapInArrow`` task that receives a batch larger than 1 MiB, excluding the batch's last row."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if (size := batch.slice(0, batch.num_rows - 1).nbytes) > 2**20:
            raise MemoryError(f"A batch had {size} bytes before its last row.")
        return batch

    def patched_map_in_arrow(self, function, schema):
        return original_map_in_arrow(
            self, lambda batches: function(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)


@pytest.fixture
def bulky_dir(tmp_path) -> str:
    """Write eight matches with one event each, padding their event and lineup files to about 500 KB."""
    matches, padding = range(1, 9), " " * 500_000
    return write_data(
        tmp_path / "bulky",
        match_files=deliveries(
            ("matches/1/1.json", json.dumps([{"match_id": match} for match in matches]))
        ),
        event_files=deliveries(
            *(
                (f"events/{match}.json", f'[{{"id": "{match}"}}{padding}]')
                for match in matches
            )
        ),
        lineup_files=deliveries(
            *((f"lineups/{match}.json", f"[{padding}]") for match in matches)
        ),
    )


def test_refresh_limits_arrow_batch_size_and_restores_session_config(
    spark, bulky_dir, raw_dir, small_batches_only
):
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with settings(spark, {batch_bytes_key: "32m"}):
        runs_df = warehouse.refresh_once(spark, bulky_dir, raw_dir)
        assert spark.conf.get(batch_bytes_key) == "32m"
    assert rows(runs_df, "files_landed", "match_rows", "event_rows") == [(17, 8, 8)]


def test_serve_warehouse_limits_arrow_batch_size(spark, bulky_dir, small_batches_only):
    assert ("events", 14, 8) in rows(warehouse.serve_warehouse(spark, bulky_dir))


def test_oversized_files_land_one_per_batch_and_round_trip(
    spark, raw_dir, small_batches_only
):
    payloads = {
        f"events/{match}.json": f'["{"é" * 2**20}", {match}]' for match in range(3)
    }
    RawFeed(spark, raw_dir, EVENT_FEED).land(
        make_df(spark, "event_files", deliveries(*payloads.items())).coalesce(1)
    )
    assert (
        dict(rows(read_raw_feed(spark, raw_dir, EVENT_FEED), "file_path", "json_text"))
        == payloads
    )
