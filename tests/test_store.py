"""Tests that store versions are published atomically and updates rewrite only the affected files."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, raise_error, when

from matchlake.sources.live_tables import LiveTable, sum_by
from matchlake.sources.store import Store
from tests.support import assert_same_rows, rows, settings


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def test_failed_write_preserves_previous_version(spark, store):
    with store.publish() as draft:
        draft.replace({"one": spark.range(1), "other": spark.range(1)})
    with pytest.raises(Exception, match="disk on fire"), store.publish() as draft:
        draft.replace({"one": spark.range(5)})
        draft.replace(
            {"other": spark.range(5).filter(raise_error("disk on fire").isNull())}
        )
    assert [store.current().read(name).count() for name in ("one", "other")] == [1, 1]
    with store.publish() as draft:
        draft.replace({"one": spark.range(3)})
    assert [store.current().read(name).count() for name in ("one", "other")] == [3, 1]


def test_readers_have_snapshot_isolation(spark, store):
    with store.publish() as draft:
        draft.replace({"numbers": spark.range(2)})
    snapshot = store.current()
    with store.publish() as draft:
        draft.replace({"numbers": spark.range(0)})
        assert store.current().number == 1
    assert (
        snapshot.read("numbers").count(),
        store.current().read("numbers").count(),
    ) == (2, 0)


def test_old_version_folders_are_listed_as_unused(spark, store):
    locations = []
    for _ in range(2):
        with store.publish() as draft:
            draft.replace({"numbers": spark.range(2)})
        locations.append(store.current().location("numbers"))
    assert store.unused_paths() == locations[:1]


def test_concurrent_write_conflict_fails_later_commit(store):
    with pytest.raises(FileExistsError), store.publish() as slow_draft:
        slow_draft.notes["writer"] = "slow"
        with store.publish() as fast_draft:
            fast_draft.notes["writer"] = "fast"
    assert store.current().notes == {"writer": "fast"}


def test_current_returns_latest_version(store):
    for version in range(19):
        assert store.current().number == version
        with store.publish():
            pass


def test_reading_unpublished_table_raises(store):
    with pytest.raises(FileNotFoundError, match="matches"):
        store.current().read("matches")


def test_replace_by_id_rewrites_only_affected_files(spark, store):
    def make_batch(value, *ids):
        return spark.createDataFrame(
            [(row_id, value) for row_id in ids], "id long, value string"
        ).coalesce(1)

    with store.publish() as draft:
        draft.write(
            "t",
            make_batch("old", 1, 2, 3, None, 8, 9).repartitionById(
                2, expr("if(id > 3, 1, 0)")
            ),
        )
    for value in ("new", "newer"):
        with store.publish() as draft:
            draft.replace_by_id({"t": make_batch(value, 1, 1)}, spark.range(1, 3))
    expected = [
        (1, "newer"),
        (1, "newer"),
        (3, "old"),
        (None, "old"),
        (8, "old"),
        (9, "old"),
    ]
    assert_same_rows(rows(store.current().read("t")), expected)
    assert set(rows(spark.read.parquet(*store.unused_paths()), "id")) == {
        (1,),
        (2,),
        (3,),
        (None,),
    }
    # Deliberately corrupt the retired files to verify that readers never open them.
    for path in store.unused_paths():
        unused_path = Path(path.removeprefix("file:"))
        for file in (
            unused_path.glob("*.parquet") if unused_path.is_dir() else [unused_path]
        ):
            file.write_text("not Parquet")
    assert_same_rows(rows(store.current().read("t")), expected)


def test_repeated_reloads_keep_folder_and_retired_file_counts_bounded(
    spark, store, monkeypatch
):
    monkeypatch.setattr("matchlake.sources.store.MAX_RETIRED_FILES", 2)
    with store.publish() as draft:
        draft.write("t", spark.range(0, 6, 1, 6))
    for i in range(50):
        update_df = spark.range(i % 4, i % 4 + 1, 1, 1)
        # Force one task per file so each ID stays in its own file, even on machines with few cores.
        with settings(
            spark, {"spark.sql.files.minPartitionNum": "8"}
        ), store.publish() as draft:
            draft.replace_by_id({"t": update_df}, update_df)
        # At most one folder for each of the four reloaded IDs, plus one for the remaining IDs.
        assert len(draft.folders("t")) <= 5 and len(draft.retired_files("t")) <= 2
    assert sorted(rows(store.current().read("t"))) == [(row_id,) for row_id in range(6)]


def test_live_table_compaction_preserves_content(spark, store):
    totals = LiveTable("totals", sum_by(["id"]))
    for step in range(18):
        with store.publish() as draft:
            amount = when(col("id") == 0, 1).otherwise((-1) ** step).alias("amount")
            totals.add(draft, spark.range(0, 2, 1, 1).select("id", amount))
    assert len(store.current().folders("totals")) == 4
    assert rows(totals.read(store.current())) == [(0, 18)]
