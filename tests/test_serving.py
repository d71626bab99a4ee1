"""Tests for the reporting and BI serving layer: cached views and a catalog database updated on every load."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from matchlake.jobs import serving, views
from matchlake.plans import warehouse
from matchlake.schemas import TABLES
from matchlake.sources.catalog import CatalogDatabase
from matchlake.sources.inputs import TABLE_DATASETS, Inputs
from matchlake.sources.store import Store
from matchlake.sources.views import view_definitions
from tests.awkward_data import csv_lines, make_staged_lines
from tests.support import (
    assert_matches_sql,
    read_all_files,
    physical_plan,
    read_records,
    rows,
    write_data,
)
from tests.two_matches import LOGS

MATCH = {"match_id": 1}
SHOT = {"event_id": "a", "match_id": 1}
TWO_MATCHES = [{"match_id": 2}, {"match_id": 3}]
EXPORT = make_staged_lines(
    1,
    {
        f"{name}.csv": csv_lines(name, TWO_MATCHES * (name == "matches"))
        for name in TABLES
    },
)


def get_table_statistics(session: SparkSession, table: str) -> dict:
    return json.loads(
        session.sql(f"DESCRIBE EXTENDED {table}_parts AS JSON").first()[0]
    )["statistics"]


def assert_exact_statistics(spark: SparkSession, warehouse_dir: str) -> None:
    column_stats = {
        row[:2]: row[2:] for row in rows(warehouse.analyze_tables(spark, warehouse_dir))
    }
    for name, dataset in TABLE_DATASETS.items():
        stored_rows = Inputs(spark, warehouse_dir).table(name).collect()
        for column in TABLES[name].columns:
            values = [row[column] for row in stored_rows]
            distinct_count = pytest.approx(len(set(values) - {None}), abs=2)
            assert column_stats.pop((dataset, column)) == (
                len(values),
                values.count(None),
                distinct_count,
            )
    assert not column_stats


@pytest.fixture(autouse=True)
def no_views_afterwards(spark):
    yield
    views.drop_views(spark)


@pytest.mark.parametrize(
    ("job", "datasets", "view", "sizes"),
    [
        (
            warehouse.publish_dataset,
            {"match_results": TWO_MATCHES},
            "match_xg_summary",
            [1, 2],
        ),
        (
            warehouse.load_warehouse,
            {"staged_lines": EXPORT},
            "match_xg_summary",
            [0, 2],
        ),
        (warehouse.merge_match_results, LOGS, "match_xg_summary", [1, 3]),
        (warehouse.replace_match_events, LOGS, "player_shooting_stats", [1, 4]),
    ],
)
def test_every_publishing_job_refreshes_cached_views(
    spark, tmp_path, job, datasets, view, sizes
):
    target = str(tmp_path / "warehouse")
    first_job = job if job is warehouse.load_warehouse else warehouse.publish_dataset
    first_job(
        spark,
        write_data(
            tmp_path / "first", match_results=[MATCH], match_events=[SHOT], shots=[SHOT]
        ),
        target,
    )
    warehouse.publish_kpi_views(spark, target)
    initial_count = spark.table(view).count()
    job(spark, write_data(tmp_path / "second", **datasets), target)
    assert [
        initial_count,
        spark.table(view).count(),
    ] == sizes and spark.catalog.isCached(view)


def test_open_session_sees_reloaded_data_without_refresh(
    spark, sample_dir, awkward_dir, tmp_path
):
    reader = spark.newSession()
    assert int(reader.conf.get("spark.sql.filesourceTableRelationCacheSize")) > 0
    warehouse.create_warehouse(spark, sample_dir, "served", str(tmp_path), loads=1)
    for name in views.CONTROL_COLUMNS:
        assert_matches_sql(reader.table(f"served.{name}"), name, sample_dir)
    summary_df = reader.table("served.match_xg_summary")
    assert summary_df.count() == 50 and reader.table("served.players").count() > 100
    warehouse.serve_bi_database(spark, awkward_dir, "served", str(tmp_path))
    for name in views.CONTROL_COLUMNS:
        assert_matches_sql(reader.table(f"served.{name}"), name, awkward_dir)
    assert_matches_sql(reader.table("served.players"), "distinct_players", awkward_dir)
    assert summary_df.count() == len(read_records(awkward_dir, "match_results")) != 50
    for name in TABLES:
        assert (
            get_table_statistics(reader, f"served.{name}")["num_rows"]
            == reader.table(f"served.{name}").count()
        )


def test_incremental_refresh_updates_served_tables_and_statistics(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    target = str(tmp_path / "a warehouse")
    reader = spark.newSession()
    initial_dir = write_data(
        tmp_path / "early", **LOGS | {"event_files": LOGS["event_files"][:1]}
    )
    assert ("events", 14, 13) in rows(
        warehouse.serve_warehouse(spark, initial_dir, "growing", raw_dir, target)
    )
    assert reader.table("growing.match_xg_summary").count() == 1
    warehouse.refresh_once(spark, write_data(tmp_path / "all", **LOGS), raw_dir, target)
    assert len(Store(spark, target).current().folders("events")) == 2
    assert reader.table("growing.match_xg_summary").count() == 2
    assert [
        get_table_statistics(reader, f"growing.{name}")["num_rows"] for name in TABLES
    ] == [2, 5, 22, 5, 3, 4]
    assert not list(Path(target, "_catalog").rglob("*.parquet"))
    assert_exact_statistics(spark, target)


def test_retired_files_are_excluded_from_queries_and_statistics(spark, tmp_path):
    def make_table_df(name: str, ids: range) -> DataFrame:
        ids_df = spark.range(ids.start, ids.stop, 1, len(ids)).toDF("match_id")
        return (
            Inputs(spark, empty_data_dir)
            .table(name)
            .limit(0)
            .unionByName(ids_df, allowMissingColumns=True)
        )

    store = Store(spark, str(tmp_path / "warehouse"))
    empty_data_dir = write_data(tmp_path / "nothing")
    with store.publish() as draft:
        draft.replace({name: make_table_df(name, range(3)) for name in TABLE_DATASETS})
    database = serving.register_warehouse(store, "reloaded", statistics="sizes")
    size_only_stats = get_table_statistics(spark, "reloaded.shots")
    assert size_only_stats["size_in_bytes"] > 0 and not size_only_stats["num_rows"]
    assert ("shots", "match_id", 3, 0, 3) in rows(database.analyze(["shots"]))
    for old_id, new_ids, expected_ids in [
        (0, range(7, 9), [1, 2, 7, 8]),
        (1, range(9, 10), [2, 7, 8, 9]),
    ]:
        with views.republished(store) as draft:
            draft.replace_by_id(
                {"shots": make_table_df("shots", new_ids)},
                spark.sql(f"SELECT {old_id}L AS match_id"),
            )
        assert draft.retired_files("shots")
        assert sorted(rows(spark.table("reloaded.shots"), "match_id")) == [
            (match_id,) for match_id in expected_ids
        ]
    assert_exact_statistics(spark, store.root.uri)
    existing_files = read_all_files(tmp_path / "warehouse" / "shots")
    with views.republished(store) as draft:
        draft.replace({"shots": make_table_df("shots", range(1))})
    assert spark.table("reloaded.shots").count() == 1
    assert (
        existing_files.keys() < read_all_files(tmp_path / "warehouse" / "shots").keys()
    )


def test_declare_rejects_incompatible_existing_table(spark, empty_dir, tmp_path):
    database = CatalogDatabase(spark, "occupied", str(tmp_path))
    database.attach("shots", TABLES["shots"], f"{empty_dir}/shots.parquet")
    with pytest.raises(ValueError, match="another form"):
        database.declare(TABLES["shots"])


def test_ranking_view_handles_sparse_and_clustered_ids_without_global_window(spark):
    rng = random.Random(0)
    ids = sorted(
        {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (4, 18, 34, 50, 63)
            for _ in range(60)
        }
    )
    players = [
        (player, name, rng.randint(1, 3))
        for player in [-(2**63), *ids, 2**63 - 1, None]
        for name in "ab"
    ]
    passes = [
        (player, name, "Alba", True)
        for player, name, count in players
        for _ in range(count)
    ]
    schema = (
        "player_id bigint, player_name string, team string, pass_through_ball boolean"
    )
    spark.createDataFrame(passes, schema).createOrReplaceGlobalTempView("passes")
    ranking_df = spark.sql(view_definitions("global_temp")["top_chance_creators"])
    spark.catalog.dropGlobalTempView("passes")
    expected = [
        (rank, *player)
        for rank, player in enumerate(sorted(players, key=lambda player: -player[2]), 1)
    ]
    assert (
        sorted(rows(ranking_df, "place", "player_id", "player_name", "key_passes"))
        == expected
    )
    assert "SinglePartition" not in physical_plan(ranking_df)
