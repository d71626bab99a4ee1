"""Jobs scoped to one tournament read and overwrite only that tournament's partitions."""

from pathlib import Path

import pytest

from matchlake.jobs import tournaments
from matchlake.plans import kpis, warehouse
from matchlake.sources.inputs import TABLE_DATASETS, Inputs
from matchlake.sources.store import Store
from matchlake.sources.tournament_folders import get_partition_folders
from tests.support import assert_same_rows, rows, write_data
from tests.two_matches import LOGS

SEASONS = {
    1: ("Cup", "2024"),
    2: ("Cup", "2023/24"),
    3: ("cup", "2024"),
    4: (None, "2024"),
    5: ("", None),
}


def write_season_data(folder: Path, seasons: dict[int, tuple], goals: int) -> str:
    """Write a result with `goals` goals per match in `seasons`, and as many pressures for match IDs 1-6 and null."""
    matches = [
        {
            "match_id": match_id,
            "competition": competition,
            "season": season,
            "home_score": goals,
            "away_score": 0,
        }
        for match_id, (competition, season) in seasons.items()
    ]
    events = [
        {
            "event_id": f"{match_id}-{i}",
            "match_id": match_id,
            "team": "Alba",
            "event_type": "Pressure",
        }
        for match_id in [*range(1, 7), None]
        for i in range(goals)
    ]
    return write_data(folder, match_results=matches, match_events=events)


def corrupt_other_tournaments(store: Store, competition: str, season: str) -> None:
    """Corrupt the Parquet files of all other tournaments so that any attempt to read them fails the test."""
    version = store.current()
    for table in version.tables:
        for folder in set(version.folders(table)) - set(
            get_partition_folders(version, table, competition, season)
        ):
            for file in Path(store.root.path(folder).removeprefix("file:")).glob(
                "*.parquet"
            ):
                file.write_text("not Parquet")


def test_partitioned_copy_matches_source_for_every_filter(spark, tmp_path, hot_groups):
    data_dir = write_season_data(tmp_path / "data", SEASONS, goals=9)
    out_dir = str(tmp_path / "a copy")
    warehouse.partition_by_tournament(spark, data_dir, out_dir)
    for filters in [
        (None, None),
        ("Cup", "2024"),
        ("Cup", None),
        (None, "2024"),
        ("", None),
        ("Shield", None),
    ]:
        for table in ("matches", "events"):
            source_df, partitioned_df = (
                Inputs(spark, folder, *filters).table(table)
                for folder in (data_dir, out_dir)
            )
            assert_same_rows(rows(partitioned_df), rows(source_df))


def test_tournament_rerun_does_not_read_or_overwrite_other_partitions(spark, tmp_path):
    facts = Store(spark, str(tmp_path / "facts"))
    reports = Store(spark, str(tmp_path / "reports"))
    warehouse.tournament_reports(
        spark, write_season_data(tmp_path / "first", SEASONS, goals=1), reports.root.uri
    )
    before = reports.current()
    warehouse.partition_by_tournament(
        spark, write_season_data(tmp_path / "second", SEASONS, goals=5), facts.root.uri
    )
    corrupt_other_tournaments(facts, "Cup", "2024")
    pressing_df = kpis.tournament_pressing_stats(
        spark, facts.root.uri, competition="Cup", season="2024"
    )
    assert rows(pressing_df) == [("Cup", "2024", "Alba", 1, 5, 5.0, 0.0)]
    leaderboards_df = warehouse.tournament_reports(
        spark, facts.root.uri, reports.root.uri, "Cup", "2024"
    )

    expected = [
        (*partition, 5 if match_id == 1 else 1)
        for match_id, partition in SEASONS.items()
    ]
    after = reports.current()
    partition_columns = ["competition", "season"]
    assert_same_rows(
        rows(after.read("tournament_overview"), *partition_columns, "total_goals"),
        expected,
    )
    all_leaderboards = rows(
        tournaments.leaderboards(after), *partition_columns, "score"
    )
    assert_same_rows(
        all_leaderboards,
        [(*partition, float(goals)) for *partition, goals in expected] * 2,
    )
    replaced = {
        folder
        for table in before.tables
        for folder in get_partition_folders(before, table, "Cup", "2024")
    }
    unused_paths = tuple(reports.unused_paths())
    assert len(replaced) == 3 and set(map(reports.root.path, replaced)) <= set(
        unused_paths
    )
    for table in before.tables:
        assert set(before.folders(table)) - replaced <= set(after.folders(table))
        assert not any(
            reports.root.path(folder).startswith(unused_paths)
            for folder in after.folders(table)
        )
    corrupt_other_tournaments(reports, "Cup", "2024")
    assert sorted(rows(leaderboards_df, "board", "score")) == [
        ("gaps", 5.0),
        ("pressing", 5.0),
    ]


def test_tournament_refresh_handles_matches_moving_between_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path / "copy"))
    warehouse.partition_by_tournament(
        spark, write_season_data(tmp_path / "first", SEASONS, goals=1), store.root.uri
    )
    unaffected_folders = get_partition_folders(store.current(), "events", "", None)
    updated_seasons = SEASONS | {1: SEASONS[3], 2: SEASONS[1], 6: SEASONS[1]}
    updated_dir = write_season_data(tmp_path / "second", updated_seasons, goals=2)
    row_counts_df = warehouse.partition_by_tournament(
        spark, updated_dir, store.root.uri, "Cup", "2024"
    )
    assert_same_rows(
        rows(
            row_counts_df, "listed", "competition", "season", "match_rows", "event_rows"
        ),
        [
            (True, "Cup", "2024", 2, 4),
            (True, "cup", "2024", 2, 3),
            (True, None, "2024", 1, 1),
            (True, "", None, 1, 1),
            (False, None, None, 0, 1),
        ],
    )
    assert (
        get_partition_folders(store.current(), "events", "", None)
        == unaffected_folders
        != []
    )


def test_partitioned_copy_reads_correctly_after_another_job_modifies_it(
    spark, tmp_path
):
    events = [
        {"event_id": str(match_id), "match_id": match_id} for match_id in (1, 2, 1001)
    ]
    matches = [
        {"match_id": match_id, "competition": name}
        for match_id, name in [(1, "Cup"), (2, "B"), (1001, "Cup")]
    ]
    data_dir = write_data(tmp_path, match_results=matches, match_events=events, **LOGS)
    out_dir = str(tmp_path / "copy")
    assert (
        warehouse.partition_by_tournament(spark, data_dir, out_dir, "Cup").count() == 1
    )
    warehouse.replace_match_events(spark, data_dir, out_dir)
    assert [
        Inputs(spark, out_dir, *filters).events.count() for filters in [(), ("Cup",)]
    ] == [1 + 13 + 9, 1 + 13]
    assert set(Store(spark, out_dir).current().tables) == set(TABLE_DATASETS)
    with pytest.raises(ValueError, match="not partitioned"):
        warehouse.partition_by_tournament(spark, data_dir, out_dir, "Cup")
