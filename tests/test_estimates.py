"""Compare sketch-based estimates with exact counts."""

from collections import defaultdict

import pytest

from matchlake.operators.passing import LENGTH_QUANTILES
from matchlake.operators.seasons import active_players
from matchlake.operators.statistics import column_sketches, merged_statistics
from matchlake.plans import analysis, warehouse
from matchlake.sources.inputs import TABLE_DATASETS, Inputs
from matchlake.sources.store import Store
from tests.support import DATASETS, read_records, rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_statistics_hold(stats_df, data_dir):
    stats_by_column = {
        (table, column): counts for table, column, *counts in rows(stats_df)
    }
    for dataset in TABLE_DATASETS.values():
        records = read_records(data_dir, dataset)
        for column in DATASETS[dataset]:
            values = [record[column] for record in records]
            row_count, null_count, distinct_count = stats_by_column.pop(
                (dataset, column)
            )
            assert (row_count, null_count) == (len(values), values.count(None))
            assert distinct_count == pytest.approx(
                len(set(values) - {None}), rel=0.2, abs=2
            )
    assert not stats_by_column


def test_catalog_statistics_are_accurate_and_persisted(spark, data_dir, request):
    database = f"analyzed_{request.node.callspec.id}"
    assert_statistics_hold(
        warehouse.analyze_tables(spark, data_dir, database), data_dir
    )
    table_metadata = dict(
        rows(spark.sql(f"DESCRIBE EXTENDED {database}.shots"), "col_name", "data_type")
    )
    assert table_metadata["Statistics"].endswith(
        f" {len(read_records(data_dir, 'shots'))} rows"
    )


def test_column_statistics(spark, data_dir):
    tables = {
        TABLE_DATASETS[name]: df
        for name, df in Inputs(spark, data_dir).tables().items()
    }
    assert_statistics_hold(
        merged_statistics(column_sketches(tables, by=["match_id"])), data_dir
    )


def test_distinct_player_estimates_match_exact_counts_and_stored_sketches(
    spark, data_dir, tmp_path
):
    seasons = {
        match["match_id"]: (match["competition"], match["season"])
        for match in read_records(data_dir, "match_results")
    }
    groups = defaultdict(list)
    for event in read_records(data_dir, "match_events"):
        if event["player_id"] is not None and event["match_id"] in seasons:
            competition, season = seasons[event["match_id"]]
            for group in [
                ("season", competition, season),
                ("competition", competition, None),
                ("all", None, None),
            ]:
                groups[group].append(event["player_id"])
    estimates = rows(analysis.approx_distinct_players(spark, data_dir, str(tmp_path)))
    assert len(estimates) == len(groups)
    for *group, event_count, player_count in estimates:
        assert event_count == len(groups[tuple(group)])
        assert player_count == pytest.approx(len(set(groups[tuple(group)])), rel=0.05)
    assert set(
        rows(
            active_players(
                Store(spark, str(tmp_path)).current().read("player_sketches")
            )
        )
    ) == set(estimates)


def test_pass_length_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for record in read_records(data_dir, "passes"):
        if record["pass_length"] is not None:
            for group in [(True, None), (False, record["team"])]:
                groups[group].append(float(record["pass_length"]))
    estimates = rows(analysis.approx_pass_length_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for all_teams, team, pass_count, *values in estimates:
        lengths = groups[all_teams, team]
        assert (
            pass_count == len(lengths)
            and values == sorted(values)
            and set(values) <= set(lengths)
        )
        for quantile, value in zip(LENGTH_QUANTILES.values(), values):
            assert (
                sum(length < value for length in lengths)
                <= (quantile + 0.01) * pass_count + 1
            )
            assert (
                sum(length <= value for length in lengths)
                >= (quantile - 0.01) * pass_count - 1
            )
