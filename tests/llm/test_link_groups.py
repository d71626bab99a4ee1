"""Tests for merging per-group link results into each item's link count and connected component."""

from matchlake.llm.link_groups import merge_link_results
from matchlake.operators.components import smallest_connected
from tests.support import assert_same_rows, rows


def test_connected_components_runs_only_on_roots_that_share_an_item(
    spark, as_if_large, monkeypatch
):
    resolved_groups = [range(100, 140), (50, 51), (50, 52)]
    chained_groups = [(7, 9), (3, 9), (3, 8), (-1, 8), (7, *range(10, 20))]
    groups = [*resolved_groups, *chained_groups]
    searched_nodes = []

    def spy_smallest_connected(links):
        searched_nodes.extend(node for link in rows(links) for node in link)
        return smallest_connected(links)

    monkeypatch.setattr(
        "matchlake.llm.link_groups.smallest_connected", spy_smallest_connected
    )
    records = [(item, min(group), len(group) - 1) for group in groups for item in group]
    result = merge_link_results(
        spark.createDataFrame(records, "id long, root long, links long")
    )
    expected = [
        (item, sum(len(group) - 1 for group in groups if item in group), min(component))
        for component in [range(100, 140), (50, 51, 52), set().union(*chained_groups)]
        for item in component
    ]
    assert_same_rows(rows(result), expected)
    assert set(searched_nodes) == {-1, 3, 7}
