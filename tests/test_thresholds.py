"""Boundary tests for the KPI thresholds and the parameters that configure them."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.operators import passing, pressing, reports
from tests.support import make_df, rows


def make_passes(player_id: int, count: int, **fields) -> list[dict]:
    return [{"player_id": player_id, **fields}] * count


def test_completion_leaderboard_requires_at_least_50_passes(spark):
    passes = (
        make_passes(1, 49)
        + make_passes(2, 50)
        + make_passes(3, 23)
        + make_passes(3, 57, pass_outcome="Out")
    )
    top_df = reports.top_pass_completion(
        passing.player_passing_stats(make_df(spark, "passes", passes))
    )
    assert rows(top_df, "place", "player_id", "completion_rate_pct") == [
        (1, 2, 100.0),
        (2, 3, 28.8),
    ]


def test_leaderboard_breaks_ties_by_lowest_player_id(spark):
    passes = [
        record
        for player_id in range(16, 0, -1)
        for record in make_passes(player_id, 2, pass_switch=True)
    ]
    top_df = reports.passing_leaders(
        passing.player_passing_stats(make_df(spark, "passes", passes)), "switches", 15
    )
    assert rows(top_df, "place", "player_id") == [(rank, rank) for rank in range(1, 16)]


MOMENTS = st.lists(
    st.tuples(st.integers(0, 12), st.integers(0, 20)), min_size=1, max_size=15
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    pressures=MOMENTS,
    recoveries=MOMENTS,
    within_events=st.integers(1, 4),
    within_millis=st.integers(1, 7),
)
def test_pressing_matches_brute_force_reference(
    spark, pressures, recoveries, within_events, within_millis
):
    base_fields = {"match_id": 1, "team": "Alba", "match_period": 1}
    events = [
        {
            **base_fields,
            "event_type": event_type,
            "event_index": index,
            "clock": f"00:00:00.{millis:03d}",
        }
        for event_type, occurrences in (
            ("Pressure", pressures),
            ("Ball Recovery", recoveries),
        )
        for index, millis in occurrences
    ]
    expected = Counter()
    for index, millis in pressures:
        gaps = [
            (rec_index - index, rec_millis - millis)
            for rec_index, rec_millis in recoveries
            if rec_index > index
        ]
        expected["by index"] += any(index_gap <= within_events for index_gap, _ in gaps)
        expected["by clock"] += any(
            0 <= time_gap <= within_millis for _, time_gap in gaps
        )
    df = make_df(spark, "match_events", events)
    success_df = pressing.timed_pressing_success(df, within_millis, within_events)
    assert rows(success_df, "index_successes", "timed_successes") == [
        (expected["by index"], expected["by clock"])
    ]
    assert rows(pressing.team_match_pressing(df, within_events)) == [
        (1, "Alba", len(pressures), expected["by index"])
    ]
