"""Streaming jobs give the same result however the input is cut into runs, and whenever they crash."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, from_json, lit, spark_partition_id

from matchlake.plans import feeds, live
from matchlake.sources.feeds import EVENT_FEED, get_invalid_deliveries
from matchlake.sources.inputs import BATCH_BYTES_SETTING, Inputs
from matchlake.sources.store import Store
from matchlake.streaming import corrections, event_files, first_reports
from tests import awkward_data
from tests.support import (
    KICK_OFF,
    add_part_file,
    assert_matches_sql,
    crash_after_publishing,
    crash_before_publishing,
    deliveries,
    make_df,
    physical_plan,
    rows,
    settings,
    write_data,
)
from tests.two_matches import LOGS as DELIVERED

LOGS = ["match_files", "event_files", "lineup_files"]

# Each job's streamed datasets, and the column by which it needs them ordered, if any.
JOBS = {
    live.stream_upsert_events: (["live_events"], None),
    live.stream_match_xg: (["live_events"], None),
    live.stream_passing_stats: (["live_events"], None),
    live.stream_pressure_success: (["live_events"], None),
    live.stream_feed_lateness: (["live_events"], None),
    live.stream_team_momentum: (["live_events"], None),
    live.stream_play_spells: (["live_events"], None),
    live.stream_match_readiness: (LOGS, None),
    live.incremental_ingest: (["event_files"], "delivery_id"),
}


@pytest.mark.parametrize("plan", JOBS)
def test_runs_crashes_and_compaction_do_not_change_the_result(
    spark, tmp_path, monkeypatch, plan
):
    monkeypatch.setattr("matchlake.sources.live_tables._FOLDERS_PER_MERGE", 2)
    streamed, order = JOBS[plan]
    datasets = awkward_data.build_datasets(seed=2)
    pending = {name: datasets.pop(name) for name in streamed}
    data_dir = write_data(tmp_path / "data", **datasets)
    state_dir = str(tmp_path / "state")

    def deliver(third: int) -> None:
        for name, records in pending.items():
            ordered = (
                sorted(records, key=lambda record: record[order]) if order else records
            )
            add_part_file(
                data_dir,
                name,
                ordered[third * len(records) // 3 : (third + 1) * len(records) // 3],
            )

    deliver(0)
    plan(spark, data_dir, state_dir)
    deliver(1)
    for crash in (crash_before_publishing, crash_after_publishing):
        with pytest.raises(StreamingQueryException, match="Crash"), crash():
            plan(spark, data_dir, state_dir)
    deliver(2)
    assert_matches_sql(plan(spark, data_dir, state_dir), plan.__name__, data_dir)
    assert_matches_sql(plan(spark, data_dir, state_dir), plan.__name__, data_dir)


def message(event_id: str, second: float, delay: float = 1, **fields) -> dict:
    occurred = KICK_OFF + timedelta(seconds=second)
    times = {"occurred_at": occurred, "sent_at": occurred + timedelta(seconds=delay)}
    return {
        "event_id": event_id,
        "revision": 0,
        "match_id": 1,
        "team": "Alba",
        "event_type": "Pass",
        **times,
        **fields,
    }


@pytest.fixture
def feed(spark, tmp_path):
    """Deliver some messages, let a job catch up, and return its result."""
    data_dir = write_data(tmp_path / "data")

    def deliver(plan, *messages):
        add_part_file(data_dir, "live_events", messages)
        return plan(spark, data_dir, str(tmp_path / "state"))

    return deliver


def test_a_late_event_unites_two_spells(feed):
    first = [
        message("a", 0),
        message("b", 20),
        message("c", 60),
        message("d", 80.000001),
    ]
    assert sorted(rows(feed(live.stream_play_spells, *first), "event_count")) == [
        (1,),
        (1,),
        (2,),
    ]
    assert sorted(
        rows(
            feed(live.stream_play_spells, message("e", 40, delay=600), first[0]),
            "event_count",
        )
    ) == [(1,), (4,)]


def test_a_correction_moves_a_goal_and_a_stale_report_does_not_move_it_back(feed):
    goal = {"event_type": "Shot", "shot_detail": {"xg": 0.125, "outcome": "Goal"}}
    assert rows(feed(live.stream_match_xg, message("a", 0, **goal))) == [
        (1, "Alba", 1, 1, 1, 0.13)
    ]
    assert rows(
        feed(live.stream_match_xg, message("a", 0, revision=2, team="Borea", **goal))
    ) == [(1, "Borea", 1, 1, 1, 0.13)]
    assert rows(feed(live.stream_match_xg, message("a", 0, revision=1, **goal))) == [
        (1, "Borea", 1, 1, 1, 0.13)
    ]
    assert rows(feed(live.stream_match_xg, message("a", 0, revision=3))) == []


def test_a_flood_of_copies_counts_once(feed):
    flood = [message("a", 0)] * 25_000 + [message("b", 1)]
    assert rows(feed(live.stream_team_momentum, *flood), "event_count") == [(2,)] * 3


def test_momentum_sets_late_and_incomplete_messages_aside(spark, feed, tmp_path):
    late = message("late", 0, delay=600.001)
    others = [
        message("last moment", 0, delay=600),
        message("early", 0, delay=-1),
        message("teamless", 0, team=None),
    ]
    assert (
        rows(feed(live.stream_team_momentum, late, late, *others), "event_count")
        == [(1,)] * 3
    )
    set_aside = first_reports.REJECTED_REPORTS.read(
        Store(spark, str(tmp_path / "state" / "set_aside")).current()
    )
    assert sorted(rows(set_aside, "event_id", "reason")) == [
        ("early", "not_on_time"),
        ("late", "not_on_time"),
        ("teamless", "incomplete"),
    ]


def test_incremental_ingest_receives_and_quarantines_each_delivery_once(
    spark, awkward_dir, tmp_path
):
    for runs in (1, 3):
        assert_matches_sql(
            live.incremental_ingest(spark, awkward_dir, str(tmp_path), runs),
            "incremental_ingest",
            awkward_dir,
        )
    assert (
        spark.read.parquet(str(tmp_path / "inbox")).count()
        == Inputs(spark, awkward_dir).deliveries.events.count()
    )
    quarantined = event_files.QUARANTINE.read(Store(spark, str(tmp_path)).current())
    expected = get_invalid_deliveries(
        Inputs(spark, awkward_dir).log(EVENT_FEED), EVENT_FEED
    )
    assert sorted(rows(quarantined, "delivery_id", "reason")) == sorted(
        rows(expected, "delivery_id", "reason")
    )


def test_a_job_can_keep_running(spark, tmp_path):
    data_dir = write_data(tmp_path / "data")
    store = Store(spark, str(tmp_path / "state"))
    query = corrections.start_scoreboard_stream(
        Inputs(spark, data_dir).live_stream, store, every="100 milliseconds"
    )
    try:
        for shots in (1, 2):
            add_part_file(
                data_dir,
                "live_events",
                [message(str(shots), 0, event_type="Shot", shot_detail={})],
            )
            query.processAllAvailable()
            assert rows(corrections.scoreboard(store.current()), "shot_count") == [
                (shots,)
            ]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("plan", "expected"),
    [(live.stream_team_momentum, 15), (live.stream_play_spells, 5)],
)
def test_no_message_is_lost_when_batches_come_in_reverse_order(
    spark, tmp_path, plan, expected
):
    data_dir = write_data(tmp_path / "data")
    state_dir = str(tmp_path / "state")
    for days_ago in range(5):
        add_part_file(
            data_dir,
            "live_events",
            [message(str(days_ago), -86_400 * days_ago), message("0", 0)],
        )
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert (
            rows(plan(spark, data_dir, state_dir), "event_count") == [(1,)] * expected
        )
    assert Store(spark, state_dir).current().number >= 5


@pytest.mark.parametrize(
    ("first_id", "runs"), [(2**60 + 1, 1), (2**63 - 5, 2), (-(2**60) - 7, 3), (-2, 2)]
)
def test_incremental_ingest_takes_every_file_whatever_its_id(
    spark, tmp_path, first_id, runs
):
    log = deliveries(
        *((f"events/{number}.json", "[{}]") for number in range(5)), first_id=first_id
    )
    taken = live.incremental_ingest(
        spark, write_data(tmp_path, event_files=log), runs=runs
    )
    assert sorted(rows(taken, "delivery_id", "event_rows")) == [
        (first_id + number, 1) for number in range(5)
    ]


def test_incremental_ingest_takes_every_file_of_a_raw_folder_or_a_stream(
    spark, tmp_path
):
    data_dir = write_data(tmp_path / "data", **DELIVERED)
    raw_dir = str(tmp_path / "raw")
    feeds.ingest_feeds(spark, data_dir, raw_dir)
    store = Store(spark, str(tmp_path / "state"))
    event_files.start_event_file_stream(
        Inputs(spark, data_dir).delivery_streams.events, store
    ).awaitTermination()
    for taken in (
        live.incremental_ingest(spark, raw_dir),
        event_files.summarize_ingested_files(store.current()),
    ):
        assert sorted(rows(taken, "match_id", "event_rows")) == [(1001, 13), (1002, 9)]


def test_folded_revisions_still_beat_stale_ones_and_a_filter_reaches_the_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corrections, "MIN_ROWS_TO_FOLD", 1)
    data_dir = write_data(
        tmp_path / "data",
        match_events=[{"event_id": name, "match_id": 1} for name in "ab"],
    )
    store = Store(spark, str(tmp_path / "state"))
    for batch in (
        [("a", 2, None), ("c", 0, "Alba")],
        [("a", 1, "Stale"), ("c", 1, "Borea")],
    ):
        messages = [
            message(name, 0, revision=number, team=team) for name, number, team in batch
        ]
        add_part_file(data_dir, "live_events", messages)
        events = live.stream_upsert_events(spark, data_dir, store.root.uri)
    expected = [
        ("a", "updated", 2, None),
        ("b", "kept", None, None),
        ("c", "inserted", 1, "Borea"),
    ]
    assert sorted(rows(events, "event_id", "change", "revision", "team")) == expected
    assert [
        store.current().read(name).count() for name in ("history", "revisions")
    ] == [3, 1]
    plan = physical_plan(events.filter("match_id = 1"))
    assert "EqualTo(match_id,1)" in plan and "FullOuter" not in plan


def random_messages(
    spark, template: DataFrame, numbers: range, revision: int
) -> DataFrame:
    """Shots, passes, pressures and recoveries in turn, with ids that are scattered like UUIDs."""
    messages = spark.range(numbers.start, numbers.stop, 1, 1).selectExpr(
        "md5(string(id)) AS event_id",
        f"if(id % 4 < 2, {revision}, 0) AS revision",
        "id div 8 AS match_id",
        "'Alba' AS team",
        "int(id % 8) AS event_index",
        "array('Shot', 'Pass', 'Pressure', 'Ball Recovery')[id % 4] AS event_type",
    )
    details = {
        name: from_json(lit("{}"), kind)
        for name, kind in template.dtypes
        if name.endswith("_detail")
    }
    return template.unionByName(messages.withColumns(details), allowMissingColumns=True)


# How to start each job, and the total that it must have reached after so many different messages.
KEYED_JOBS = {
    "events": (
        lambda data, store: corrections.start_event_upsert_stream(
            data.live_stream, data.events, store
        ),
        lambda version: corrections.read_current_events(version).select(count("*")),
    ),
    "scoreboard": (
        lambda data, store: corrections.start_scoreboard_stream(
            data.live_stream, store
        ),
        lambda version: corrections.scoreboard(version).select(4 * F.sum("shot_count")),
    ),
    "passing": (
        lambda data, store: corrections.start_passing_stream(
            data.live_stream, data.passes, store
        ),
        lambda version: corrections.read_passing_stats(version).select(
            4 * F.sum("total_passes")
        ),
    ),
    "pressing": (
        lambda data, store: first_reports.start_pressing_stream(
            data.live_stream, store
        ),
        lambda version: first_reports.PRESSING.read(version).select(
            4 * F.sum("successful_pressures")
        ),
    ),
}


@pytest.mark.parametrize("job", KEYED_JOBS)
def test_a_batch_of_5000_keys_reads_no_more_against_ten_times_the_history(
    spark, tmp_path, job
):
    (start, messages_counted), template, lookups = (
        KEYED_JOBS[job],
        make_df(spark, "live_events", []),
        [],
    )
    for history in (4_000, 40_000):
        data_dir, state_dir = (
            write_data(tmp_path / f"data{history}"),
            tmp_path / f"state{history}",
        )
        data = Inputs(spark, data_dir)
        store = Store(spark, str(state_dir))
        for revision, numbers in enumerate(
            [range(history), range(history - 2_000, history + 3_000)]
        ):
            stored = {file: file.read_bytes() for file in state_dir.rglob("*.parquet")}
            # This damage is made up for the test: a batch must not open what earlier ones have stored.
            for file in stored:
                file.write_text("not Parquet")
            messages = random_messages(spark, template, numbers, revision)
            messages.write.parquet(f"{data_dir}/live_events.parquet", "append")
            query = start(data, store)
            query.awaitTermination()
            for file, content in stored.items():
                file.write_bytes(content)
        assert rows(messages_counted(store.current())) == [(history + 3_000,)]
        (progress,) = query.recentProgress
        (state,) = progress.stateOperators
        assert (
            0 < progress.numInputRows <= 5_000
            and "rocksdbGetCount" in state.customMetrics
        )
        lookups.append(state.numRowsUpdated)
    assert 0 < lookups[1] == lookups[0] <= 10_000


def test_history_that_is_replayed_after_its_corrections_still_loses_to_them(
    spark, tmp_path
):
    data_dir = write_data(
        tmp_path,
        live_events=[message(name, 0, revision=1, team="Borea") for name in "ab"],
    )
    for name in "abc":
        add_part_file(data_dir, "match_events", [{"event_id": name, "team": "Alba"}])
    with settings(
        spark, {BATCH_BYTES_SETTING: "1", "spark.sql.files.maxRecordsPerFile": "1"}
    ):
        events = live.stream_upsert_events(spark, data_dir, str(tmp_path / "state"))
    expected = [
        ("a", "updated", "Borea"),
        ("b", "updated", "Borea"),
        ("c", "kept", "Alba"),
    ]
    assert sorted(rows(events, "event_id", "change", "team")) == expected
    assert Store(spark, str(tmp_path / "state")).current().notes["last_batch"] >= 2


@pytest.mark.parametrize(
    ("job", "dataset"), [("events", "match_events"), ("passing", "passes")]
)
def test_the_state_has_as_many_partitions_as_its_history_needs(
    spark, tmp_path, monkeypatch, job, dataset
):
    monkeypatch.setattr("matchlake.streaming.keyed_state.ROWS_PER_TASK", 4)
    data_dir = write_data(
        tmp_path / "data",
        **{dataset: [{"event_id": str(number)} for number in range(10)]},
    )
    start = KEYED_JOBS[job][0]
    store = Store(spark, str(tmp_path / "state"))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        query = start(Inputs(spark, data_dir), store)
        query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (state.numShufflePartitions, state.numRowsUpdated) == (3, 10)
    assert len(store.current().read(corrections.ORIGINALS).inputFiles()) == 3


def test_many_revisions_meet_the_history_without_shuffling_its_untouched_rows(
    spark, tmp_path
):
    def events(first: int, last: int, change: str) -> DataFrame:
        return spark.range(first, last, 1, 1).selectExpr(
            "string(id) AS event_id", f"'{change}' AS change"
        )

    store = Store(spark, str(tmp_path))
    with store.publish() as draft:
        draft.write(corrections.HISTORY, events(0, 20_000, "kept"))
        corrections.REVISIONS.add(
            draft, events(10_000, 120_000, "revised").withColumn("version", lit(1))
        )
        draft.notes["revised_rows"] = 110_000
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        current = rows(
            corrections.read_current_events(store.current()).withColumn(
                "task", spark_partition_id()
            )
        )
    expected = [
        (number, "kept" if number < 10_000 else "revised") for number in range(120_000)
    ]
    assert (
        sorted((int(event_id), change) for event_id, change, _ in current) == expected
    )
    # One task reads the history, and a shuffle would deal its rows out evenly.
    assert (
        max(Counter(task for _, change, task in current if change == "kept").values())
        > 9_000
    )


def test_a_correction_can_turn_a_pass_into_something_else(feed):
    long = message("a", 0, pass_detail={"yards": 25.1, "outcome": "Out"})
    short = message("b", 0, pass_detail={"yards": 25.0})
    columns = ["total_passes", "progressive_passes", "completion_rate_pct"]
    assert rows(feed(live.stream_passing_stats, long, short), *columns) == [
        (2, 1, 50.0)
    ]
    correction = long | {"revision": 1, "event_type": "Carry"}
    assert rows(feed(live.stream_passing_stats, correction), *columns) == [
        (1, 0, 100.0)
    ]


def test_a_recovery_rewards_pressures_that_arrive_after_it(feed):
    recoveries = [
        message(f"r{index}", 0, event_type="Ball Recovery", event_index=index)
        for index in (7, 8)
    ]
    assert rows(feed(live.stream_pressure_success, *recoveries)) == []
    pressures = [
        message(f"p{index}", 0, event_type="Pressure", event_index=index)
        for index in (1, 2, 6, 6, 8)
    ]
    assert rows(feed(live.stream_pressure_success, *pressures)) == [(1, "Alba", 4, 2)]


def test_lateness_is_counted_on_the_day_of_sending(feed):
    on_time = message("a", 0, delay=600)
    late = message("b", 0, delay=1200.5)
    feed(live.stream_feed_lateness, on_time, late)
    correction = message("a", 0, delay=900, revision=1)
    untimed = message("c", 0, occurred_at=None)
    assert sorted(rows(feed(live.stream_feed_lateness, late, correction, untimed))) == [
        (date(2025, 8, 2), 3, 0, 1, 2, 0, 1, 600.0),
        (date(2025, 8, 3), 2, 1, 0, 1, 1, 0, 1200.5),
    ]


def test_a_match_is_ready_when_the_last_of_its_feeds_is_first_valid(spark, tmp_path):
    def landing(path: str, texts: dict[int, str]) -> list[dict]:
        log = deliveries(*((path, text) for text in texts.values()))
        return [
            entry | {"landed_at": KICK_OFF + timedelta(hours=hour)}
            for entry, hour in zip(log, texts)
        ]

    data_dir = write_data(
        tmp_path,
        match_files=landing(
            "matches/1/1.json", {0: '[{"match_id": 1}, {"match_id": 2}]'}
        ),
        event_files=landing("events/1.json", {1: "[{", 9: "[]", 5: "[]"}),
        lineup_files=landing("lineups/1.json", {2: "[]"}),
    )
    ready_at = (KICK_OFF + timedelta(hours=5)).replace(tzinfo=None)
    readiness = live.stream_match_readiness(spark, data_dir)
    assert sorted(rows(readiness, "match_id", "ready_at")) == [(1, ready_at), (2, None)]
