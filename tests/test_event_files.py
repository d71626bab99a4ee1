"""Parsing of full-size and irregular event files in Spark sessions without the recommended settings."""

import json
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from matchlake.plans import feeds
from tests.support import KICK_OFF, deliveries, rows, write_data

COUNT_EVENTS_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from matchlake.plans.feeds import flatten_events
settings = {"spark.ui.enabled": "false", "spark.driver.memory": "1g", "spark.checkpoint.dir": sys.argv[1]}
print(flatten_events(SparkSession.builder.master("local[2]").config(map=settings).getOrCreate(), sys.argv[1]).count())
"""


def test_flattens_row_group_larger_than_heap(tmp_path):
    file_count = 1500
    text = json.dumps([{"id": "a"}, {"id": "b"}], indent=175_000)
    delivery_log = {
        "delivery_id": range(file_count),
        "file_path": [f"events/{index}.json" for index in range(file_count)],
        "landed_at": [KICK_OFF] * file_count,
        "json_text": pa.DictionaryArray.from_arrays(
            pa.array([0] * file_count, pa.int32()), [text]
        ),
    }
    assert len(text) > 1_400_000
    pq.write_table(
        pa.table(delivery_log),
        tmp_path / "event_files.parquet",
        dictionary_pagesize_limit=2**22,
    )
    command = [sys.executable, "-c", COUNT_EVENTS_SCRIPT, str(tmp_path)]
    assert (
        int(
            subprocess.check_output(command, cwd=Path(__file__).parents[1], timeout=600)
        )
        == 2 * file_count
    )


def test_accepts_duplicate_json_keys_and_keeps_last_value(spark, tmp_path):
    # These synthetic files are semantically equal and differ only in how they are serialized.
    duel = '"id": "a", "type": {"name": "Duel"}, "duel": null, "duel": {"outcome": {"name": "Won"}}'
    versions = [
        f'[{{{duel}, "extra": {{"k": 1, "k": 2}}}}]',
        f'[{{"extra": {{"k": 2.0}}, {duel}}}]',
    ]
    data_dir = write_data(
        tmp_path,
        event_files=deliveries(*(("events/1.json", text) for text in versions)),
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert rows(feeds.flatten_events(spark, data_dir), "outcome") == [("Won",)]
    counts = rows(
        feeds.feed_field_census(spark, data_dir),
        "field_name",
        "event_count",
        "null_count",
        "outcome_count",
    )
    assert sorted(counts) == [
        ("duel", 1, 0, 1),
        ("extra", 1, 0, 0),
        ("id", 1, 0, 0),
        ("type", 1, 0, 0),
    ]
    assert rows(feeds.feed_revision_diff(spark, data_dir)) == []
