"""Tests that distributed rankings and running calculations match standard window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    desc_nulls_first,
    lag,
    last,
    lead,
    spark_partition_id,
)

from matchlake.operators import skew
from matchlake.operators.ordering import order_groups, with_row_number
from tests.support import assert_same_rows, rows


@pytest.fixture(scope="module")
def readings(spark):
    """Return skewed data: a hot key with about half the rows, a null key, and groups smaller than a slice or window."""
    rng = random.Random(3)
    groups = ["hot"] * 30 + [None] * 12 + ["warm"] * 5 + ["pair"] * 2 + list("abcdef")
    steps = rng.sample(range(1000), len(groups))
    records = [
        (group, step, rng.choice([None, None, None, None, step]))
        for group, step in zip(groups, steps)
    ]
    return spark.createDataFrame(records, "grp string, step int, sparse int").cache()


def test_row_numbers_are_consecutive_across_partitions(readings, hot_groups):
    result_df = with_row_number(readings, [desc_nulls_first("sparse"), "step"])
    assert result_df.rdd.getNumPartitions() > 1
    expected = sorted(
        rows(readings), key=lambda row: (row[2] is not None, -(row[2] or 0), row[1])
    )
    assert rows(result_df) == [
        (*row, row_number) for row_number, row in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize("broadcast_limit", [1, 100])
def test_sliced_groups_match_standard_window_functions(
    readings, hot_groups, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", broadcast_limit)
    groups = order_groups(readings, ["grp"], [desc("step")])
    assert (
        max(groups.hot.groupBy(spark_partition_id()).count().toPandas()["count"]) < 15
    )
    result_df = (
        groups.with_running_sum("running", col("step"))
        .with_last_known("known", col("sparse"))
        .with_preceding("before", col("step"), 9)
        .with_following("after", col("running"), 2)
        .to_frame()
    )
    window = Window.partitionBy("grp").orderBy(desc("step"))
    expected_df = readings.withColumn("running", F.sum("step").over(window)).select(
        "*",
        last("sparse", ignorenulls=True).over(window),
        array(*(lag("step", offset).over(window) for offset in range(1, 10))),
        array(*(lead("running", offset).over(window) for offset in (1, 2))),
    )
    assert_same_rows(rows(result_df), rows(expected_df))


def test_group_summary_is_joined_when_hot_groups_exceed_broadcast_limit(
    readings, hot_groups, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", 2)
    result_df = skew.with_group_summary(
        readings, readings.groupBy("grp").count(), ["grp"], "count"
    )
    assert_same_rows(
        rows(result_df),
        rows(readings.withColumn("count", count("*").over(Window.partitionBy("grp")))),
    )
