"""Tests that a lookup returns the same rows with a broadcast, shuffle or salted join."""

from pyspark.sql.functions import col, lit, spark_partition_id, when

from matchlake.llm.lookups import with_lookup
from tests.support import physical_plan, rows, settings

EXPECTED = [
    (row_id, {0: "hot", 40: "rare"}.get(row_id if row_id >= 40 else 0))
    for row_id in range(50)
]


def run_lookup(spark, salt):
    join_key = when(col("id") >= 40, col("id")).otherwise(0)
    lookup_df = spark.sql("VALUES (0L, 'hot'), (40L, 'rare'), (99L, 'unused')")
    return with_lookup(
        spark.range(50).withColumn("name", lit(1)), "name", join_key, lookup_df, salt
    )


def test_small_lookup_table_avoids_shuffle(spark):
    result = run_lookup(spark, col("id"))
    assert (
        "hashpartitioning" not in physical_plan(result)
        and sorted(rows(result)) == EXPECTED
    )


def test_large_lookup_table_is_joined_and_hot_key_is_salted(spark, as_if_large):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert sorted(rows(run_lookup(spark, None))) == EXPECTED
        salted = (
            run_lookup(spark, col("id"))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted((row.id, row.name) for row in salted) == EXPECTED
    assert len({row.task for row in salted if row.name == "hot"}) > 1
