"""Skew handling for hot groups: one team, player, match or file may account for a large share of all rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from matchlake.functions.frames import null_safe_join
from matchlake.runtime import checkpoint_to_shared_dir, unique_name

HOT_GROUP_CONF_KEY = "spark.matchlake.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000
MAX_BROADCAST_GROUPS = 10_000


def _hot_group_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_GROUP_CONF_KEY, str(DEFAULT_HOT_GROUP_ROWS))
    )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups small enough for one task and hot groups (``None`` if there are none).

    ``sized_by`` is a DataFrame that is cheaper to count than ``df`` and whose groups are at least as large.
    """
    sizes = (df if sized_by is None else sized_by).groupBy(*keys).count()
    hot_keys = checkpoint_to_shared_dir(
        sizes.filter(col("count") > _hot_group_rows(df)).select(*keys)
    )
    num_hot_keys = len(hot_keys.select().take(MAX_BROADCAST_GROUPS + 1))
    if num_hot_keys == 0:
        return df, None
    if num_hot_keys <= MAX_BROADCAST_GROUPS:
        hot_keys = broadcast(hot_keys)
    return null_safe_join(df, hot_keys, keys, "left_anti"), null_safe_join(
        df, hot_keys, keys, "left_semi"
    )


def with_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Join each row to its group's row in ``summary``, where ``size`` names the group row count column.

    Summaries of the largest hot groups, up to a fixed limit, are broadcast so that those groups' rows are not
    shuffled into a single task. All other groups use a regular join.
    """
    summary = checkpoint_to_shared_dir(summary)
    hot_summary = summary.filter(col(size) > _hot_group_rows(df))
    if hot_summary.isEmpty():
        return null_safe_join(df, summary, keys)
    broadcast_summary = broadcast(
        hot_summary.orderBy(desc(size), *keys).limit(MAX_BROADCAST_GROUPS)
    )
    remaining_df = null_safe_join(df, broadcast_summary, keys, "left_anti")
    return null_safe_join(df, broadcast_summary, keys).unionByName(
        null_safe_join(remaining_df, summary, keys)
    )


def _fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's auto-broadcast join threshold."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        estimated_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def skewed_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df``, whose keys may be arbitrarily skewed, to ``lookup_df``, which has few rows per key.

    The hottest keys are salted by hashing ``spread``, a column that distinguishes their rows, and their lookup rows
    are replicated for each salt value. ``how`` must not be a join type that keeps unmatched ``lookup_df`` rows.
    """
    if _fits_broadcast_threshold(lookup_df):
        return skewed_df.join(lookup_df, list(keys), how)
    num_salts_col = unique_name("lanes")
    salt_col = unique_name("lane")
    salt_counts = skewed_df.groupBy(*keys).agg(
        ceil(count("*") / _hot_group_rows(skewed_df)).alias(num_salts_col)
    )
    hot_keys = checkpoint_to_shared_dir(
        salt_counts.filter(col(num_salts_col) > 1)
        .orderBy(desc(num_salts_col))
        .limit(MAX_BROADCAST_GROUPS)
    )
    if hot_keys.isEmpty():
        return skewed_df.join(lookup_df, list(keys), how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(df, broadcast(hot_keys), keys, "left")
            .withColumn(salt_col, salt)
            .drop(num_salts_col)
        )

    num_salts = coalesce(num_salts_col, lit(1))
    salted_df = add_salt(skewed_df, pmod(xxhash64(spread), num_salts))
    return salted_df.join(
        add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1))),
        [*keys, salt_col],
        how,
    ).drop(salt_col)


def salted_lookup(
    skewed_df: DataFrame, key: str, sizes: DataFrame | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that inner-joins checkpointed ``skewed_df`` to a table with one row per ``key``.

    Hot keys are salted, and their lookup rows are replicated for each salt value. Pass ``sizes``, the row
    ``count`` of every key with more than one row, to avoid the shuffle needed to count them.
    """
    sizes = skewed_df.groupBy(key).count() if sizes is None else sizes
    num_salts = ceil(col("count") / _hot_group_rows(skewed_df)).alias("lanes")
    hot_keys = checkpoint_to_shared_dir(
        sizes.select(key, num_salts).filter(col("lanes") > 1)
    )
    if hot_keys.isEmpty():
        return lambda lookup_df: skewed_df.join(lookup_df.hint("shuffle_hash"), key)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, key, "left")
            .fillna({"lanes": 1})
            .withColumn("lane", salt)
            .drop("lanes")
        )

    salted_df = checkpoint_to_shared_dir(
        add_salt(skewed_df, pmod(xxhash64(*skewed_df.columns), "lanes"))
    )
    all_salts = explode(sequence(lit(0), col("lanes") - 1))
    return lambda lookup_df: salted_df.join(
        add_salt(lookup_df, all_salts).hint("shuffle_hash"), [key, "lane"]
    ).drop("lane")
