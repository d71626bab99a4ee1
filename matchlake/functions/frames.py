"""DataFrame helpers for joins, unions and aggregations with explicit null handling."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from matchlake.functions.numeric import total

BROADCAST_IDS_SETTING = "spark.matchlake.broadcastIds"
DEFAULT_BROADCAST_IDS = 4_000_000
MAX_BROADCAST_KEYS = 100_000

_KEYS_PER_WORD = 8
_MAX_BLOOM_FILTER_WORDS = 2_000_000


def all_not_null(*columns: str) -> Column:
    """Check whether all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression in a generator so Spark does not inline it into each filter."""
    return explode(array(expr))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_by_ids(
    df: DataFrame, ids: DataFrame, how: str = "left_semi", at_most: int | None = None
) -> DataFrame:
    """Semi-join or anti-join a large DataFrame against a single column of integer ids.

    The ids are counted unless ``at_most`` gives an upper bound. Small id sets are broadcast to avoid shuffling
    ``df``. Adaptive query execution would only switch to a broadcast join after the shuffle.
    """
    num_ids = ids.count() if at_most is None else at_most
    if num_ids == 0:
        return df if how == "left_anti" else df.limit(0)
    can_broadcast = num_ids <= int(
        df.sparkSession.conf.get(BROADCAST_IDS_SETTING, str(DEFAULT_BROADCAST_IDS))
    )
    return df.join(
        ids.hint("broadcast" if can_broadcast else "shuffle_hash"), ids.columns, how
    ).select(df.columns)


def anti_join_keys(df: DataFrame, keys: DataFrame, at_most: int) -> DataFrame:
    """Anti-join a large DataFrame against up to ``at_most`` keys, giving exact results without shuffling most rows.

    If there are too many keys to broadcast, a size-capped blocked Bloom filter (three bits in one word per key) is
    broadcast instead. Rows that miss the filter are kept; only possible matches are shuffled and joined to ``keys``.
    """
    if at_most <= MAX_BROADCAST_KEYS:
        return df.join(broadcast(keys), keys.columns, "left_anti").select(df.columns)
    key_hash = xxhash64(*keys.columns)
    one = lit(1).cast("bigint")
    word_index = pmod(
        key_hash, lit(min(at_most // _KEYS_PER_WORD + 1, _MAX_BLOOM_FILTER_WORDS))
    )
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, i) for i in bit_positions),
    )
    bloom_filter = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (col("_word") == word_index) & col("_bits").bitwiseAND(
        mask
    ).eqNullSafe(mask)
    false_positives = df.join(bloom_filter, might_match, "left_semi").join(
        keys, keys.columns, "left_anti"
    )
    return df.join(bloom_filter, might_match, "left_anti").unionByName(false_positives)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for compute-heavy work on small data, which Spark would otherwise coalesce into too few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def sum_metrics(
    keys: Sequence[str], sources: Iterable[tuple[DataFrame, Mapping[str, Column]]]
) -> DataFrame:
    """Aggregate named metrics from several DataFrames in a single shuffle.

    Numeric metrics are summed and boolean metrics count true rows. A metric is zero where its source has no rows.
    """
    unioned = union_all(
        df.select(*keys, *(expr.alias(name) for name, expr in metrics.items()))
        for df, metrics in sources
    )
    aggregates = [
        (count_if(name) if dtype == "boolean" else total(name)).alias(name)
        for name, dtype in unioned.drop(*keys).dtypes
    ]
    return unioned.groupBy(*keys).agg(*aggregates)


def aggregate_by_team_and_overall(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per team and overall in a single pass; ``all_teams`` flags the grand total row.

    A rollup returns nothing for empty input, but the grand total is always required. An all-null placeholder row
    guarantees it, so the aggregates must ignore nulls.
    """
    scopes = array(
        struct(lit(False).alias("all_teams"), col("team").alias("scope")),
        struct(lit(True).alias("all_teams"), lit(None).cast("string").alias("scope")),
    )
    placeholder = df.sparkSession.range(0, 1, 1, 1).select(lit(True).alias("all_teams"))
    expanded = union_all([df.select("*", inline(scopes)), placeholder])
    return expanded.groupBy("all_teams", col("scope").alias("team")).agg(*aggregates)
