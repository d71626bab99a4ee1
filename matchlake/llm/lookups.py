"""Join a computed lookup table back onto a wide DataFrame."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from matchlake.operators.skew import (
    DEFAULT_HOT_GROUP_ROWS,
    HOT_GROUP_CONF_KEY,
    MAX_BROADCAST_GROUPS,
)
from matchlake.runtime import unique_name, written

BROADCAST_SETTING = "spark.matchlake.lookupBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 48


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and estimate its byte size from the rows, since compressed file sizes can greatly understate it."""
    observation = Observation()
    size_bytes = F.sum(
        octet_length(to_json(struct(*df.columns))) + _ROW_OVERHEAD_BYTES
    ).alias("bytes")
    return written(df.observe(observation, size_bytes)), observation.get["bytes"] or 0


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread: Column
) -> DataFrame:
    """Left join with the hottest keys salted, replicating their lookup rows for each salt value."""
    num_salts_column = unique_name("lanes")
    salt_column = unique_name("lane")
    rows_per_salt = int(
        df.sparkSession.conf.get(HOT_GROUP_CONF_KEY, str(DEFAULT_HOT_GROUP_ROWS))
    )
    hot_keys = (
        df.groupBy(key)
        .agg(ceil(count("*") / rows_per_salt).alias(num_salts_column))
        .filter(col(num_salts_column) > 1)
    )
    top_hot_keys = broadcast(
        written(hot_keys.orderBy(desc(num_salts_column)).limit(MAX_BROADCAST_GROUPS))
    )
    num_salts = coalesce(num_salts_column, lit(1))
    salted = df.join(top_hot_keys, key, "left").withColumn(
        salt_column, pmod(xxhash64(spread), num_salts)
    )
    replicated = lookup_df.join(top_hot_keys, key, "left").withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop(num_salts_column)
        .join(replicated.drop(num_salts_column), [key, salt_column], "left")
        .drop(salt_column)
    )


def with_lookup(
    df: DataFrame,
    output_column: str,
    key: Column,
    lookup_df: DataFrame,
    spread: Column | None = None,
) -> DataFrame:
    """Add ``output_column`` by looking up ``key`` in ``lookup_df``, a two-column table of unique keys and their values.

    Unmatched keys get null. A small lookup table is broadcast to avoid shuffling ``df``; a larger one uses a regular
    join. If keys may be skewed, pass a column that distinguishes their rows as ``spread`` to salt that join.
    """
    key_column = unique_name("key")
    lookup_df, size_bytes = _materialize_with_size(
        lookup_df.toDF(key_column, output_column)
    )
    keyed = df.withColumn(key_column, key).drop(output_column)
    if size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    ):
        return keyed.join(broadcast(lookup_df), key_column, "left").drop(key_column)
    if spread is None:
        return keyed.join(lookup_df, key_column, "left").drop(key_column)
    return _salted_join(keyed, lookup_df, key_column, spread).drop(key_column)
