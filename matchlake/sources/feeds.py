"""The three JSON feeds: file naming conventions, delivery validation and deduplication."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from matchlake.functions.frames import evaluate_once, filter_by_ids, all_not_null
from matchlake.functions.json_text import array_elements, is_json
from matchlake.functions.numeric import total
from matchlake.runtime import checkpoint_to_shared_dir, clone_session

# The quarantine table for invalid deliveries.
QUARANTINED_FILES = "quarantined_files"

# When each row holds a multi-megabyte file, Spark's default batch of 4,096 rows does not fit in memory. Indented
# JSON also compresses about 30x in Parquet, so input splits can be about 1/30 of the usual size.
LARGE_ROW_READ_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "spark.sql.files.openCostInBytes": "128k",
}


@dataclass(frozen=True)
class Feed:
    """A feed whose files are named ``<name>/<id>.json``, with one path segment for each of ``path_ids``."""

    name: str
    path_ids: tuple[str, ...]

    @property
    def _pattern(self) -> str:
        return rf"\A{self.name}" + r"/(\d{1,18})" * len(self.path_ids) + r"\.json\z"

    def is_well_named(self) -> Column:
        """Check whether ``file_path`` fully matches this feed's path pattern."""
        return col("file_path").rlike(self._pattern)

    def ids(self) -> dict[str, Column]:
        """Extract the id columns from a valid ``file_path``."""
        return {
            name: regexp_extract("file_path", self._pattern, group).try_cast("bigint")
            for group, name in enumerate(self.path_ids, start=1)
        }

    def path(self) -> Column:
        """Build the file path from the row's id columns."""
        return concat(concat_ws("/", lit(self.name), *self.path_ids), lit(".json"))


MATCH_FEED = Feed("matches", ("competition_id", "season_id"))
EVENT_FEED = Feed("events", ("match_id",))
LINEUP_FEED = Feed("lineups", ("match_id",))
FEEDS = (MATCH_FEED, EVENT_FEED, LINEUP_FEED)


class DeliveryLogs(NamedTuple):
    """The delivery logs of the three feeds, in the order of ``FEEDS``."""

    matches: DataFrame
    events: DataFrame
    lineups: DataFrame

    def by_feed(self) -> dict[Feed, DataFrame]:
        return dict(zip(FEEDS, self))


def read_large_rows(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read Parquet whose rows hold whole files, without affecting the session's other reads.

    A scan keeps the settings of the session that defined it, while a union uses the session of its left input.
    """
    scan_df = (
        clone_session(spark, LARGE_ROW_READ_CONF).read.schema(schema).parquet(path)
    )
    return (
        spark.range(0).select().limit(0).unionByName(scan_df, allowMissingColumns=True)
    )


def filter_deliveries_by_ids(
    log_df: DataFrame, ids_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return the deliveries whose ``delivery_id`` is in ``ids_df``, and the row count of ``ids_df``.

    The id range is pushed down as a filter, so Parquet skips older log data when only new ids are requested.
    """
    id_count, min_id, max_id = ids_df.agg(
        count("*"), F.min("delivery_id"), F.max("delivery_id")
    ).first()
    in_range_df = log_df.filter(col("delivery_id").between(lit(min_id), lit(max_id)))
    return (
        filter_by_ids(in_range_df, ids_df.select("delivery_id"), at_most=id_count),
        id_count,
    )


def filter_by_season(
    match_log_df: DataFrame, competition_id: int | None, season_id: int | None
) -> DataFrame:
    """Filter match list deliveries by competition and season. ``None`` matches any id."""
    competition, season = (
        "%" if id_value is None else int(id_value)
        for id_value in (competition_id, season_id)
    )
    return match_log_df.filter(
        col("file_path").like(f"{MATCH_FEED.name}/{competition}/{season}.json")
    )


def delivery_error_reason(feed: Feed) -> Column:
    """Return why a delivery is invalid (``bad_path``, ``empty``, ``malformed`` or ``not_array``), or null if valid."""
    json_text = col("json_text")
    return (
        when(~feed.is_well_named(), "bad_path")
        .when(json_text.isNull() | json_text.rlike(r"(?U)\A\s*\z"), "empty")
        .when(~is_json(json_text), "malformed")
        .when(~json_text.rlike(r"\A\s*\["), "not_array")
    )


def get_invalid_deliveries(log_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid deliveries with all their columns and a ``reason``, ready to be quarantined."""
    validated_df = log_df.select(
        lit(feed.name).alias("feed"), "*", delivery_error_reason(feed).alias("reason")
    )
    return validated_df.filter(col("reason").isNotNull())


def parse_deliveries(log_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse deliveries with valid paths into ids and ``elements``, which is null unless the JSON is a valid array."""
    valid_path_df = log_df.filter(feed.is_well_named())
    elements = evaluate_once(array_elements(col("json_text")))
    return (
        valid_path_df.withColumns(feed.ids())
        .withColumn("elements", elements)
        .drop("json_text")
    )


def find_duplicate_deliveries(
    log_df: DataFrame, feed: Feed, key: str
) -> tuple[DataFrame, int]:
    """Return the valid deliveries that share their ``key`` with another delivery, and an upper bound on their count.

    Duplicates are detected from file paths, which avoids parsing the many files that were delivered only once.
    """
    keyed_df = (
        log_df.filter(feed.is_well_named())
        .withColumns(feed.ids())
        .withColumn("claim", xxhash64(key))
    )
    duplicate_keys_df = keyed_df.groupBy("claim").count().filter(col("count") > 1)
    max_duplicates = duplicate_keys_df.agg(total("count")).first()[0]
    duplicates_df = filter_by_ids(
        keyed_df, duplicate_keys_df.select("claim"), at_most=max_duplicates
    )
    is_valid = evaluate_once(array_elements(col("json_text")).isNotNull())
    return (
        duplicates_df.withColumn("is_valid", is_valid)
        .filter("is_valid")
        .drop("claim", "is_valid"),
        max_duplicates,
    )


def deduplicate_deliveries(
    log_df: DataFrame,
    feed: Feed,
    key: str = "file_path",
    pick: Callable[[str], Column] = F.min,
) -> DataFrame:
    """Deduplicate valid deliveries by ``key``, keeping the id selected by ``pick``. Invalid deliveries are all kept.

    The selection uses only ids, so JSON payloads are never sorted or shuffled, however often a file was redelivered.
    """
    duplicates_df, max_duplicates = find_duplicate_deliveries(log_df, feed, key)
    if max_duplicates == 0:
        return log_df
    duplicates_df = checkpoint_to_shared_dir(duplicates_df.select(key, "delivery_id"))
    ids_to_keep_df = duplicates_df.groupBy(key).agg(
        pick("delivery_id").alias("delivery_id")
    )
    ids_to_drop_df = duplicates_df.join(
        ids_to_keep_df, "delivery_id", "left_anti"
    ).select("delivery_id")
    return filter_by_ids(log_df, ids_to_drop_df, "left_anti", at_most=max_duplicates)


def _get_valid_deliveries(log_df: DataFrame, feed: Feed) -> DataFrame:
    return (
        parse_deliveries(log_df, feed)
        .filter(all_not_null("elements"))
        .drop("landed_at")
    )


def get_first_deliveries(log_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the first valid delivery per path: the feed's ids, ``file_path``, ``delivery_id`` and ``elements``."""
    return _get_valid_deliveries(deduplicate_deliveries(log_df, feed), feed)


def get_latest_deliveries(log_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest valid delivery per path, for jobs that apply corrections."""
    return _get_valid_deliveries(deduplicate_deliveries(log_df, feed, pick=F.max), feed)
