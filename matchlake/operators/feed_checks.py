"""Data quality checks for provider feeds: malformed files, missing files, schema drift and unannounced revisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    min_by,
    sha2,
    struct,
    when,
)

from matchlake.functions.frames import filter_by_ids, union_all
from matchlake.functions.json_text import (
    ALLOW_DUPLICATE_KEYS_CONF,
    array_elements,
    object_fields,
    json_equals,
)
from matchlake.functions.text import empty_to_null
from matchlake.operators import flatten
from matchlake.operators.skew import with_group_summary
from matchlake.runtime import checkpoint_to_shared_dir, required_settings, written
from matchlake.sources import feeds
from matchlake.sources.feeds import (
    EVENT_FEED,
    LINEUP_FEED,
    MATCH_FEED,
    DeliveryLogs,
    Feed,
)


def validate_deliveries(delivery_log: DataFrame, feed: Feed) -> DataFrame:
    """Validate each delivery independently.

    A valid delivery's text is replaced by a ``records`` count and a ``digest``. An invalid delivery
    keeps its text, with the error reason in ``problem``.
    """
    record_count = when(
        feed.is_well_named(), array_size(array_elements(col("json_text")))
    )
    is_valid = col("records").isNotNull()
    return delivery_log.withColumn("records", record_count).withColumns(
        {
            "feed": lit(feed.name),
            "problem": when(~is_valid, feeds.delivery_error_reason(feed)),
            "digest": when(is_valid, sha2("json_text", 256)),
            "json_text": when(~is_valid, col("json_text")),
        }
    )


def delivery_statuses(validated_deliveries: DataFrame) -> DataFrame:
    """Label each delivery with its error reason or, if valid, as ``first``, ``repeat`` or ``changed`` for its path."""
    file_key = ["feed", "file_path"]
    deliveries = validated_deliveries.drop("json_text")
    valid_delivery = when(col("problem").isNull(), struct("delivery_id", "digest"))
    file_summaries = deliveries.groupBy(*file_key).agg(
        F.min(valid_delivery).alias("first"), count("*").alias("deliveries")
    )
    status = coalesce(
        "problem",
        when(col("delivery_id") == col("first.delivery_id"), "first")
        .when(col("digest") == col("first.digest"), "repeat")
        .otherwise("changed"),
    )
    return with_group_summary(
        deliveries, file_summaries, file_key, "deliveries"
    ).select(
        "feed",
        "delivery_id",
        "file_path",
        status.alias("status"),
        col("records").cast("bigint"),
    )


def missing_feed_files(deliveries: DeliveryLogs) -> DataFrame:
    """Find files that are missing for listed matches, and delivered files that belong to no listed match.

    Only the names of event and lineup files are read, never their content.
    """
    listings = flatten.match_listings(
        feeds.get_first_deliveries(deliveries.matches, MATCH_FEED)
    )
    expected = flatten.feed_manifest(listings).withColumn("needed", lit(True))
    delivered = [
        delivery_log.filter(feed.is_well_named())
        .select("file_path")
        .withColumns({"feed": lit(feed.name), **feed.ids(), "needed": lit(False)})
        for feed, delivery_log in (
            (EVENT_FEED, deliveries.events),
            (LINEUP_FEED, deliveries.lineups),
        )
    ]
    problem = when(bool_and("needed"), "missing").when(~bool_or("needed"), "unlisted")
    paths = (
        union_all([expected, *delivered])
        .groupBy("file_path", "feed", "match_id")
        .agg(problem.alias("problem"))
    )
    return paths.filter(col("problem").isNotNull())


def field_frequencies(event_files: DataFrame) -> DataFrame:
    """Count top-level keys per event type, and flag the key that flattening reads the outcome from."""
    type_name = from_json("text", "type struct<name: string>")["type"]["name"]
    events = flatten.explode_json_array(event_files).withColumn(
        "event_type", empty_to_null(type_name)
    )
    fields = events.select(
        "event_type", "text", explode(object_fields(col("text"))).alias("field")
    )
    return (
        fields.groupBy("event_type", col("field.key").alias("field_name"))
        .agg(
            count("*").alias("event_count"),
            count_if(col("field.value").isNull()).alias("null_count"),
            count(flatten.outcome_name(col("field"))).alias("outcome_count"),
        )
        .withColumn(
            "is_outcome_key",
            col("field_name").eqNullSafe(flatten.payload_key(col("event_type"))),
        )
    )


def _revised_files(event_log: DataFrame) -> DataFrame:
    """Return each path's first and last valid deliveries if their content differs. ``is_old`` marks the first."""
    duplicates, _ = feeds.find_duplicate_deliveries(event_log, EVENT_FEED, "file_path")
    delivery = struct("delivery_id", sha2("json_text", 256).alias("digest")).alias(
        "delivery"
    )
    versions = duplicates.select("file_path", delivery).groupBy("file_path")
    versions = versions.agg(
        F.min("delivery").alias("old"), F.max("delivery").alias("new")
    ).filter("old.digest != new.digest")
    versions = checkpoint_to_shared_dir(versions)
    return union_all(
        feeds.parse_deliveries(
            filter_by_ids(event_log, versions.select(f"{version}.delivery_id")),
            EVENT_FEED,
        ).withColumn("is_old", lit(version == "old"))
        for version in ("old", "new")
    )


def revision_diff(event_log: DataFrame) -> DataFrame:
    """Return the events added, removed or changed between each file's first and last valid delivery."""
    event_id = empty_to_null(from_json("text", "id string")["id"])
    events = flatten.explode_json_array(_revised_files(event_log)).withColumn(
        "event_id", event_id
    )

    def first_occurrence(version: str) -> Column:
        return min_by(
            "text", when(col("is_old") == (version == "old"), col("position"))
        ).alias(version)

    def extract_xg(version: str) -> Column:
        field = flatten.xg_field(event_log)
        return expr(
            f"from_json({version}, 'shot struct<{field}: double>').shot.{field} AS {version}_xg"
        )

    old, new = col("old"), col("new")
    pairs = events.groupBy("file_path", "event_id").agg(
        first_occurrence("old"), first_occurrence("new")
    )
    with required_settings(event_log.sparkSession, ALLOW_DUPLICATE_KEYS_CONF):
        change_type = (
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .when(~json_equals(old, new), "changed")
        )
        diff = pairs.select(
            "file_path",
            "event_id",
            change_type.alias("change"),
            extract_xg("old"),
            extract_xg("new"),
        )
        return written(diff.dropna(subset=["event_id", "change"]))
