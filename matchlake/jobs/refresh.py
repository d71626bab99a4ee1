"""Full warehouse refresh that publishes all six tables atomically."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from matchlake.functions.frames import all_not_null, union_all
from matchlake.jobs.unpack import UnpackedFeeds, unpack_feeds
from matchlake.jobs.views import bind_views, republished
from matchlake.operators import flatten, integrity
from matchlake.operators.players import with_players_table
from matchlake.operators.statistics import with_row_counts
from matchlake.runtime import checkpoint_to_shared_dir, run_in_parallel, written
from matchlake.schemas import EVENT_TABLES, EVENTS, LINEUPS, MATCHES, TABLES
from matchlake.sources.feeds import QUARANTINED_FILES, DeliveryLogs
from matchlake.sources.store import Store, Version

QUARANTINED_ROWS = "quarantined_rows"


def publish_dataset(tables: Mapping[str, DataFrame], warehouse_dir: str) -> DataFrame:
    """Publish the six tables unchanged if all key checks pass; otherwise the previous version stays current.

    Returns the ``integrity.key_report`` with an added ``published`` flag.
    """
    report = checkpoint_to_shared_dir(integrity.key_report(tables))
    is_valid = report.filter(
        (col("bad_keys") > 0) | (col("broken_links") > 0)
    ).isEmpty()
    if is_valid:
        with republished(Store(report.sparkSession, warehouse_dir)) as draft:
            draft.replace(
                {
                    name: tables[name].select(table.columns)
                    for name, table in TABLES.items()
                }
            )
    return report.withColumn("published", lit(is_valid))


def _validate_feeds(unpacked: UnpackedFeeds) -> dict[str, DataFrame]:
    """Add a rejection ``reason`` to the flattened matches, events and lineups. It is null for valid rows."""
    arrival_order = ["delivery_id", "position"]
    flat_matches, flat_lineups = run_in_parallel(
        unpacked.events.sparkSession, written, [unpacked.matches, unpacked.lineups]
    )
    matches = integrity.with_rejection_reason(flat_matches, MATCHES, arrival_order)
    match_ids = flat_matches.select("match_id").distinct()
    child_specs = [
        (unpacked.events, EVENTS, arrival_order),
        (flat_lineups, LINEUPS, [*arrival_order, "slot"]),
    ]
    events, lineups = run_in_parallel(
        matches.sparkSession,
        lambda spec: integrity.with_rejection_reason(*spec, match_ids),
        child_specs,
    )
    return {MATCHES.name: matches, EVENTS.name: events, LINEUPS.name: lineups}


def _get_quarantined_rows(name: str, validated_df: DataFrame) -> DataFrame:
    row_json = to_json(struct(*TABLES[name].columns)).alias("row")
    rejected_df = validated_df.filter(all_not_null("reason"))
    return rejected_df.select(
        lit(name).alias("table_name"),
        "file_path",
        "delivery_id",
        "position",
        "reason",
        row_json,
    )


def refresh_warehouse(deliveries: DeliveryLogs, warehouse_dir: str) -> Version:
    """Flatten the feeds, publish the rows that pass the key checks, and create the KPI views over the result.

    Rejected input is stored with its reasons in the same version, in ``quarantined_files`` and ``quarantined_rows``.
    """
    unpacked = unpack_feeds(deliveries)
    validated = _validate_feeds(unpacked)
    accepted = {
        name: df.filter(~all_not_null("reason")) for name, df in validated.items()
    }
    tables = {
        MATCHES.name: flatten.conform_to_schema(accepted[MATCHES.name], MATCHES),
        LINEUPS.name: flatten.conform_to_schema(accepted[LINEUPS.name], LINEUPS),
        **flatten.split_event_tables(accepted[EVENTS.name]),
        QUARANTINED_ROWS: union_all(
            _get_quarantined_rows(name, df) for name, df in validated.items()
        ),
        QUARANTINED_FILES: unpacked.unusable,
    }
    store = Store(deliveries.events.sparkSession, warehouse_dir)
    with republished(store) as draft:
        draft.replace(with_players_table(tables))
    bind_views(store.spark, warehouse_dir)
    return store.current()


def build_refresh_report(published: Version) -> DataFrame:
    """Return each published match's row count per table and its metrics from the ``match_xg_summary`` view."""
    child_tables = published.read_all([*EVENT_TABLES, LINEUPS.name])
    report = with_row_counts(
        published.spark.table("match_xg_summary"), "match_id", child_tables
    )
    count_cols = (TABLES[name].count_name for name in child_tables)
    return report.select(
        "match_id",
        "home_team",
        "away_team",
        *count_cols,
        "home_xg",
        "away_xg",
        "total_xg_diff"
    )
