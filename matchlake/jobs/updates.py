"""Apply a provider's corrections to stored tables without rebuilding them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from matchlake.functions.frames import all_not_null, sum_metrics
from matchlake.jobs.unpack import unpack_events
from matchlake.jobs.views import republished
from matchlake.operators import flatten
from matchlake.operators.ordering import top_n_per_group
from matchlake.runtime import held, written
from matchlake.schemas import MATCHES, TABLES
from matchlake.sources import feeds
from matchlake.sources.feeds import MATCH_FEED
from matchlake.sources.store import Store, Version


def _publish_updates(
    base_tables: Mapping[str, DataFrame],
    updates: Mapping[str, DataFrame],
    match_ids: DataFrame,
    warehouse_dir: str,
) -> Version:
    """Replace the stored rows for ``match_ids``. A missing table is copied from ``base_tables`` and updated in one pass."""
    store = Store(match_ids.sparkSession, warehouse_dir)
    with republished(store) as draft:
        new_rows = {
            name: (
                df
                if name in draft
                else df.unionByName(
                    base_tables[name].join(match_ids, "match_id", "left_anti")
                )
            )
            for name, df in updates.items()
        }
        draft.replace_by_id(new_rows, match_ids)
    return store.current()


def merge_match_results(
    matches: DataFrame, match_log: DataFrame, warehouse_dir: str
) -> DataFrame:
    """Upsert the latest match lists into the stored matches table, which is initialized from ``matches``.

    Returns the stored table with each row's ``change`` relative to ``matches``: inserted, updated or unchanged.
    """
    row_struct = struct(*MATCHES.columns)
    updates = written(
        flatten.flatten_matches(feeds.get_latest_deliveries(match_log, MATCH_FEED))
        .filter(all_not_null("match_id"))
        .groupBy("match_id")
        .agg(max_by(row_struct, struct("delivery_id", "position")).alias("latest"))
        .select("latest.*")
    )
    published = _publish_updates(
        {"matches": matches},
        {"matches": updates},
        updates.select("match_id"),
        warehouse_dir,
    )
    before = col("before")
    change_type = (
        when(before.isNull(), "inserted")
        .when(before.eqNullSafe(row_struct), "unchanged")
        .otherwise("updated")
    )
    return (
        published.read("matches")
        .join(
            matches.select("match_id", row_struct.alias("before")), "match_id", "left"
        )
        .select(*MATCHES.columns, change_type.alias("change"))
    )


def get_latest_match_events(event_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the flattened events of each match's latest valid file (first row per event id), and one row per file."""
    events, accepted_files, _ = unpack_events(event_log, key="match_id", pick=F.max)
    return (
        top_n_per_group(
            events.filter(all_not_null("event_id")),
            ["match_id", "event_id"],
            ["position"],
            1,
        ),
        accepted_files,
    )


def replace_match_events(
    tables: Mapping[str, DataFrame], event_log: DataFrame, warehouse_dir: str
) -> DataFrame:
    """Atomically replace the stored events, shots and passes of every match that has an event file.

    The stored tables are initialized from ``tables``. Returns each match's ``change`` relative to ``tables``
    (replaced, inserted or kept), the applied delivery id and the stored row counts.
    """
    events, accepted_files = get_latest_match_events(event_log)
    with held(events) as deduplicated:
        published = _publish_updates(
            tables,
            flatten.split_event_tables(deduplicated),
            accepted_files.select("match_id"),
            warehouse_dir,
        )
    one = lit(1)
    count_cols = {name: TABLES[name].count_name for name in tables}
    metrics = sum_metrics(
        ["match_id"],
        [
            (accepted_files, {"files": one, "delivery": col("delivery_id")}),
            *((df, {"rows_before": one}) for df in tables.values()),
            *(
                (published.read(name), {count_col: one})
                for name, count_col in count_cols.items()
            ),
        ],
    )
    has_delivery = col("files") > 0
    change_type = (
        when(~has_delivery, "kept")
        .when(col("rows_before") > 0, "replaced")
        .otherwise("inserted")
    )
    return metrics.select(
        "match_id",
        change_type.alias("change"),
        when(has_delivery, col("delivery")).alias("delivery_id"),
        *count_cols.values()
    )
