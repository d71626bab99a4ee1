"""Flatten the JSON feeds into a CSV export of the six tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from matchlake.functions.frames import union_all
from matchlake.jobs.unpack import unpack_feeds
from matchlake.operators import flatten
from matchlake.operators.players import with_players_table
from matchlake.schemas import LINEUPS, MATCHES, PLAYERS, TABLES, Table
from matchlake.sources.csv_files import format_for_export
from matchlake.sources.feeds import QUARANTINED_FILES, DeliveryLogs
from matchlake.sources.store import Store


def _compute_table_stats(df: DataFrame, table: Table) -> DataFrame:
    team_count = count_distinct("home_team" if table is MATCHES else "team")
    return df.select(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(*table.key).alias("distinct_keys"),
        (lit(None).cast("bigint") if table is PLAYERS else team_count).alias(
            "distinct_teams"
        ),
    )


def transform_feeds(deliveries: DeliveryLogs, output_dir: str) -> DataFrame:
    """Publish the six tables as CSV, overwriting any earlier export, and return statistics on what was written.

    Rows are exported as delivered, including duplicates and missing values; key validation is left to the loader.
    Invalid files go to the ``quarantined_files`` table with a reason.
    """
    store = Store(deliveries.events.sparkSession, output_dir)
    unpacked = unpack_feeds(deliveries)
    tables = flatten.split_event_tables(unpacked.events)
    tables[MATCHES.name] = flatten.conform_to_schema(unpacked.matches, MATCHES)
    tables[LINEUPS.name] = flatten.conform_to_schema(unpacked.lineups, LINEUPS)
    exports = {
        name: format_for_export(df) for name, df in with_players_table(tables).items()
    }
    with store.publish() as draft:
        draft.replace(
            {**exports, QUARANTINED_FILES: unpacked.unusable},
            formats=dict.fromkeys(exports, "csv"),
        )
    published = store.current()
    return union_all(
        _compute_table_stats(published.read(name), table)
        for name, table in TABLES.items()
    )
