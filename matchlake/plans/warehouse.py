"""Warehouse entry points for loading, validating, updating, partitioning and exporting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp

from matchlake.functions.numeric import decimals_to_doubles
from matchlake.jobs import (
    export,
    layout,
    load,
    partition,
    refresh,
    repair,
    restatement,
    schedule,
    serving,
    star_schema,
    tournaments,
    updates,
    views,
)
from matchlake.operators import consistency, integrity, players, staging
from matchlake.runtime import new_scratch_dir, clone_session, unique_name
from matchlake.schemas import EVENT_TABLES, PASSES, TABLES
from matchlake.sources import jdbc
from matchlake.sources.catalog import CatalogDatabase
from matchlake.sources.feeds import EVENT_FEED, MATCH_FEED, DeliveryLogs
from matchlake.sources.inputs import TABLE_DATASETS, Inputs
from matchlake.sources.store import Store


def refresh_end_to_end(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse and its views from delivered JSON, and summarise each published match."""
    warehouse_dir = warehouse_dir or new_scratch_dir(spark, "warehouse")
    return refresh.build_refresh_report(
        refresh.refresh_warehouse(Inputs(spark, data_dir).deliveries, warehouse_dir)
    )


def refresh_once(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str | None = None,
    warehouse_dir: str | None = None,
    cut_off: str | None = None,
) -> DataFrame:
    """Ingest new deliveries, load the matches that are now complete, and return the full run log.

    If ``cut_off`` is set, e.g. ``2025-04-01T00:00:00Z``, only deliveries that landed before it are processed.
    """
    logs = Inputs(spark, data_dir).deliveries
    if cut_off is not None:
        logs = DeliveryLogs(
            *(
                log_df.filter(col("landed_at") < to_timestamp(lit(cut_off)))
                for log_df in logs
            )
        )
    output_dirs = raw_dir or new_scratch_dir(
        spark, "raw"
    ), warehouse_dir or new_scratch_dir(spark, "warehouse")
    return schedule.refresh_once(logs, *output_dirs)


def scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str | None = None,
    warehouse_dir: str | None = None,
    first_cut_off: str = "2025-04-01T00:00:00Z",
) -> DataFrame:
    """Simulate three scheduled ``refresh_once`` runs: up to a cut-off, on all data, and with no new data."""
    output_dirs = raw_dir or new_scratch_dir(
        spark, "raw"
    ), warehouse_dir or new_scratch_dir(spark, "warehouse")
    refresh_once(spark, data_dir, *output_dirs, first_cut_off)
    refresh_once(spark, data_dir, *output_dirs)
    return refresh_once(spark, data_dir, *output_dirs)


def publish_dataset(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the six tables as a new warehouse version if all key checks pass, and report on each table."""
    tables = players.with_players_table(Inputs(spark, data_dir).tables())
    return refresh.publish_dataset(
        tables, warehouse_dir or new_scratch_dir(spark, "warehouse")
    )


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Load each valid CSV export into the warehouse, and report why the others were rejected.

    A CSV directory overwrites the rows previously loaded from the same directory, or under the given ``batch_id``.
    """
    lines_df = Inputs(spark, data_dir).staged_lines(batch_id)
    return load.load_warehouse(
        lines_df, warehouse_dir or new_scratch_dir(spark, "warehouse")
    )


def conform_staged_passes(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Parse staged pass records into typed rows, quarantining those that fail to parse."""
    quarantine_dir = quarantine_dir or new_scratch_dir(spark, "quarantine")
    return decimals_to_doubles(
        load.conform_staged(
            Inputs(spark, data_dir).staged_lines(), PASSES, quarantine_dir
        )
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate primary keys in each staged export."""
    return integrity.primary_key_violations(
        staging.parse_keys(Inputs(spark, data_dir).staged_lines()), ["batch_id"]
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches and events that a staged export references but does not contain."""
    return integrity.foreign_key_violations(
        staging.parse_keys(Inputs(spark, data_dir).staged_lines()), ["batch_id"]
    )


def warehouse_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shots and passes inconsistent with their events, and events inconsistent with matches or lineups."""
    findings_df = consistency.consistency_findings(Inputs(spark, data_dir).tables())
    return findings_df.replace(TABLE_DATASETS, subset="table_name")


def repair_team_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables with variant and missing team names repaired, and count the outcomes for each name."""
    output_dir = output_dir or new_scratch_dir(spark, "repaired")
    changes_df = repair.repair_team_names(Inputs(spark, data_dir).tables(), output_dir)
    return changes_df.replace(TABLE_DATASETS, subset="table_name")


def distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the players table from each player's first event."""
    return players.distinct_players(Inputs(spark, data_dir).events)


def _catalog_database(
    spark: SparkSession, name: str | None, location: str | None
) -> CatalogDatabase:
    return CatalogDatabase(
        spark,
        name or unique_name("matchlake"),
        location or new_scratch_dir(spark, "catalog"),
    )


def create_warehouse(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    warehouse_dir: str | None = None,
    loads: int = 2,
) -> DataFrame:
    """Create the six catalog tables and the five KPI views, load the tables, and report their sizes.

    Loads must be idempotent. The default of two loads demonstrates that a reload leaves the sizes unchanged.
    """
    catalog = _catalog_database(spark, database, warehouse_dir)
    tables = players.with_players_table(Inputs(spark, data_dir).tables())
    for _ in range(loads):
        catalog.declare_warehouse()
        catalog.reload(tables)
    return catalog.sizes()


def serve_bi_database(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load and analyse a database of six tables and five views, and read a team scorecard from another session."""
    catalog = _catalog_database(spark, database, warehouse_dir)
    serving.publish_to_catalog(
        players.with_players_table(Inputs(spark, data_dir).tables()), catalog
    )
    return decimals_to_doubles(serving.team_scorecard(clone_session(spark), catalog))


def serve_warehouse(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    raw_dir: str | None = None,
    warehouse_dir: str | None = None,
    statistics: str = "columns",
) -> DataFrame:
    """Expose a warehouse to BI tools without copying it, refresh it once, and query its table sizes via the catalog.

    From then on, every job that publishes to the warehouse keeps the database's tables, views and statistics current.
    Set ``statistics`` to ``sizes`` instead of ``columns`` to avoid scanning changed tables for statistics.
    """
    warehouse_dir = warehouse_dir or new_scratch_dir(spark, "warehouse")
    catalog = serving.register_warehouse(
        Store(spark, warehouse_dir), database or unique_name("matchlake"), statistics
    )
    refresh_once(spark, data_dir, raw_dir, warehouse_dir)
    return catalog.sizes()


def tournament_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    competition: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Write the KPI views and summary metrics for all or the selected tournaments, and return their leaderboards.

    A run for one tournament overwrites only that tournament's files. If ``data_dir`` is the output of
    ``partition_by_tournament``, reads are also pruned to that tournament.
    """
    tables = Inputs(spark, data_dir, competition, season).tables(
        "matches", *EVENT_TABLES
    )
    output_dir = output_dir or new_scratch_dir(spark, "tournaments")
    published_reports = tournaments.publish_reports(
        tables, output_dir, competition, season
    )
    return tournaments.leaderboards(published_reports, competition, season)


def partition_by_tournament(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    competition: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Write the tables partitioned by tournament, or overwrite only the selected partitions, and return row counts.

    The output can be used as a ``data_dir``, where queries for a competition or season get partition pruning.
    """
    output_dir = output_dir or new_scratch_dir(spark, "partitioned")
    partitioned = partition.partition_by_tournament(
        Inputs(spark, data_dir).tables(), output_dir, competition, season
    )
    return partition.describe_partitions(partitioned)


def analyze_tables(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    database_dir: str | None = None,
) -> DataFrame:
    """Register the inputs as external tables in the catalog, and compute statistics for every column."""
    catalog = _catalog_database(spark, database, database_dir)
    inputs = Inputs(spark, data_dir)
    for name, dataset in TABLE_DATASETS.items():
        if inputs.is_published(name):
            catalog.declare(TABLES[name], dataset)
            catalog.follow(inputs.published, TABLES[name], dataset)
        else:
            catalog.attach(dataset, TABLES[name], inputs.dataset_path(name))
    return catalog.analyze(list(TABLE_DATASETS.values()))


def publish_kpi_views(
    spark: SparkSession,
    data_dir: str,
    competition: str | None = None,
    season: str | None = None,
) -> DataFrame:
    """Register the five cached KPI views for ``spark.sql``, and report a control total for each.

    The views cover all matches, or only those of the named competition and season. If ``data_dir`` is
    a warehouse, they are refreshed whenever this session publishes a new version to it.
    """
    views.bind_views(spark, data_dir, competition=competition, season=season)
    return views.control_totals(spark)


def clustered_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the event tables clustered for lookups by type, match and player, and describe each lookup."""
    tables = Inputs(spark, data_dir).tables(*EVENT_TABLES)
    return layout.describe_lookups(
        layout.write_clustered(
            tables, output_dir or new_scratch_dir(spark, "clustered")
        )
    )


def merge_match_results(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected matches from the latest match lists."""
    inputs = Inputs(spark, data_dir)
    warehouse_dir = warehouse_dir or new_scratch_dir(spark, "warehouse")
    return updates.merge_match_results(
        inputs.matches, inputs.log(MATCH_FEED), warehouse_dir
    )


def replace_match_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite each match's events from its latest event file, leaving matches without one unchanged."""
    inputs = Inputs(spark, data_dir)
    warehouse_dir = warehouse_dir or new_scratch_dir(spark, "warehouse")
    return updates.replace_match_events(
        inputs.tables(*EVENT_TABLES), inputs.log(EVENT_FEED), warehouse_dir
    )


def kpi_restatement(
    spark: SparkSession, data_dir: str, kpi_dir: str | None = None
) -> DataFrame:
    """Incrementally update the KPI tables from the latest event files, and report which published metrics changed.

    The first run materialises the five warehouse views. Later runs aggregate only the matches with a new file.
    """
    inputs = Inputs(spark, data_dir)
    kpi_dir = kpi_dir or new_scratch_dir(spark, "kpis")
    return restatement.restate_kpis(
        inputs.tables("matches", *EVENT_TABLES), inputs.log(EVENT_FEED), kpi_dir
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a player-by-match fact table with team, player and match dimensions, and return them joined."""
    star = star_schema.write_star_schema(
        Inputs(spark, data_dir).tables(), output_dir or new_scratch_dir(spark, "star")
    )
    return decimals_to_doubles(star_schema.join_facts_to_dimensions(star))


def database_export_and_read(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Export the tables to a relational database over JDBC, and compute each team's xG from the exported data.

    The connection uses ``url`` and the session's ``spark.matchlake.jdbc.*`` settings. With no URL, a local
    session falls back to an embedded database in the scratch directory.
    """
    options = jdbc.configured_options(spark) | ({"url": url} if url else {})
    database = jdbc.Database(
        spark, options if "url" in options else jdbc.embedded_options(spark) | options
    )
    return decimals_to_doubles(
        export.export_and_read(Inputs(spark, data_dir).tables(), database)
    )
