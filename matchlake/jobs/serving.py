"""A complete catalog database for BI tools, and a report that reads it as such a tool would."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchlake.functions.frames import sum_metrics
from matchlake.jobs.views import SERVED_AS, republished, warehouse_database
from matchlake.operators.matches import one_row_per_side
from matchlake.schemas import TABLES
from matchlake.sources.catalog import STATISTICS_LEVELS, CatalogDatabase
from matchlake.sources.store import Store


def publish_to_catalog(
    tables: Mapping[str, DataFrame], database: CatalogDatabase
) -> None:
    """Declare the six tables and five views unless they exist, replace all rows, and store fresh statistics."""
    database.declare_warehouse()
    database.reload(tables)
    database.collect_statistics(list(TABLES))


def register_warehouse(
    warehouse: Store, name: str, statistics: str = "columns"
) -> CatalogDatabase:
    """Show a warehouse as a catalog database. Every job that publishes there from now on keeps that current.

    ``statistics`` is one of the ``STATISTICS_LEVELS``, and says what is collected for each table that a job changes.
    """
    if statistics not in STATISTICS_LEVELS:
        raise ValueError(
            f"Statistics are of {' or '.join(STATISTICS_LEVELS)}, not of {statistics!r}."
        )
    with republished(warehouse) as draft:
        draft.notes[SERVED_AS] = {"database": name, "statistics": statistics}
    return warehouse_database(warehouse, name)


def team_scorecard(session: SparkSession, database: CatalogDatabase) -> DataFrame:
    """Each team's totals, from nothing but the players table and the views, which ``session`` opens by name."""

    def opened(name: str) -> DataFrame:
        return session.table(database.qualified(name))

    one = lit(1)
    exact_xg = col("total_xg").cast("decimal(28,2)")
    sources = [
        (opened("players"), {"squad_size": one}),
        (one_row_per_side(opened("match_xg_summary")), {"sides": one}),
        (
            opened("player_shooting_stats"),
            {"goals": col("goals"), "total_xg": exact_xg},
        ),
        (opened("player_passing_stats"), {"completed_passes": col("completed_passes")}),
        (opened("top_chance_creators"), {"key_passes": col("key_passes")}),
        (opened("team_pressing_stats"), {"pressures": col("total_pressures")}),
    ]
    return sum_metrics(["team"], sources)
