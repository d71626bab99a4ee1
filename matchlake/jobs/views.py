"""Register the five KPI views so that SQL users and reports can query them by name."""

import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.numeric import decimals_to_doubles
from matchlake.operators.matches import match_xg_summary
from matchlake.operators.passing import player_passing_stats
from matchlake.operators.pressing import team_pressing_stats
from matchlake.operators.reports import top_chance_creators
from matchlake.operators.shooting import player_shooting_stats
from matchlake.schemas import EVENT_TABLES
from matchlake.sources.catalog import CatalogDatabase
from matchlake.sources.files import Folder
from matchlake.sources.inputs import Inputs
from matchlake.sources.store import Draft, Store

# Session config key that records the data folder and tournament the views are bound to.
_BINDING_SETTING = "spark.matchlake.views.binding"

# Warehouse metadata key that records its catalog database and statistics level.
SERVED_AS = "served_as"

# The columns summed to reconcile each view with its source table.
CONTROL_COLUMNS = {
    "player_shooting_stats": ["goals"],
    "player_passing_stats": ["completed_passes"],
    "team_pressing_stats": ["total_pressures"],
    "match_xg_summary": ["home_goals", "away_goals"],
    "top_chance_creators": ["key_passes"],
}


def drop_views(spark: SparkSession) -> None:
    """Drop the views and their cached results."""
    spark.conf.unset(_BINDING_SETTING)
    for name in CONTROL_COLUMNS:
        spark.catalog.dropTempView(name)


def publish_views(tables: Mapping[str, DataFrame]) -> None:
    """Create the temp views over warehouse tables. Each is cached on first use, until the next call drops it."""
    spark = tables["matches"].sparkSession
    drop_views(spark)
    passing = player_passing_stats(tables["passes"])
    views = {
        "player_shooting_stats": player_shooting_stats(tables["shots"]),
        "player_passing_stats": passing,
        "team_pressing_stats": team_pressing_stats(tables["events"]),
        "match_xg_summary": match_xg_summary(tables["matches"], tables["shots"]),
        "top_chance_creators": top_chance_creators(passing),
    }
    for name, view in views.items():
        decimals_to_doubles(view).createOrReplaceTempView(name)
        spark.catalog.cacheTable(name)


def bind_views(spark: SparkSession, data_dir: str, **tournament: str | None) -> None:
    """Create the views over a data folder. They are refreshed whenever this session publishes a version there."""
    publish_views(
        Inputs(spark, data_dir, **tournament).tables("matches", *EVENT_TABLES)
    )
    spark.conf.set(
        _BINDING_SETTING,
        json.dumps({"data_dir": Folder(spark, data_dir).uri, **tournament}),
    )


def warehouse_database(warehouse: Store, name: str) -> CatalogDatabase:
    """Return the catalog database that exposes a warehouse's data in place."""
    return CatalogDatabase(warehouse.spark, name, warehouse.root.path("_catalog"))


@contextmanager
def republished(warehouse: Store) -> Iterator[Draft]:
    """Publish the next warehouse version, then refresh any catalog database and session views bound to the warehouse."""
    with warehouse.publish() as draft:
        yield draft
    if serving_config := draft.notes.get(SERVED_AS):
        warehouse_database(warehouse, serving_config["database"]).show_warehouse(
            draft, serving_config["statistics"]
        )
    binding = json.loads(warehouse.spark.conf.get(_BINDING_SETTING, "{}"))
    if binding.get("data_dir") == warehouse.root.uri:
        bind_views(warehouse.spark, **binding)


def control_totals(spark: SparkSession) -> DataFrame:
    """Query the row count and control total of each published view through SQL."""

    def build_query(view: str, columns: list[str]) -> str:
        total_expr = " + ".join(f"coalesce(sum({column}), 0)" for column in columns)
        return f"SELECT '{view}' AS view_name, count(*) AS row_count, {total_expr} AS total FROM {view}"

    return spark.sql(
        " UNION ALL ".join(build_query(*entry) for entry in CONTROL_COLUMNS.items())
    )
