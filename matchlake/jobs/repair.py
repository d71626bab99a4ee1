"""Write a copy of the warehouse with inconsistently spelled and missing team names repaired."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matchlake.jobs.views import republished
from matchlake.operators.consistency import team_repairs, with_repaired_teams
from matchlake.sources.store import Store


def repair_team_names(tables: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Publish the matches and the repaired tables, overwriting earlier copies, and return row counts per name change.

    Each name is resolved once. The output tables and the counts both derive from that materialized mapping.
    """
    matches = tables["matches"]
    team_tables = {name: df for name, df in tables.items() if df is not matches}
    repairs = team_repairs(team_tables, matches)
    with republished(Store(matches.sparkSession, output_dir)) as draft:
        draft.replace({**tables, **with_repaired_teams(team_tables, repairs)})
    group_cols = [
        "table_name",
        "match_id",
        col("team").alias("old_team"),
        "new_team",
        "repair_kind",
    ]
    return repairs.groupBy(*group_cols).agg(F.sum("row_count").alias("row_count"))
