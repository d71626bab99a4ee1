"""Write a copy of the warehouse partitioned by tournament, so single-tournament queries scan only that partition."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, struct

from matchlake.functions.frames import sum_metrics
from matchlake.jobs.views import republished
from matchlake.operators.seasons import (
    SEASON_KEY,
    filter_by_matches,
    filter_by_tournament,
)
from matchlake.operators.skew import skewed_join
from matchlake.runtime import run_in_parallel, written
from matchlake.schemas import MATCHES, TABLES
from matchlake.sources.store import Store, Version
from matchlake.sources.tournament_folders import (
    TOURNAMENT,
    UNLISTED,
    is_partitioned_by_tournament,
    key_of,
    tournament_key,
    write_by_tournament,
)

Tables = Mapping[str, DataFrame]


def _plan_partition_overwrite(
    tables: Tables, target: Version, competition: str | None, season: str | None
) -> tuple[Tables, dict[str, list[str]]]:
    """Return the rows to write for the selected tournaments and the partition directories they replace.

    A match may have moved to or from another tournament, or been unlisted. The other affected partition is then
    also rewritten, keeping its existing rows for all other matches, so that no rows are lost or duplicated.
    """
    match_tables = [tables[MATCHES.name], target.read(MATCHES.name)]
    source_ids, target_ids = (
        filter_by_tournament(df, competition, season).select("match_id")
        for df in match_tables
    )
    match_ids = written(source_ids.union(target_ids).distinct())
    mappings = [
        match_ids.join(df.select("match_id", tournament_key()), "match_id", "left")
        for df in match_tables
    ]
    keys = {
        key or UNLISTED
        for (key,) in mappings[0]
        .union(mappings[1])
        .select(TOURNAMENT)
        .distinct()
        .collect()
    }
    old_dirs = {
        name: [folder for folder in target.folders(name) if key_of(folder) in keys]
        for name in tables
    }

    def build_replacement_rows(name: str) -> DataFrame:
        key = TABLES[name].key
        unchanged = skewed_join(
            target.read(name, old_dirs[name]),
            match_ids,
            ["match_id"],
            struct(*key),
            "left_anti",
        )
        return filter_by_matches(tables[name], match_ids, key).unionByName(unchanged)

    return (
        dict(
            zip(tables, run_in_parallel(target.spark, build_replacement_rows, tables))
        ),
        old_dirs,
    )


def partition_by_tournament(
    tables: Tables,
    output_dir: str,
    competition: str | None = None,
    season: str | None = None,
) -> Version:
    """Publish the matches and their related rows in the other ``tables``, partitioned by tournament.

    If a competition or season is given, only the affected partitions are overwritten.
    """
    store = Store(tables[MATCHES.name].sparkSession, output_dir)
    with republished(store) as draft:
        old_dirs = {name: draft.folders(name) for name in tables}
        if (competition, season) != (None, None):
            if not draft.tables:
                selected_matches = filter_by_tournament(
                    tables[MATCHES.name], competition, season
                )
                tables = {
                    name: filter_by_matches(df, selected_matches, TABLES[name].key)
                    for name, df in tables.items()
                }
            elif is_partitioned_by_tournament(draft, *tables):
                tables, old_dirs = _plan_partition_overwrite(
                    tables, draft, competition, season
                )
            else:
                raise ValueError(
                    f"{output_dir} is not partitioned by tournament. Write all tournaments first."
                )
        match_partitions = tables[MATCHES.name].select("match_id", tournament_key())

        def write_table(name: str) -> None:
            table = TABLES[name]
            joined = skewed_join(
                tables[name], match_partitions, ["match_id"], struct(*table.key), "left"
            )
            df = joined.select(
                *table.columns, coalesce(TOURNAMENT, lit(UNLISTED)).alias(TOURNAMENT)
            )
            write_by_tournament(
                draft,
                name,
                df,
                list(dict.fromkeys(["match_id", *table.key])),
                old_dirs[name],
            )

        run_in_parallel(store.spark, write_table, tables)
    return store.current()


def describe_partitions(snapshot: Version) -> DataFrame:
    """Return each table's row count per partition. ``listed`` is false for the partition of unlisted matches."""
    key = regexp_extract(
        "_metadata.file_path", f"/{TOURNAMENT}=([^/]+)/[^/]+$", 1
    ).alias(TOURNAMENT)
    sources = [
        (snapshot.read(name).select(key), {TABLES[name].count_name: lit(1)})
        for name in TABLES
        if name in snapshot
    ]
    counts = sum_metrics([TOURNAMENT], sources)
    df = counts.join(
        snapshot.read(MATCHES.name).select(*SEASON_KEY, tournament_key()).distinct(),
        TOURNAMENT,
        "left",
    )
    return df.select(
        (col(TOURNAMENT) != UNLISTED).alias("listed"),
        *SEASON_KEY,
        *counts.drop(TOURNAMENT).columns,
    )
