"""Stored tables partitioned by tournament (one season of a competition), with one folder per partition.

Folder names use hashes of the competition and season names, which may be null, empty, very long or differ only in case.
Partitions for one tournament, or all seasons of a competition, are found in the version's manifest without file I/O.
"""

import hashlib
from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, left, lit, sha2

from matchlake.operators.seasons import SEASON_KEY
from matchlake.sources.store import Draft, Version

TOURNAMENT = "tournament"

# Partition for rows whose match is not in any match list.
UNLISTED = "unlisted"

_DIGITS = 20


def tournament_key() -> Column:
    """Build the partition key from a row's competition and season."""
    digests = (
        coalesce(left(sha2(column, 256), lit(_DIGITS)), lit("none"))
        for column in SEASON_KEY
    )
    return concat_ws("_", *digests).alias(TOURNAMENT)


def key_of(folder: str) -> str:
    """Return the ``tournament_key`` in a folder path, or an empty string if it is not a tournament partition."""
    return folder.partition(f"/{TOURNAMENT}=")[2]


def is_partitioned_by_tournament(version: Version, *table_names: str) -> bool:
    """Return whether all the tables exist and consist only of tournament partitions."""
    return all(
        name in version and all(map(key_of, version.folders(name)))
        for name in table_names
    )


def get_partition_folders(
    version: Version, table_name: str, competition: str | None, season: str | None
) -> list[str]:
    """Return a table's partition folders for a competition and season. ``None`` matches any value."""
    digests = (
        "*" if value is None else hashlib.sha256(value.encode()).hexdigest()
        for value in (competition, season)
    )
    pattern = "_".join(digest[:_DIGITS] for digest in digests)
    return [
        folder
        for folder in version.folders(table_name)
        if fnmatchcase(key_of(folder), pattern)
    ]


def write_by_tournament(
    draft: Draft,
    table_name: str,
    df: DataFrame,
    sort_keys: Sequence[str],
    replaced_folders: list[str],
) -> None:
    """Write rows partitioned by their ``tournament_key`` column.

    Rows are also range-partitioned and sorted by ``sort_keys``, so a large tournament is spread across tasks.
    """
    sort_columns = [TOURNAMENT, *sort_keys]
    draft.write_apart(
        table_name,
        df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        TOURNAMENT,
        replaced_folders,
    )
