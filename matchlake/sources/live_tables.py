"""Merge-on-read tables with incremental appends and periodic compaction."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from matchlake.runtime import run_in_parallel
from matchlake.sources.store import Draft, Version

_FOLDERS_PER_MERGE = 8


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table to which each batch appends only its own rows.

    ``merge`` reduces the rows of any consecutive batches to an equivalent set, such as the latest row or the
    sum per key. Each batch must be merged before it is appended, and readers merge across batches.
    Files are sorted by ``sorted_by``, the lookup column used by later batches.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    sorted_by: str | None = None

    def read(self, version: Version) -> DataFrame:
        """Read the table at the given version, merging rows across batches."""
        df = version.read(self.name)
        return df if len(version.folders(self.name)) == 1 else self.merge(df)

    def add(self, draft: Draft, df: DataFrame) -> DataFrame:
        """Append an already merged batch and return it as read back from storage."""
        self._compact(draft)
        draft.write(
            self.name, df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df
        )
        return draft.read(self.name, draft.folders(self.name)[-1:])

    def _compact(self, draft: Draft) -> None:
        """Run tiered compaction: merge the last 8 folders every 8 versions, 8 of those every 64, and so on."""
        num_folders, num_versions = 1, draft.number - 1
        while num_versions and num_versions % _FOLDERS_PER_MERGE == 0:
            num_folders += _FOLDERS_PER_MERGE - 1
            num_versions //= _FOLDERS_PER_MERGE
        recent_folders = draft.folders(self.name)[-num_folders:]
        if len(recent_folders) > 1:
            merged_df = self.merge(draft.read(self.name, recent_folders))
            draft.write(
                self.name,
                merged_df.orderBy(self.sorted_by) if self.sorted_by else merged_df,
                instead_of=recent_folders,
            )


def append_to_live_tables(draft: Draft, batches: Mapping[LiveTable, DataFrame]) -> None:
    """Append a batch to each live table in parallel."""
    run_in_parallel(
        draft.spark, lambda table: table.add(draft, batches[table]), batches
    )


def latest_by(
    keys: Sequence[str], order_column: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that deduplicates by key, keeping the row with the highest ``order_column``."""
    return (
        lambda df: df.groupBy(*keys)
        .agg(max_by(struct(*df.columns), order_column).alias("row"))
        .select("row.*")
    )


def sum_by(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that sums all non-key columns per key and drops keys whose sums all net to zero."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = df.drop(*keys).columns
        totals_df = df.groupBy(*keys).agg(
            *(
                F.sum(column).cast(df.schema[column].dataType).alias(column)
                for column in value_columns
            )
        )
        return totals_df.filter(
            reduce(or_, (col(column) != 0 for column in value_columns))
        )

    return merge
