"""Load CSV exports into the warehouse, treating each export as an atomic batch."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, bool_or, least, lit, min_by, when

from matchlake.functions.frames import all_not_null, union_all
from matchlake.functions.numeric import null_to_zero
from matchlake.jobs.views import republished
from matchlake.operators import integrity, staging
from matchlake.operators.skew import skewed_join
from matchlake.operators.statistics import (
    column_sketches,
    merged_statistics,
    with_row_counts,
)
from matchlake.runtime import held, run_in_parallel, written
from matchlake.schemas import TABLES, Table
from matchlake.sources.store import Store, Version

logger = logging.getLogger(__name__)

LOADED = "loaded"

# Batch statuses in order of precedence: a batch gets the first one that applies.
STATUSES = ["missing_file", "bad_record", "bad_key", "orphan", LOADED]

REJECTED = "rejected_lines"
BAD_RECORDS = "bad_records"
SKETCHES = "sketches"
STATISTICS = "statistics"

_BATCH_KEY = ["batch_id"]


def get_batch_statuses(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each batch's ``status`` from its raw lines and the output of ``staging.parse_records``."""
    has_files = [
        bool_or(F.col("file_name") == staging.file_name(table))
        for table in TABLES.values()
    ]
    batches = lines.groupBy(_BATCH_KEY).agg(
        when(least(*has_files), LOADED).otherwise("missing_file").alias("status")
    )
    violations = {
        "bad_record": records.filter(all_not_null("problem")),
        "bad_key": integrity.primary_key_violations(records, _BATCH_KEY),
        "orphan": integrity.foreign_key_violations(records, _BATCH_KEY),
    }
    failures = [
        df.select("batch_id", lit(status).alias("status"))
        for status, df in violations.items()
    ]
    precedence = array_position(lit(STATUSES), F.col("status"))
    return (
        union_all([batches, *failures])
        .groupBy(_BATCH_KEY)
        .agg(min_by("status", precedence).alias("status"))
    )


def _build_load_report(statuses: DataFrame, warehouse: Version) -> DataFrame:
    """Add row counts per table. Rejected batches report zero, even if rows from a previous load are still stored."""
    count_cols = [table.count_name for table in TABLES.values()]
    loaded_counts = {
        col: null_to_zero(when(F.col("status") == LOADED, F.col(col)))
        for col in count_cols
    }
    latest_writes = {
        name: warehouse.read(name, warehouse.folders(name)[-1:]) for name in TABLES
    }
    return with_row_counts(statuses, "batch_id", latest_writes).withColumns(
        loaded_counts
    )


def load_warehouse(lines: DataFrame, warehouse_dir: str) -> DataFrame:
    """Validate all batches, atomically publish the valid ones, and report each batch's status and row counts.

    Stored rows include their ``batch_id``, so reloading a batch overwrites its rows. Lines from rejected batches
    are written to ``rejected_lines``. ``statistics`` covers the non-empty tables and is merged from per-batch
    ``sketches``, so a load does not rescan the columns of earlier batches.
    """
    store = Store(lines.sparkSession, warehouse_dir)
    with held(staging.parse_records(lines).drop("csv_text")) as records, republished(
        store
    ) as draft:
        statuses = written(get_batch_statuses(lines, records))
        valid_ids = statuses.filter(F.col("status") == LOADED).select(_BATCH_KEY)
        rejection_reasons = statuses.filter(
            F.col("status") != LOADED
        ).withColumnRenamed("status", "reason")
        accepted = skewed_join(records, valid_ids, _BATCH_KEY, "line_no", "left_semi")
        rejected = skewed_join(
            lines.drop("cells"), rejection_reasons, _BATCH_KEY, "line_no"
        )
        tables = {
            name: accepted.filter(F.col("table_name") == name).select(
                "batch_id", *table.columns
            )
            for name, table in TABLES.items()
        }
        updates = [
            ({**tables, SKETCHES: column_sketches(tables, _BATCH_KEY)}, valid_ids),
            ({REJECTED: rejected}, statuses),
        ]
        run_in_parallel(
            store.spark,
            lambda update: draft.replace_by_id(update[0], update[1].select(_BATCH_KEY)),
            updates,
        )
        draft.replace({STATISTICS: merged_statistics(draft.read(SKETCHES))})
    rejections = dict(rejection_reasons.groupBy("reason").count().collect())
    if rejections:
        logger.warning(
            "Exports rejected by reason: %s. Their lines are in the table %s.",
            rejections,
            REJECTED,
        )
    return _build_load_report(statuses, store.current())


def conform_staged(lines: DataFrame, table: Table, quarantine_dir: str) -> DataFrame:
    """Return a table's valid records cast to warehouse types. Write the rest, with their errors, to ``bad_records``."""
    records = staging.parse_records(lines, [table])
    with Store(lines.sparkSession, quarantine_dir).publish() as draft:
        draft.replace(
            {
                BAD_RECORDS: records.filter(all_not_null("problem")).select(
                    *lines.drop("cells").columns, "problem"
                )
            }
        )
    return records.filter(F.col("problem").isNull()).select(
        "batch_id", "line_no", *table.columns
    )
