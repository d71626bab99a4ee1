"""Audit all deliveries and quarantine the invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchlake.functions.frames import all_not_null, union_all
from matchlake.operators.feed_checks import delivery_statuses, validate_deliveries
from matchlake.runtime import written
from matchlake.sources.feeds import QUARANTINED_FILES, DeliveryLogs
from matchlake.sources.store import Store


def audit_deliveries(deliveries: DeliveryLogs, quarantine_dir: str) -> DataFrame:
    """Return each delivery's status and write invalid ones to ``quarantined_files``, scanning the payloads once."""
    validated = written(
        union_all(
            validate_deliveries(log, feed) for feed, log in deliveries.by_feed().items()
        )
    )
    invalid = validated.filter(all_not_null("problem"))
    with Store(validated.sparkSession, quarantine_dir).publish() as draft:
        draft.replace(
            {
                QUARANTINED_FILES: invalid.select(
                    "feed", *deliveries.events.columns, col("problem").alias("status")
                )
            }
        )
    return delivery_statuses(validated)
