"""Fixtures that exercise the large-corpus code paths on small corpora."""

import pytest

from matchlake.llm.lookups import BROADCAST_SETTING
from tests.support import settings


@pytest.fixture
def as_if_large(spark, hot_groups):
    """Disable lookup table broadcasts and treat keys with only a few rows as hot keys."""
    with settings(
        spark, {BROADCAST_SETTING: "-1", "spark.sql.shuffle.partitions": "3"}
    ):
        yield
