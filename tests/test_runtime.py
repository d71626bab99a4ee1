"""Tests for scratch directories and Spark session configuration."""

from unittest.mock import Mock

import pytest

from matchlake import runtime
from matchlake.sources import jdbc
from tests.support import settings


def mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.get_checkpoint_dir(spark).startswith(checkpoint_dir)
    assert all(
        runtime.get_checkpoint_dir(spark) in file
        for file in runtime.written(spark.range(3)).inputFiles()
    )
    assert runtime.new_scratch_dir(
        mock_session("yarn", "hdfs:///scratch/"), "raw"
    ).startswith("hdfs:///scratch/raw_")


def test_only_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert runtime.new_scratch_dir(mock_session("local[2]", None), "raw").startswith(
        str(tmp_path)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_dir(mock_session("yarn", None), "raw")


def test_cluster_session_requires_jdbc_url(spark):
    with pytest.raises(ValueError, match="spark.matchlake.jdbc.url"):
        jdbc.embedded_options(mock_session("yarn", "/shared"))
    # Dummy connection settings for this test.
    with settings(
        spark,
        {
            "spark.matchlake.jdbc.url": "jdbc:example:bi",
            "spark.matchlake.jdbc.user": "ana",
        },
    ):
        assert jdbc.configured_options(spark) == {
            "url": "jdbc:example:bi",
            "user": "ana",
        }


def test_default_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.noDataMicroBatches.enabled"
    with runtime.default_settings(spark, {configured_key: "99", unset_key: "false"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "false",
        )
    assert spark.conf.get(unset_key, None) is None


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), runtime.held(df):
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory
