"""Test session settings and shared folder resolution."""

from types import SimpleNamespace

import pytest

from visitmart.session import default_settings, create_scratch_folder, get_shared_folder


def mock_cluster_session(settings):
    """Return a mock SparkSession with a YARN master and the given settings."""
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_configured_shared_folder():
    assert (
        get_shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))


def test_scratch_folders_are_unique_and_inside_shared_folder(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second and get_shared_folder(spark) in first


def test_default_settings_preserve_explicit_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    with pytest.raises(ZeroDivisionError), default_settings(
        spark, {configured_key: "3", unset_key: "5"}
    ):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
        raise ZeroDivisionError
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
