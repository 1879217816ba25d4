"""Tests for Spark session settings and the shared checkpoint directory."""

from unittest.mock import Mock

import pytest

from hazelot.session import SQL_DEFAULTS, session_settings, get_shared_folder


def create_stub_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = create_stub_session("yarn", "hdfs:///scratch")
    assert get_shared_folder(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(create_stub_session(master, None))


def test_explicit_settings_override_defaults(spark):
    assert (
        spark.conf.get("spark.sql.session.timeZone")
        != SQL_DEFAULTS["spark.sql.session.timeZone"]
    )
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_session_settings_are_restored_on_exception(spark):
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "1", "own.key": "x"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("own.key", None),
    ) == ("8", None)
