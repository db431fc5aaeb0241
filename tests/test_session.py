from unittest.mock import Mock

import pytest

from helprank.session import session_settings, get_shared_dir


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": checkpoint_dir}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_get_shared_dir_does_not_fall_back_to_local_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session(None))


def test_get_shared_dir_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_session_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_values = [spark.conf.get(key, None) for key in overrides]
    with pytest.raises(InterruptedError), session_settings(spark, overrides):
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in overrides] == original_values
