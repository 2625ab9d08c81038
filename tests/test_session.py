"""Tests for checkpoint directory selection and error handling in concurrent jobs."""

import time
from unittest.mock import Mock

import pytest

from ledgerloom.session import run_concurrently, get_shared_folder


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    """Return a mock session whose SparkContext has no checkpoint directory set yet."""
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None))


def test_run_concurrently_raises_only_after_all_jobs_finish(spark):
    completed = []

    def run_slow_job() -> None:
        time.sleep(0.3)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_job])
    assert completed == ["slow"]
