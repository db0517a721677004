"""Tests for the shared directory and concurrent job execution."""

from functools import partial
from unittest.mock import Mock

import pytest

from riskloom.runtime import run_concurrently, new_scratch_path, get_shared_dir


def _make_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_configured_dir():
    session = _make_session("yarn", "hdfs:///shared/")
    paths = {new_scratch_path(session, "model") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith("hdfs:///shared/model-") for path in paths)
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(_make_session("yarn"))


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    session = _make_session("local[2]")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (30, 20, 10)]) == [
        30,
        20,
        10,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [partial(divmod, 1, 0)])
