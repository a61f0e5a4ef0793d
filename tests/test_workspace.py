"""Tests that scratch files use the shared directory and cleanup removes only a job's own files."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark import StorageLevel

from outlay.workspace import (
    checkpointed,
    new_scratch_path,
    held_results,
    get_shared_root,
    staged,
)


def make_session_without_workspace(master: str):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_session_without_workspace("yarn"))


def test_local_session_sets_default_checkpoint_dir():
    session = make_session_without_workspace("local[2]")
    root = get_shared_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(root)


def test_checkpoints_and_scratch_paths_are_under_shared_root(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(root.glob("*/rdd-*"))
    checkpointed_df = checkpointed(spark.range(3))
    assert (
        set(root.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert Path(new_scratch_path(spark, "test")).parent == root


def test_staged_copy_is_removed_on_failure(spark):
    root = Path(get_shared_root(spark))
    with pytest.raises(KeyError), staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3 and list(root.glob("outlay-staged-*"))
        raise KeyError
    assert not list(root.glob("outlay-staged-*"))


def test_result_is_persisted_disk_only_and_unpersisted_on_failure(spark):
    with pytest.raises(KeyError), held_results() as persist:
        persisted_df = persist(spark.range(3))
        assert persisted_df.storageLevel == StorageLevel.DISK_ONLY
        raise KeyError
    assert persisted_df.storageLevel == StorageLevel.NONE
