"""Tests for the storage and cleanup of intermediate results."""

from unittest.mock import Mock

import pytest

from tagtide import workspace
from tagtide.sources.filesystem import Location


def session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    assert workspace.new_temp_path(spark, "label").startswith("hdfs:///shared/tagtide-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_session_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_shared_dir(session("yarn"))


def test_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert workspace.ensure_shared_dir(session("local[2]")).startswith(str(tmp_path))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_stage_result_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.extend(
            workspace.run_concurrently(spark, lambda: workspace.stage(spark.range(3)))
        )
        return intermediate_dfs[0]

    result_df = workspace.stage_result(spark, compute)
    assert result_df.count() == 3
    assert not any(
        Location(spark, file).exists() for file in intermediate_dfs[0].inputFiles()
    )


def test_cached_dataframe_is_unpersisted_on_scope_exit(spark):
    with workspace.scratch_scope(spark):
        cached_df = workspace.cache_in_scope(spark.range(17, 20))
        assert cached_df.count() == 3 and cached_df.storageLevel.useMemory
    assert not cached_df.storageLevel.useMemory
