"""Test storage of intermediate results in local mode and on a cluster."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from holdfast import runtime


def mock_session(master: str, **settings) -> Mock:
    """Return a mock SparkSession with no checkpoint directory set."""
    session = Mock()
    session.conf.get = settings.get
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_workspaces_are_unique_and_under_configured_checkpoint_dir():
    session = mock_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    first, second = (runtime.new_workspace(session, "job") for _ in range(2))
    assert first != second and first.startswith("hdfs:///shared/holdfast/job-")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(mock_session("yarn"))


def test_local_mode_creates_checkpoint_dir():
    session = mock_session("local[2]")
    runtime.shared_folder(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_materialize_truncates_lineage_with_reliable_checkpoint(spark, tmp_path):
    source_path = tmp_path / "source.txt"
    source_path.write_text("old")
    materialized_df = runtime.materialize(spark.read.text(str(source_path)))
    source_path.write_text("new")
    assert materialized_df.first().value == "old"
    assert "ReliableCheckpointRDD" in materialized_df.rdd.toDebugString().decode()


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, lambda size: spark.range(size).count(), range(9)
    ) == list(range(9))
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
