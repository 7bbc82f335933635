"""Test that intermediate results are written to the shared folder and cleanup removes nothing else."""

from unittest import mock

import pytest

from doorstep import scratch
from doorstep.errors import UsageError


@pytest.fixture
def shared(tmp_path, monkeypatch):
    """Return a per-test shared folder and reset the scratch folders and tables tracked by the process."""
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    monkeypatch.setattr(scratch, "_own_folders", set())
    monkeypatch.setattr(scratch, "_own_tables", set())
    return tmp_path


def mock_cluster_session(shared_folder: str | None) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.side_effect = {scratch.SHARED_FOLDER_SETTING: shared_folder}.get
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_shared_folder_config():
    assert (
        scratch.shared_folder(mock_cluster_session("hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(UsageError, match="spark.checkpoint.dir"):
        scratch.shared_folder(mock_cluster_session(None))
