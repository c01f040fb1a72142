"""Where jobs write: the session's checkpoint folder, never a local temp folder on a cluster."""

import pytest

from marquee.sources.workspace import run_folder, workspace


class FakeContext:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path + "/uuid"


class FakeConf:
    def get(self, key, default=None):
        return default


class FakeSession:
    def __init__(self, master, checkpoint=None):
        self.sparkContext = FakeContext(master, checkpoint)
        self.conf = FakeConf()


def test_uses_the_session_checkpoint_folder(spark):
    assert workspace(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(workspace(spark) + "/job-")


def test_cluster_without_checkpoint_folder_is_refused():
    with pytest.raises(RuntimeError):
        workspace(FakeSession("yarn"))
    assert workspace(FakeSession("yarn", "hdfs://shared/ckpt/")) == "hdfs://shared/ckpt"


def test_local_session_without_one_gets_a_temporary_folder():
    session = FakeSession("local[2]")
    path = workspace(session)
    assert path.endswith("/uuid") and "marquee-" in path
