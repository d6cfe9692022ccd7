"""Where jobs put checkpoints and outputs."""

import pytest

from bookprep import session


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, folder):
        self.checkpoint = folder + "/run"


class _Session:
    def __init__(self, conf_value, master, checkpoint=None):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(master, checkpoint)


def test_configured_folder_wins():
    assert session.shared_dir(_Session("hdfs://shared/ckpt/", "yarn")) == "hdfs://shared/ckpt"


def test_context_folder_is_used():
    assert session.shared_dir(_Session(None, "yarn", "s3a://bucket/ckpt/abc")) == "s3a://bucket/ckpt/abc"


def test_cluster_without_folder_fails():
    with pytest.raises(RuntimeError):
        session.shared_dir(_Session(None, "yarn"))


def test_local_session_gets_its_own_folder():
    fake = _Session(None, "local[2]")
    folder = session.shared_dir(fake)
    assert folder.endswith("/run") and session.shared_dir(fake) == folder


def test_run_folders_are_fresh(spark):
    assert session.new_run_dir(spark, "x") != session.new_run_dir(spark, "x")
