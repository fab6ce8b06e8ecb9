"""Choice of the checkpoint folder: the configured shared folder, else a local one only in local mode."""

import pytest

from pulsegrid.session import checkpoint_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = "file:" + folder


class _Session:
    """A stand-in exposing only what the folder choice reads and registers."""

    def __init__(self, master, values=None):
        self.conf = _Conf(values or {})
        self.sparkContext = _Context(master)


def test_configured_folder_is_used_and_registered():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://shared/ckpt"})
    assert checkpoint_dir(s) == "hdfs://shared/ckpt"
    assert s.sparkContext.folder == "file:hdfs://shared/ckpt"


def test_cluster_session_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(_Session("yarn"))


def test_local_session_gets_one_folder_reused_by_later_calls():
    s = _Session("local[4]")
    first = checkpoint_dir(s)
    assert first.startswith("file:")
    assert checkpoint_dir(s) == first


def test_folder_registered_on_the_context_is_kept():
    s = _Session("yarn")
    s.sparkContext.folder = "hdfs://shared/registered"
    assert checkpoint_dir(s) == "hdfs://shared/registered"
