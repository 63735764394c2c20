"""Where jobs put state: the session's checkpoint folder, never a local
folder on a cluster."""

import pytest

from shopflow.session import checkpoint_root, run_folder


class FakeContext:
    def __init__(self, master, conf_dir=None, ctx_dir=None):
        self.master = master
        self._conf = {"spark.checkpoint.dir": conf_dir} if conf_dir else {}
        self._ctx_dir = ctx_dir

    def getConf(self):
        return self

    def get(self, key, default=None):
        return self._conf.get(key, default)

    def getCheckpointDir(self):
        return self._ctx_dir

    def setCheckpointDir(self, path):
        self._ctx_dir = path


class FakeSession:
    def __init__(self, ctx):
        self.sparkContext = ctx


def test_uses_configured_folder():
    s = FakeSession(FakeContext("yarn", conf_dir="hdfs://nn/ck/"))
    assert checkpoint_root(s) == "hdfs://nn/ck"
    assert run_folder(s, "dau").startswith("hdfs://nn/ck/shopflow/dau-")


def test_cluster_without_folder_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(FakeSession(FakeContext("spark://master:7077")))


def test_local_session_gets_a_fresh_folder():
    s = FakeSession(FakeContext("local[2]"))
    first = checkpoint_root(s)
    assert first and checkpoint_root(s) == first
    assert run_folder(s, "x") != run_folder(s, "x")
