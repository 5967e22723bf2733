"""Session helpers: the checkpoint folder."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from diskpulse.session import checkpoint_root, scratch_dir


def test_scratch_folders_are_new_and_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert a != b and os.path.isdir(a) and not os.listdir(a)
    assert a.startswith(root.replace("file:", ""))


def test_a_cluster_needs_a_shared_folder():
    def session(master):
        conf = {"spark.master": master}
        return SimpleNamespace(conf=SimpleNamespace(get=conf.get, set=conf.__setitem__))

    assert os.path.isdir(checkpoint_root(session("local[4]")))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(session(master))
