"""Job folders land under the shared checkpoint folder and nowhere else."""

import os
import tempfile
from urllib.parse import urlparse

from trendlens.session import checkpoint_root, work_dir


def test_work_dir_lives_under_the_checkpoint_folder_only(spark, monkeypatch):
    elsewhere = tempfile.mkdtemp(prefix="cwd-")
    monkeypatch.chdir(elsewhere)
    path = work_dir(spark, "probe")
    root = checkpoint_root(spark)
    assert path.startswith(root + "/trendlens-work/probe-")
    assert os.path.isdir(urlparse(path).path)
    assert os.listdir(elsewhere) == []
