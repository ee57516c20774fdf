"""Work folders: taken from the session's checkpoint setting, fresh per run."""

from __future__ import annotations

from kestrel.session import fresh_dir, local_path, work_root


def test_local_paths():
    assert local_path("file:/tmp/x") == "/tmp/x"
    assert local_path("file:///tmp/x") == "/tmp/x"
    assert local_path("/tmp/x") == "/tmp/x"
    assert local_path("hdfs://nn/x") is None
    assert local_path("s3a://bucket/x") is None


def test_work_root_follows_checkpoint_dir(spark):
    root = work_root(spark)
    assert root.rstrip("/").endswith(spark.sparkContext.getCheckpointDir().rstrip("/").split("/")[-1])
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
