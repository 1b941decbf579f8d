"""Where jobs keep their tables and checkpoints."""

from __future__ import annotations

from tierflow.workspace import checkpoint_root, new_workspace


def test_workspaces_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert first.root.startswith(root + "/job-") and first.root != second.root
    assert first.table("bronze") == first.root + "/tables/bronze"
    assert first.checkpoint("bronze") == first.root + "/checkpoints/bronze"
