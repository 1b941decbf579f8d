"""Where jobs keep their tables and checkpoints.

Streaming hops need durable folders for tables and checkpoints that every
executor can reach. The shared folder is the one the cluster names in
``spark.checkpoint.dir``; each run takes a fresh, uniquely named sub-folder
under it so runs never collide and nothing has to be deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Only a local-mode session without a configured folder gets one of its own;
    a cluster session without ``spark.checkpoint.dir`` is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Remote (Spark Connect) sessions have no local SparkContext; the
        # server's configuration is all there is.
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = configured or context.getCheckpointDir()
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tierflow-")
    context.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


@dataclass(frozen=True)
class Workspace:
    """A run-scoped folder holding tables and one checkpoint per hop."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"


def new_workspace(spark: SparkSession, job: str) -> Workspace:
    """A fresh workspace for one run of ``job`` under the shared folder."""
    return Workspace(f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}")
