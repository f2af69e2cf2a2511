"""Where a run keeps its files.

Tables, landing files and streaming checkpoints of a run live under one
folder.  On a cluster that folder must be shared storage: it is the session's
``spark.checkpoint.dir``, or else the folder given to ``setCheckpointDir``.
Only a session that runs in one process may do without either; it then gets a
temporary folder, which no other machine has to read.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        root = tempfile.mkdtemp(prefix="starmart-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


class Workspace:
    """A run folder plus the catalog databases that live in it.

    ``stage``, ``mart`` and ``meta`` are database names, unique per workspace
    so that concurrent runs in one session never touch each other's tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, name: str | None = None):
        self.spark = spark
        base = checkpoint_root(spark)
        self.name = name or "run_" + uuid.uuid4().hex[:12]
        self.root = (root or f"{base}/starmart/{self.name}").rstrip("/")
        self.stage = f"{self.name}_stage"
        self.mart = f"{self.name}_mart"
        self.meta = f"{self.name}_meta"
        for db in (self.stage, self.mart, self.meta):
            kind = db.rsplit("_", 1)[1]
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{kind}'")

    def path(self, *parts: str) -> str:
        """A path inside the run folder."""
        return "/".join([self.root, *parts])
