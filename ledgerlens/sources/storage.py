"""Where jobs keep what they store.

Stored tables, exports and streaming progress live under the shared folder the
cluster names in ``spark.checkpoint.dir`` (reachable from every executor, so a
lost executor loses nothing).  Only a local session without that setting gets
a fresh folder of its own, which is then also registered as the checkpoint
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, created for local sessions only."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/ledgerlens/{label}-{uuid.uuid4().hex[:12]}"
