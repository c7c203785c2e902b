"""Where a job keeps its written tables.

Published versions, ledgers, quarantine tables and streaming checkpoints live
in the shared folder the cluster names in ``spark.checkpoint.dir``.  Only a
local session without that setting gets a private folder of its own, which is
how tests run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set one only for a local session without it."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="cellguard-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's written tables."""
    return f"{shared_dir(spark)}/cellguard/{label}-{uuid.uuid4().hex[:12]}"
