"""Where a job may write: the shared folder the cluster names for checkpoints.

Jobs that publish tables write under ``spark.checkpoint.dir`` (a folder every
executor can reach) unless the caller names an output folder.  The setting is
read from the session; only a local session without it gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; also registered for ``DataFrame.checkpoint``."""
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="revcycle-")
        spark.conf.set(CHECKPOINT_KEY, path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/revcycle/{label}-{uuid.uuid4().hex[:12]}"
