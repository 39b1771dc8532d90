"""Session helpers: shared work folders and size checks used across jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast to every task.
DEFAULT_BROADCAST_ROW_LIMIT = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep checkpoints, staging data and built files there so that every
    executor sees them and a lost executor loses nothing.  When the setting is
    absent (a local test session), a fresh local folder is created and
    registered; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tripflow-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/tripflow/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(local_path(path), exist_ok=True)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def bounded_broadcast(df: DataFrame, row_limit: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    The count is one cheap action over the (small) lookup side.  Above the
    limit the frame is returned unchanged and Spark plans a shuffle join.
    """
    n = df.count()
    return F.broadcast(df) if n <= row_limit else df
