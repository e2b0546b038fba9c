"""Shared scratch space and small session helpers.

Intermediate tables (staged lines, typed feeds for rules) are written
under the folder the cluster names in ``spark.checkpoint.dir`` so every
executor can read them and a lost executor never loses them.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a data-derived side table may have before it is
# broadcast; beyond it the join is left to the planner (sort-merge with
# adaptive skew handling).
BROADCAST_MAX_ROWS = 2_000_000


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is ``spark.checkpoint.dir`` when set, else the checkpoint folder
    set on the SparkContext. A session without either is refused, since a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder that every executor can reach"
        )
    return root.rstrip("/")


_CREATED: set[str] = set()
_CREATED_LOCK = threading.Lock()


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder path under the scratch root."""
    path = f"{scratch_root(spark)}/loadgate/{kind}-{uuid.uuid4().hex}"
    with _CREATED_LOCK:
        _CREATED.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> bool:
    """Delete a scratch folder made by ``scratch_path`` in this process,
    once nothing reads it any more; any other path is left alone.

    Uses the Hadoop file system of the path, so it works on every storage
    Spark writes to. Returns whether a folder was deleted.
    """
    with _CREATED_LOCK:
        if path not in _CREATED:
            return False
        _CREATED.discard(path)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.delete(hadoop_path, True))


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with a side table derived from data, broadcasting the
    side only after counting it.

    The count runs over the small side only. Above ``max_rows`` the join
    is planned normally, so the adaptive planner can pick a shuffle join
    and split skewed partitions.
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
