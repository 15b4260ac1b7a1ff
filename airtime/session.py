"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Largest side, in rows, that a join may broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000

_row_counts: dict[tuple[str, str], int] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state between runs write below it, so the
    setting must name storage every executor can reach.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage before running stateful jobs")
        # A single-machine session has no shared storage to name; a scratch folder serves.
        root = tempfile.mkdtemp(prefix="airtime-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/airtime/{name}-{uuid.uuid4().hex}"


def row_count(df: DataFrame, key: str) -> int:
    """Row count of a dimension table, computed once per session and key."""
    spark = df.sparkSession
    memo_key = (spark.conf.get("spark.app.id", None) or str(id(spark)), key)
    if memo_key not in _row_counts:
        _row_counts[memo_key] = df.count()
    return _row_counts[memo_key]


def broadcast_if_small(df: DataFrame, bound_rows: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the side is known to hold at most ``max_rows`` rows.

    ``bound_rows`` is an upper bound on the rows of ``df`` (usually the row count
    of the table it was derived from).  Above the limit the side is returned
    unhinted, so the planner falls back to a shuffle join, where adaptive
    execution can still split skewed keys.
    """
    return F.broadcast(df) if bound_rows <= max_rows else df
