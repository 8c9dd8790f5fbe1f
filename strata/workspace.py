"""Where jobs keep the tables they store and the checkpoints that cut long lineages.

On a cluster every executor must see the same folder, so the root is the shared folder the
session names in `spark.checkpoint.dir`; it is read from the session, never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are designed for. They are recommendations for whoever builds the
# session; the jobs never change a running session's settings.
PARTITION_BYTES = 256 * 1024 * 1024

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
}


def shuffle_partitions_for(shuffle_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """A `spark.sql.shuffle.partitions` value that keeps each shuffle partition near
    `partition_bytes` for the largest expected shuffle; adaptive execution then merges the
    partitions of smaller shuffles. For example about 400,000 for a 100 TB shuffle."""
    return max(1, -(-int(shuffle_bytes) // partition_bytes))


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when the session names none."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that store tables or cut lineage need a folder "
            "shared by every executor"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` use the session's configured folder and return it."""
    root = checkpoint_root(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
