"""Session settings every job relies on, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Wall-clock columns are timestamp_ntz; pinning the session zone keeps any
# conversion that does touch a zone identical on every executor.
_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A task writes to the files of up to this many months or loads side by side.  Without it, every
    # partitioned write first sorts all rows of the task.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

# Trip rows take over twenty times their Parquet size in memory, and deduplication sorts the rows
# of a whole split before the shuffle.  Spark's default of 128 MB would need gigabytes for each task.
_SPLIT = "spark.sql.files.maxPartitionBytes"
_DEFAULT_SPLIT, _SPLIT_SIZE = "134217728b", "16777216b"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs' semantics depend on."""
    for key, value in _SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    if spark.conf.get(_SPLIT) == _DEFAULT_SPLIT:
        spark.conf.set(_SPLIT, _SPLIT_SIZE)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local session with neither set gets a fresh local
    folder; on a cluster a machine-local folder would be invisible to the
    executors, so an unset setting is an error there.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="farelake-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
