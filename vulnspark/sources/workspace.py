"""Where jobs put what they write when the caller names no location.

Jobs write into the shared folder that the cluster names in
`spark.checkpoint.dir` (the same place `DataFrame.checkpoint()` uses), in a
fresh sub-folder per run, so reruns and concurrent runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"no shared folder configured: set {CHECKPOINT_CONF} (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write into the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/vulnspark/{purpose}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, location: str):
    """(FileSystem, Path) for a location, through the JVM's Hadoop client."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def location_exists(spark: SparkSession, location: str) -> bool:
    fs, path = hadoop_path(spark, location)
    return bool(fs.exists(path))


def remove_own_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder that the calling job created in this run."""
    fs, path = hadoop_path(spark, location)
    if fs.exists(path):
        fs.delete(path, True)
