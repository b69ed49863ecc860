"""Where jobs put what they write besides their target: staging copies, side tables, exports.

Everything goes under the shared folder the cluster names in `spark.checkpoint.dir` (so it survives the loss
of an executor and is visible to every node), in a fresh sub-folder per run; exports keep their place."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_DIR_CONF} is not set: jobs need a shared folder for staging and exports")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root (created by whoever writes to it first)."""
    return f"{shared_root(spark)}/courtline/{name}-{uuid.uuid4().hex[:12]}"


def export_path(spark: SparkSession, name: str) -> str:
    """Where an export of this name lies in every run, so that a new one replaces the old one and readers find it."""
    return f"{shared_root(spark)}/courtline/exports/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder `DataFrame.checkpoint()` writes to: the context's, or else the session's shared folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/courtline/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder
