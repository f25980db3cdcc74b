"""Session helpers: the shared checkpoint folder and fresh subfolders under it."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Reliable checkpoints and intermediate tables go there, so a lost executor
    never loses them. The folder is taken from the session and never invented.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint folder for a table this run writes."""
    return os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")
