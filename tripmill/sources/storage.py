"""Shared working storage taken from the session.

Jobs that must materialise intermediate datasets (query results that are
written and read back, streaming checkpoints) put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by every
executor, unlike a machine-local temporary directory, so the data survives
the loss of any one executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir for the cluster "
            "or call SparkContext.setCheckpointDir before running this job")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/tripmill/{purpose}-{uuid.uuid4().hex}"
