"""Where jobs keep intermediate and default output folders.

Jobs that need a folder of their own (lineage cuts, default outputs of the
named reports, streaming checkpoints) place it under the cluster's shared
``spark.checkpoint.dir``.  On a local session without that setting a fresh
temporary folder is used instead; on a cluster the setting is required, since a
machine-local folder is not visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set a local one if unset in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="loadprofile-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder name for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/loadprofile/{label}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Later stages read the saved rows instead of recomputing them, and a lost
    executor costs no recomputation of the upstream plan.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession) + "/rdd")
    return df.checkpoint(eager=True)
