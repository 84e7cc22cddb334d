"""Reliable lineage cuts in the cluster's shared checkpoint folder.

Iterative jobs cut their lineage with `DataFrame.checkpoint()`, which writes to
the folder the cluster names in `spark.checkpoint.dir`, so a lost executor
never forces a replay of all earlier rounds. A session without that setting
gets a fresh folder of its own on a local master; on a cluster, where executors
would not see it, that is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="surgewatch-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/surgewatch/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the checkpoint folder and return a DataFrame that
    reads it back (eager, reliable)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
