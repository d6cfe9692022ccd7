"""Where jobs keep checkpoints and outputs: the shared folder the cluster names in
``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``, or a checkpoint directory set on the
    SparkContext) to storage every executor reaches. Only a local-mode session without one gets
    a fresh folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="bookprep-"))
    return context.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write into the shared folder and return that folder."""
    folder = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job that writes outputs."""
    return f"{shared_dir(spark)}/bookprep/{name}-{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which a job keeps its output for one input folder: the same for every run,
    so that a later run replaces the output of an earlier one."""
    return f"{shared_dir(spark)}/bookprep/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip('/')).hex}"
