"""Where jobs keep what they write: a folder under the session's shared checkpoint folder.

Jobs that store tables (the cube, feature tables, models, logs) and intermediate tables
that cut a long lineage all live under ``spark.checkpoint.dir``, the folder the cluster
shares between executors. The setting is read from the session; only a single-machine
(local master) session without it gets a private scratch folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the folder must be named by spark.checkpoint.dir (or set on the
    SparkContext); the job refuses to run without one. Only a single-machine session
    (local master), where every executor shares the local disk, gets a fresh private
    folder when none is named, as in tests.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set for this session")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripcast-"))
        base = spark.sparkContext.getCheckpointDir()
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoint folder at spark.checkpoint.dir if it has none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark))


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job; a fresh run id unless a fixed one is given (for restartable jobs)."""
    return os.path.join(shared_root(spark), "tripcast", job, run or uuid.uuid4().hex)


def lasting_dir(spark: SparkSession, job: str, root: str) -> str:
    """The one folder of a job for a data root, the same in every run.

    For jobs that add to or continue what an earlier run stored.
    """
    return os.path.join(shared_root(spark), "tripcast", job, hashlib.sha256(root.encode()).hexdigest()[:16])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df in the shared checkpoint folder and continue from the stored copy.

    Used for small intermediate tables that several later steps read (for example the
    demand series), so they are computed once and survive the loss of an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
