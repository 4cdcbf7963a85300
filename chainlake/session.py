"""Session helpers: a tuned local session for tests and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "chainlake") -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    Timestamps are UTC, adaptive execution is on (coalescing and skew-join splitting),
    and the web UI is off.  ``checkpoint_dir`` is only applied when the cluster has not
    already named one in ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or spark.conf.get("spark.checkpoint.dir", None)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; job outputs and state live below it.

    A local session without one gets a scratch folder of its own; on a cluster the folder
    must be named, since executors cannot share a machine-local path.
    """
    root = _configured_checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
        root = tempfile.mkdtemp(prefix="chainlake-work-")
        spark.sparkContext.setCheckpointDir(root)
        root = _configured_checkpoint_dir(spark) or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
