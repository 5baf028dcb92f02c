"""Session settings and the shared work folder.

Jobs that must cut lineage or keep intermediate tables write them under the
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job over the issue tables wants; AQE sizes shuffles and splits
# skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def create_session(master: str | None = None, app_name: str = "bugsift",
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one if needed.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; only a
    local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="bugsift-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one job."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "bugsift", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing a Parquet table into the shared folder.

    Used where later steps must see the very same rows, for example after
    assigning row ids, so that a lost executor cannot re-derive different ones,
    and where several consumers would otherwise recompute costly text work.
    Parquet keeps later reads columnar: they prune columns and push filters.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
