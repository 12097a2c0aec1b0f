"""Session settings and the shared work area.

fareloom never creates or reconfigures the caller's session beyond what a job
needs.  Intermediate tables and job outputs go under the shared folder the
cluster names in ``spark.checkpoint.dir``; a local session without that
setting gets a private folder so tests and laptops work too.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "static",
}
"""Settings jobs are written for; AQE re-plans joins and partition counts at run time."""


def build_session(app_name: str = "fareloom", master: str | None = None, **conf) -> SparkSession:
    """A session with the recommended settings, for command-line use."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set only where it is unset.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; a local
    session without it gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="fareloom-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared checkpoint area for one job run."""
    root = checkpoint_root(spark)
    return f"{root}/fareloom/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file system path of a ``file:`` URI or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("//", "/", 1) if path.startswith("file://") else path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)
