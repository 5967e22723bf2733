"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Read and render naive reading dates as UTC.

    Reading dates carry no zone; the fleet's convention is UTC.  The session
    time zone decides how ``try_to_timestamp`` reads them, so every job pins it.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which the deployment sets to a
    shared file system; without it a job stops, since executors can't read each
    other's local folders.  A local session that has none gets a fresh folder
    under the system's temporary directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Remote (Spark Connect) sessions have no local context; the server
        # side then owns the checkpoint folder through the setting.
        context = None
    if context is not None and context.getCheckpointDir():
        return context.getCheckpointDir()
    if not configured:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="diskpulse-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if context is not None:
        context.setCheckpointDir(configured)
        return context.getCheckpointDir() or configured
    return configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        # Remote file systems: a unique sub-path; Spark creates it on write.
        import uuid

        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=root)
