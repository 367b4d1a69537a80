"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the package expects; callers may override them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "starload", **conf: str) -> SparkSession:
    """Create or get a session with the package's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir``). Only a local-mode
    session without one gets a private folder, because a machine-local folder
    is useless to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
            )
        configured = tempfile.mkdtemp(prefix="starload-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint root, unique per call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/starload-{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def join_path(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts if p)


__all__ = [
    "build_session", "checkpoint_root", "ensure_checkpoint_dir", "scratch_path", "local_path",
    "join_path",
]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Local mode passes the package's folder on the workers' ``PYTHONPATH``;
    on a cluster the package is expected on the executors (installed or sent
    with ``--py-files``).
    """
    import os

    parent = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    current = sc.environment.get("PYTHONPATH", "")
    parts = [p for p in current.split(os.pathsep) if p]
    if parent not in parts:
        sc.environment["PYTHONPATH"] = os.pathsep.join([parent] + parts)
