"""Session settings the jobs rely on.

Jobs cut long lineages with reliable checkpoints and stage written tables in
the shared folder named by ``spark.checkpoint.dir``. On a cluster that folder
must be set (it has to be reachable from every executor); only a local-mode
session without it gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_SCRATCH: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged tables, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        key = sc.applicationId
        if key not in _SCRATCH:
            _SCRATCH[key] = tempfile.mkdtemp(prefix="autoledger-")
        configured = _SCRATCH[key]
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def build_session(app_name: str = "autoledger", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: ANSI arithmetic, UTC, AQE."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
