"""Session helpers: a configured SparkSession and the shared storage folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "stormledger.warehouse.dir"


def build_session(app_name: str = "stormledger", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job relies on.

    Dates are calendar days and timestamps are compared in UTC, so the session
    time zone is pinned.  Adaptive execution re-plans joins and coalesces
    shuffle partitions at run time; skew-join splitting stays on.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints.

    Lineage is cut with reliable checkpoints or tables written below this
    folder, so a lost executor never forces a recomputation from the sources.
    On a cluster the folder must be configured.  A single-machine session
    (``local`` master) without one gets a fresh scratch folder, which is
    shared by construction there.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found and sc.master.startswith("local"):
            found = os.path.join(tempfile.mkdtemp(prefix="run-"), "checkpoints")
        if found:
            sc.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example a distributed file system path) before running jobs")
    return sc.getCheckpointDir() or found


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder itself, which outlives the session.

    Spark's own checkpoint folder is a new one below it for every application.
    """
    own = checkpoint_root(spark)
    return (spark.conf.get("spark.checkpoint.dir", None) or own).rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables, models and stream positions, for later sessions to find.

    Taken from ``stormledger.warehouse.dir`` when set, else a ``warehouse``
    folder below the shared folder.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    return os.path.join(shared_root(spark), "warehouse")
