"""Session set-up and the shared folders jobs may write to.

Jobs never pick a machine-local folder on their own. Scratch space, checkpoints and
default warehouses live under the folder the cluster names in ``spark.checkpoint.dir``;
only a local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "bourse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no web UI.

    Shuffles start wide (``shuffle_partitions``, 4000 by default on a cluster) and AQE
    coalesces them to ~256 MB partitions, so one setting serves small and very large
    inputs; skewed partitions of a join are split at run time. A session that is already
    running is returned as it is, so a caller's settings are never overridden.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    builder = (
        builder
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
        # Spark removes the checkpoint files it wrote once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.files.maxPartitionBytes", "256m")
    )
    local = (master or "").startswith("local")
    if shuffle_partitions or not local:
        builder = builder.config("spark.sql.shuffle.partitions",
                                 str(shuffle_partitions or 4000))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Uses the context's checkpoint folder or ``spark.checkpoint.dir``. A local-mode session
    without either gets a fresh temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="bourse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not yet created)."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there on.

    Used for small intermediate results that several branches of a plan consume, so the
    large input behind them is scanned once; the lineage is cut, so a lost executor
    re-reads the checkpoint instead of recomputing it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
