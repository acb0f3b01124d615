"""Session and workspace helpers.

Jobs never change session-wide settings; they only read them.  The one setting they
need is a shared folder for written intermediate tables and streaming checkpoints,
taken from ``spark.checkpoint.dir`` (the folder the cluster names for lineage cuts).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "reelstat", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and command-line runs (the Spark UI stays off)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only on a local master.

    On a cluster the folder must be configured (it has to be visible to every executor), so
    an unset value is an error there rather than a silent fall-back to a machine-local path.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    in_use = spark.sparkContext.getCheckpointDir()
    if configured and not in_use:
        # set after start-up: DataFrame.checkpoint() reads the context's folder, so pass it on
        spark.sparkContext.setCheckpointDir(configured)
    current = configured or in_use
    if current:
        return current.removeprefix("file:")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="reelstat-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one run of ``job``."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex}"
