"""Session defaults and the shared work folder.

Jobs that cut lineage (k-core rounds, training epochs) or write stage tables
need a folder every executor can reach. That folder is the one the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "vitrine", driver_memory: str = "8g") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context).
    A local session without one gets a fresh private folder; a cluster session
    without one is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job")
    folder = tempfile.mkdtemp(prefix="vitrine-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/vitrine/{name}-{uuid.uuid4().hex[:12]}"
