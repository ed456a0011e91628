"""Session settings and the shared working folder for stored intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a session for this library should have; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "larder", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    The setting must be present on a cluster: a machine-local folder would not be visible
    to other executors. A single-machine session without it gets a new local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        # A single-machine session: its own disk is shared by all of its executor threads.
        root = tempfile.mkdtemp(prefix="larder-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def workspace_root(spark: SparkSession) -> str:
    """Where jobs store their tables: the ``larder.workspace`` setting, by default a
    ``larder`` folder inside the shared checkpoint folder."""
    return (spark.conf.get("larder.workspace", None) or f"{checkpoint_root(spark)}/larder").rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path in the workspace for one run's intermediate data."""
    return f"{workspace_root(spark)}/scratch/{name}-{uuid.uuid4().hex[:12]}"
