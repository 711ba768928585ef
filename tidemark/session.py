"""Session helpers: building a session and finding a shared scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SCRATCH_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = "local[*]", app_name: str = "tidemark",
                  shuffle_partitions: int | None = 8, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``master=None`` leaves the master (and, with ``shuffle_partitions=None``, the
    partition count) to ``spark-submit``. On a cluster, size
    ``shuffle_partitions`` so one partition holds roughly 128-256 MB of shuffled data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               # Streaming state (open windows, seen rows) can exceed memory; RocksDB keeps it on disk.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder that jobs may write intermediate tables into.

    It is the session's ``spark.checkpoint.dir``. Only a local session with no
    such setting gets a fresh temporary folder, which is then set on the
    session; a cluster session without the setting is an error, because a
    machine-local folder is not visible to the executors.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(SCRATCH_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {SCRATCH_CONF} to a shared folder before running writing jobs")
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
