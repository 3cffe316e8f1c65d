"""Session settings and the shared work folder.

All jobs compute in UTC: window bounds, hour buckets and rendered timestamps are
defined on the UTC clock, so every reader of tables and topics calls :func:`ensure_utc` first.

Intermediate tables, job outputs and streaming checkpoints go under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``). A folder is only created here for
local sessions that have none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tallywind", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs rely on.

    Adaptive execution stays on so shuffle partitions are coalesced and skewed
    joins are split at run time; streaming state lives in RocksDB, on local disk of
    each executor and in the checkpoint, so deduplication state can outgrow memory;
    the UI is off because batch jobs need no server.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC, since windows and formats are UTC by definition, and let JSON
    objects repeat a key, as the last value counts; jobs that forbid repeats look for them."""
    for name, value in (("spark.sql.session.timeZone", "UTC"), ("spark.sql.variant.allowDuplicateKeys", "true")):
        if spark.conf.get(name) != value:
            spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; a local session without one gets a temporary folder.

    Raises ``ValueError`` on a cluster, whose machines would each write to a disk of their own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="tallywind-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
