"""Spark session settings and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    app_name: str = "recordstats",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    max_partition_bytes: str | None = None,
    ui: bool = False,
) -> SparkSession:
    """A session configured for these jobs.

    Adaptive execution stays on so shuffle partitions are coalesced and
    skewed partitions split at run time; session time is UTC because the
    line tables store UTC instants; streaming state lives in RocksDB so
    per-key state (such as one entry per distinct line) can exceed memory;
    checkpoint files of a run are removed once nothing refers to them.
    ``shuffle_partitions`` should be sized
    so that one post-shuffle partition fits comfortably in executor memory
    (about 128-256 MB of shuffled data each); since every job combines rows
    per key before its shuffle, the shuffled data is far smaller than the
    input. ``max_partition_bytes`` (such as ``"256m"``) sets the input split
    size; the default of 128 MB suits line tables. The web UI stays off
    unless ``ui`` is set.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "true" if ui else "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if max_partition_bytes is not None:
        builder = builder.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_scratch(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or one
    set with ``setCheckpointDir``). Only a local-mode session without one
    gets a fresh temporary folder; on a cluster the setting is required,
    because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="recordstats-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, so
    later uses (a size check, then a join) do not recompute it."""
    shared_scratch(df.sparkSession)
    return df.checkpoint(eager=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path under the shared scratch folder that no one has used yet."""
    return f"{shared_scratch(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
