"""Spark session settings and the shared folder for written tables.

Jobs that write tables (the catalog, the feed, stream sinks and their
checkpoints) put them under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so nothing a run
writes can collide with, or remove, anything written before.  Only parsed pages
are shared between runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "reelcat", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, ANSI, AQE)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # HTML bodies are large rows: about a thousand pages per Arrow batch
        # keeps a parse worker's memory bounded.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Stream state (one row per url ever emitted) lives in RocksDB on local
        # disk, not on the executor heap; changelogs keep checkpoints small.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a private one only for a local session without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="reelcat-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def _shared_root(spark: SparkSession) -> str:
    conf_dir = spark.conf.get(CHECKPOINT_KEY, None)
    root = conf_dir or ensure_checkpoint_dir(spark)
    return root.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """The folder ``name`` that jobs share under the shared checkpoint folder."""
    return f"{_shared_root(spark)}/reelcat/{name}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return shared_dir(spark, f"{job}/{uuid.uuid4().hex}")


def local_path(path: str) -> str:
    """Path without a ``file:`` scheme, for the local file system."""
    return path[len("file:"):] if path.startswith("file:") else path
