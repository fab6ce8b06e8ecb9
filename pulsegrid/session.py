"""Session helpers: building a session and locating the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans shuffles at run
# time (coalescing small partitions, splitting skewed join partitions), and a
# UTC session zone keeps timestamp rendering independent of the machine.
# Streaming state lives in RocksDB (off the JVM heap, spilled to local disk)
# with changelog checkpoints, so a daily dedup over many devices neither
# fills executor memory nor rewrites whole snapshots every micro-batch.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "pulsegrid", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach,
    so a cluster session without it is refused. The setting is fixed when the
    session starts; a folder registered later with ``setCheckpointDir`` is
    used as it is. Only a local-mode session (one machine, as in tests) with
    neither gets a fresh local folder, registered with the context so later
    calls in the same session reuse it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return registered
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on storage shared by all executors; "
                         "checkpoints and staged outputs of the jobs are written there")
    folder = tempfile.mkdtemp(prefix="pulsegrid-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for staged writes of one job."""
    return os.path.join(checkpoint_dir(spark), name)
