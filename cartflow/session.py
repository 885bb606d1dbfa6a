"""Session settings and the shared work folder.

Streaming checkpoints, sinks and staged view versions live below the folder
that the cluster names in ``spark.checkpoint.dir``. That folder is shared by
all executors, so a lost executor or a restarted driver finds the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every cartflow job relies on. Time zone UTC keeps displayed times
# and date literals in the same zone as the data; all computed dates and
# windows are zone independent anyway.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# RocksDB keeps streaming dedup and window state off the JVM heap, so state
# can grow past executor memory at scale.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "cartflow", master: str | None = None,
                  conf: dict[str, str] | None = None,
                  streaming: bool = False) -> SparkSession:
    """Create or get a session with cartflow's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if streaming:
        settings.update(STREAMING_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Raises when the setting is absent: cartflow never falls back to a
    machine-local folder, which executors on other hosts could not see.
    """
    sc = spark.sparkContext
    value = sc.getConf().get("spark.checkpoint.dir")
    if not value:
        value = sc.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example on HDFS or object storage)")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/cartflow/{name}-{uuid.uuid4().hex[:12]}"
