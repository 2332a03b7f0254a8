"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every session of the library benefits from: adaptive execution
# re-plans joins from measured sizes, splits skewed partitions and coalesces
# small ones; UTC keeps load-time arithmetic independent of the machine; the
# RocksDB state store keeps streaming aggregation state (which has no lateness
# cut-off, so it grows with the number of client-months) off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "client-marts", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    The location is the session's ``spark.checkpoint.dir`` (or the checkpoint
    folder already set on its SparkContext).  Only when neither exists (a bare
    local session) is one chosen under the warehouse folder and set on the
    SparkContext, so lineage cuts and streaming progress never land on a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not root:
        root = context.getCheckpointDir()
    if not root:
        root = warehouse_dir(spark, "_client_marts_checkpoints")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return "/".join([root.rstrip("/"), *parts]) if parts else root


def warehouse_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's table warehouse, where published tables live."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return "/".join([root, *parts]) if parts else root


def location_tag(path: str) -> str:
    """A short, stable folder name derived from an input location."""
    norm = os.path.normpath(path)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def checkpointed(df, eager: bool = True):
    """``df.checkpoint()`` into the shared checkpoint folder, making sure one is set."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
