"""Session settings and the shared folders that jobs write to.

Every job evaluates dates and hours in UTC, so `use_utc` pins the session time
zone. Intermediate tables, stream progress and report results go to the shared
folder the cluster names in ``spark.checkpoint.dir``; a local session without
one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

RESULTS_ROOT_CONF = "inkpulse.results.root"
LAKE_ROOT_CONF = "inkpulse.lake.root"


def build_session(app_name: str = "inkpulse", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC as time zone.

    Streaming state lives in RocksDB, so state that outgrows memory (seen
    event ids, open hourly windows) spills to local disk and is checkpointed
    with each epoch.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Evaluate days, hours and text timestamps in UTC, as the platform does."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which must be on shared storage.

    A local session without one gets a fresh temporary folder; a cluster
    session without one is a configuration error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder on shared storage"
            )
        configured = tempfile.mkdtemp(prefix="inkpulse-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def results_root(spark: SparkSession) -> str:
    """Where reports are stored: ``inkpulse.results.root`` or the shared folder."""
    return spark.conf.get(RESULTS_ROOT_CONF, None) or f"{shared_root(spark)}/results"


def lake_root(spark: SparkSession) -> str:
    """Root of the JSON lake: ``inkpulse.lake.root`` or the shared folder."""
    return spark.conf.get(LAKE_ROOT_CONF, None) or f"{shared_root(spark)}/lake"


def run_id() -> str:
    """A sortable id that is unique per run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
