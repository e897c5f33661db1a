"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "lodgelens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession configured for these jobs.

    AQE stays on so that joins are re-planned from runtime sizes, small shuffle
    partitions are coalesced and skewed join partitions are split. The session
    time zone is pinned to UTC so that month and day buckets do not depend on
    the machine. The web UI is off: batch jobs do not need it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (for example every review id seen) can outgrow memory;
        # RocksDB keeps it on local disk with changelog checkpoints.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Remove checkpoint files once nothing references them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or one set with
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one
    gets a fresh temporary folder, which is then registered as its checkpoint
    folder; a cluster session without the setting is an error, because a
    machine-local folder is not visible to the executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="lodgelens-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of ``purpose``."""
    return f"{shared_dir(spark)}/lodgelens/{purpose}/{uuid.uuid4().hex}"
