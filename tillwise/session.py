"""SparkSession settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on.  Timestamps in the data carry no zone, so the
# session zone is pinned; AQE re-plans joins and partition counts from real
# shuffle sizes (runtime broadcast for small sides, skew splitting, coalescing).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoint files go once nothing refers to their rows any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state lives in RocksDB on local disk rather than the JVM heap, and each
    # commit uploads only a changelog; a checkpoint keeps the provider it was started with.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tillwise",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder iterative jobs cut their lineage into.

    Uses the folder the session already has, else the one the cluster names
    in ``spark.checkpoint.dir``, else a ``_checkpoints`` folder under the
    session's warehouse location (shared storage on a cluster).
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = f"{output_root(spark)}/_checkpoints"
        if not spark.sparkContext.master.startswith("local") and path.startswith(("file:", "/")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables when no explicit target is given."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
