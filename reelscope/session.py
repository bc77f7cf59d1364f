"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "reelscope",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time and splits skewed join partitions, which matters because a
    few films hold a large share of all reviews.  Streaming state (one entry
    per review key) lives in RocksDB, off the JVM heap.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir``.  Jobs refuse to run
    without it, since tables written to a machine-local folder would be lost
    with the executor that wrote them.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running the film jobs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def shuffle_partitions(spark: SparkSession) -> int:
    """The configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
