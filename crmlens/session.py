"""Session helpers: a local session for development and the shared work
folder used for written tables and checkpoints."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "crmlens") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on,
    UTC session time zone, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


# Settings for a large cluster (hundreds of executors, tens of terabytes of
# sale lines). Adaptive execution sizes shuffles at run time: the initial
# shuffle partition count is an upper bound that AQE coalesces towards the
# advisory size, splits skewed join partitions, and turns joins whose side
# proves small at run time into broadcasts. Scan splits of 256 MB keep input
# tasks large enough to amortise scheduling.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
    # Spark removes its own checkpoint files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def cluster_session(app_name: str = "crmlens", checkpoint_dir: str | None = None, **extra: str) -> SparkSession:
    """A session for a cluster, with CLUSTER_CONF and any extra settings.

    checkpoint_dir, when given, must be a folder every executor can reach
    (HDFS, object storage); it is used only if the cluster names none.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_CONF, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not (spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``: the configured folder
    itself, which stays the same across sessions (Spark checkpoints go to a
    per-application subfolder of it). Only a local session with no such
    setting gets a fresh folder of its own; a cluster session without one
    is an error, since executors need a shared file system.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root and sc.getCheckpointDir():
        # Set only through the context: its parent is the configured folder.
        root = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="crmlens-work-")
    sc.setCheckpointDir(folder)  # later calls find the folder through the context
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Writes the frame to the session's checkpoint folder and cuts its
    lineage, so later passes (and recovery after a lost executor) read the
    stored rows instead of recomputing them."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
