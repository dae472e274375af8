"""Spark session helpers.

The library never creates a session behind the caller's back; these helpers
are for command-line use and tests.  Jobs that cut lineage read the shared
checkpoint folder from ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint dir) and only fall back to a caller-supplied folder when the
cluster names none.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tallyhawk", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, ANSI mode, AQE and no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the cluster's checkpoint folder; set ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder path that the driver and all executors share.

    It lies in the shared checkpoint folder.  A session on one machine may
    leave that unset and gets a temporary folder; on a cluster this fails.
    """
    import tempfile

    if not checkpoint_dir(spark):
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="tallyhawk-"))
    return work_dir(spark, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def finished_folders(spark: SparkSession, path: str, part: str = "") -> dict[str, datetime]:
    """Folders below ``path`` whose write has ended, and when; with ``part``, that of this folder inside them."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.listStatus(root) if fs.exists(root) else []:
        marker = status.getPath().suffix(f"/{part}/_SUCCESS" if part else "/_SUCCESS")
        if fs.exists(marker):
            ended = fs.getFileStatus(marker).getModificationTime()
            found[status.getPath().getName()] = datetime.fromtimestamp(ended / 1000, timezone.utc)
    return found


def pin(df):
    """Materialise ``df`` once so every later branch sees the same rows.

    Needed when rows carry values that depend on sampling (range-partition
    block ids): two independent evaluations could assign blocks differently.
    With a shared checkpoint folder the rows are checkpointed there (lineage
    cut, survives executor loss); otherwise they are persisted to memory and
    disk, where lost blocks are recomputed through the same shuffle.
    """
    from pyspark import StorageLevel

    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def work_dir(spark: SparkSession, name: str) -> str | None:
    """A new folder path under the shared checkpoint folder, or None when none is set."""
    import uuid

    base = checkpoint_dir(spark)
    if not base:
        return None
    return f"{base.rstrip('/')}/tallyhawk/{name}-{uuid.uuid4().hex}"
