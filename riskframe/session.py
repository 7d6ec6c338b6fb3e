"""Session helpers: building a session and finding a shared working folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the library relies on: UTC wall clock, adaptive execution
# with skew-join splitting, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "riskframe",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as is. Only a local session with no such setting gets a fresh folder of
    its own; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A folder for a job's output tables, under ``riskframe.work.dir`` when set,
    else beside the checkpoints. The same name (and source folder, when given)
    in the same application gives the same folder, so a rerun replaces the
    previous run's output and a restarted stream finds its checkpoint."""
    root = spark.conf.get("riskframe.work.dir", None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "/riskframe-work"
    app = spark.sparkContext.applicationId
    if source is not None:
        name = f"{name}/{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    return f"{root.rstrip('/')}/{app}/{name}"


def state_dir(spark: SparkSession, name: str, source: str) -> str:
    """A folder for what a job must find again in a later application: stream
    checkpoints and sinks, merged tables, the saved model. It lasts only under
    ``riskframe.work.dir``; without that setting it is the application's own."""
    root = spark.conf.get("riskframe.work.dir", None)
    if not root:
        return work_dir(spark, name, source)
    return f"{root.rstrip('/')}/state/{name}/{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def stored(df: DataFrame, name: str, source: str | None = None) -> DataFrame:
    """Write a table that several steps read to a fresh working folder and read
    it back: each step then scans only the columns it needs."""
    path = f"{work_dir(df.sparkSession, name, source)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
