"""Spark session settings and the shared work folder used by the jobs.

Jobs that persist results (published datasets, layouts, stream state) write
below one shared folder.  On a cluster that folder must be visible to every
executor, so it is taken from ``spark.checkpoint.dir`` (or the explicit
``skyjoin.work.dir`` setting).  Only a local session may fall back to a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "skyjoin.work.dir"

# Settings every job relies on: adaptive execution (runtime coalescing, skew
# splitting of joins and of rebalanced writes) and UTC timestamps.  The
# version 2 file committer moves each task's files once instead of twice,
# which cuts the cost of writes with many small partitions.  It can leave
# files of a job that died; jobs write to fresh folders that nobody reads
# before they are complete, and streams append rows that may safely repeat.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
}


def build_session(master: str | None = None, app_name: str = "skyjoin",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one only if unset.

    A cluster session must name a shared folder in ``spark.checkpoint.dir``;
    a local session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        conf_dir = tempfile.mkdtemp(prefix="skyjoin-ckpt-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows from a reliable checkpoint, so that later jobs do not compute them again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_root(spark: SparkSession) -> str:
    """Shared folder below which jobs write their outputs."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/skyjoin-work"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, so that no write ever replaces old output."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
