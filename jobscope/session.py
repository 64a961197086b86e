"""Spark session defaults and the shared working folder.

Jobs that write (snapshots, pool versions, marts, streaming state) put their
output under the folder the cluster names in ``spark.checkpoint.dir``. That
folder is shared by all executors, so writes survive the loss of any one of
them. Only a local-mode session without that setting gets a fresh folder of
its own, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "jobscope",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set earlier with
    ``setCheckpointDir``). A local-mode session without one gets a new
    folder; any other session must name one, because a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output")
    folder = tempfile.mkdtemp(prefix="jobscope-")
    sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/jobscope/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, root: str) -> str:
    """The folder in which ``job`` keeps its output for the tables under ``root``.

    It is the same in every run and session with one ``spark.checkpoint.dir``,
    so a job resumes after a stop, builds on its last result or replaces it.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir") or checkpoint_root(spark)
    return f"{base.rstrip('/')}/jobscope/{job}/{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to the working folder and read again.

    Like a checkpoint this cuts the lineage and survives the loss of
    executors. Spark then also knows the true size, so it broadcasts a small
    result instead of shuffling what it is joined with.
    """
    path = work_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
