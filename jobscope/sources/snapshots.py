"""Landed raw snapshots: one partition per crawl run.

Snapshots are Parquet partitioned by ``snapshot_ts``. Writes use dynamic
partition overwrite, so landing a run again replaces exactly that run's
partition and never appends a second copy, while other runs stay untouched.
Readers filter on ``snapshot_ts`` and Spark prunes to the one partition.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope import schemas, vocab
from jobscope.operators.ingest import snapshot_manifest
from jobscope.session import stored
from jobscope.sources import versioned

SNAPSHOT_COLUMNS = ["snapshot_ts"] + schemas.SNAPSHOT_FIELDS
MANIFEST_SCHEMA = "snapshot_ts timestamp_ntz, source string, extracted_at timestamp_ntz, total_jobs bigint"


class NoSnapshotError(LookupError):
    """Raised when no snapshot (or not the named one) has landed."""


def _write_runs(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("snapshot_ts").parquet(path))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """All landed snapshot rows under ``path`` with the declared schema."""
    return spark.read.schema(schemas.JOB_SNAPSHOTS).parquet(path).select(*SNAPSHOT_COLUMNS)


def _clear_run(spark: SparkSession, path: str, run: dt.datetime) -> None:
    """Replace the landed rows of ``run`` by none."""
    for name in versioned.list_names(spark, path):
        column, _, value = name.partition("=")
        if column == "snapshot_ts" and unquote(value) == str(run):
            spark.createDataFrame([], "link string").write.mode("overwrite").parquet(f"{path}/{name}")


def write_snapshot(rows: DataFrame, snapshots_path: str, manifest_path: str,
                   source: str = vocab.SNAPSHOT_SOURCE, runs: list[dt.datetime] | None = None) -> int:
    """Land snapshot rows and their manifest rows; returns the number of rows landed.

    ``runs`` are the runs that ``rows`` stands for, by default those it has
    rows of. Each replaces its earlier landing, also when it has no row left.
    """
    spark = rows.sparkSession
    rows = stored(rows.select(*SNAPSHOT_COLUMNS), "snapshot")
    landing = {r[0] for r in rows.select("snapshot_ts").distinct().collect()}
    for run in set(runs or []) - landing:
        for path in (snapshots_path, manifest_path):
            _clear_run(spark, path, run)
    if not landing:
        return 0
    _write_runs(rows, snapshots_path)
    manifest = snapshot_manifest(rows, source)
    _write_runs(manifest.select("source", "extracted_at", "total_jobs", "snapshot_ts"), manifest_path)
    return int(manifest.agg(F.sum("total_jobs")).first()[0] or 0)


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path).select(
        "snapshot_ts", "source", "extracted_at", "total_jobs")


def latest_run(snapshots: DataFrame) -> dt.datetime:
    """The newest ``snapshot_ts``; raises when no snapshot has landed."""
    run = snapshots.agg(F.max("snapshot_ts")).first()[0]
    if run is None:
        raise NoSnapshotError("no snapshot has landed")
    return run


def read_latest_snapshot(snapshots: DataFrame, run: dt.datetime | None = None) -> DataFrame:
    """Distinct records of run ``run`` (default: the newest run).

    Exact repeats appear once. Raises ``NoSnapshotError`` when nothing has
    landed or the named run is absent.
    """
    target = latest_run(snapshots) if run is None else run
    rows = snapshots.where(F.col("snapshot_ts") == F.lit(target)).select(*SNAPSHOT_COLUMNS).distinct()
    if run is not None and rows.isEmpty():
        raise NoSnapshotError(f"no snapshot for run {run}")
    return rows
