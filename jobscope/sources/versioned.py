"""Versioned Parquet tables: write a new version, read the newest complete one.

Layout: ``<base>/v00000001/``, ``<base>/v00000002/`` ... Spark's committer
writes ``_SUCCESS`` into a version folder only after every task has
committed, so a reader that takes the newest version holding ``_SUCCESS``
never sees a half-written table, and a writer never touches the version
being read. A job that stops half-way leaves an incomplete folder that
readers skip; the next run writes the version after it.

File-system calls go through Hadoop's ``FileSystem`` API, so the same code
works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def versions(spark: SparkSession, base: str, complete_only: bool = True) -> list[int]:
    """Version numbers under ``base``, ascending; by default only complete ones."""
    found = []
    for name in list_names(spark, base):
        m = _VERSION.match(name)
        if m and (not complete_only or exists(spark, f"{base}/{name}/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/v{version:08d}"


def latest_version(spark: SparkSession, base: str) -> int | None:
    done = versions(spark, base)
    return done[-1] if done else None


def write_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version under ``base``; returns its path."""
    spark = df.sparkSession
    taken = versions(spark, base, complete_only=False)
    path = version_path(base, (taken[-1] + 1) if taken else 1)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, base: str, schema=None) -> DataFrame | None:
    """The newest complete version under ``base``, or None when there is none."""
    version = latest_version(spark, base)
    if version is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(base, version))
