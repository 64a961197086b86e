"""Readers for files as the crawler lands them.

* Search-response pages: one JSON object per line holding the page's crawl
  position and the portal's nested ``ergebnisliste`` array.
* Snapshot envelopes: one JSON document per file, ``{metadata, jobs[]}``,
  as single-machine runs used to write them.

Both are read with declared schemas, so Spark never samples the files to
guess types, and malformed records fail the read instead of silently
becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from jobscope import schemas

ENVELOPE_JOB = StructType([
    StructField(name, StringType()) for name in schemas.SNAPSHOT_FIELDS if name not in ("scraped_at", "source_page")
] + [StructField("scraped_at", StringType()), StructField("source_page", LongType())])

ENVELOPE = StructType([
    StructField("metadata", StructType([
        StructField("source", StringType()),
        StructField("extracted_at", StringType()),
        StructField("total_jobs", LongType()),
    ])),
    StructField("jobs", ArrayType(ENVELOPE_JOB)),
])


def read_listing_pages(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Landed search-response pages (JSON lines or Parquet) with the page schema."""
    reader = spark.read.schema(schemas.SEARCH_PAGES).option("mode", "FAILFAST")
    if fmt == "json":
        return reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unknown landing format {fmt!r}")


def write_listing_pages(pages: DataFrame, path: str) -> None:
    """Land pages as JSON lines, one page per line."""
    pages.write.mode("overwrite").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path)


def read_snapshot_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot records from ``{metadata, jobs[]}`` files, one run per file.

    The run is the envelope's extraction time. Each file is one JSON
    document, so files are read whole (``multiLine``) and split across
    tasks by file, and the job array is exploded into rows.
    """
    raw = spark.read.schema(ENVELOPE).option("multiLine", True).option("mode", "FAILFAST").json(path)
    jobs = raw.select(F.to_timestamp_ntz(F.col("metadata.extracted_at")).alias("snapshot_ts"),
                      F.explode("jobs").alias("j"))
    return jobs.select(
        "snapshot_ts",
        *[F.col(f"j.{c}").alias(c) for c in schemas.SNAPSHOT_FIELDS if c not in ("scraped_at", "source_page")],
        F.to_timestamp_ntz(F.col("j.scraped_at")).alias("scraped_at"),
        F.col("j.source_page").cast("int").alias("source_page"),
    ).select("snapshot_ts", *schemas.SNAPSHOT_FIELDS)
