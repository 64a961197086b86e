"""Landed search pages as a stream, into per-run deduplicated snapshot rows.

Pages arrive as files. Each micro-batch:

1. stages its pages, partitioned by run and by batch id, overwriting only
   that (run, batch) partition, so a batch that is re-executed after a
   failure replaces its own output and never duplicates it;
2. re-derives the snapshot of every run the batch touched from all staged
   pages of those runs (cap, title filter, normalise, dedup), and lands it
   with a dynamic partition overwrite of just those runs.

A run's snapshot is therefore final once the stream has passed the run, and
neither arrival order nor batch boundaries change any row: each landed run
is a function of the set of its pages. The query's checkpoint records which
files were consumed, so a restart resumes without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from jobscope import schemas
from jobscope.operators.ingest import snapshot_from_pages
from jobscope.sources import snapshots as snap

STAGED_SCHEMA = StructType(schemas.SEARCH_PAGES.fields + [StructField("batch_id", LongType())])


def read_page_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    """Landed page files under ``folder`` as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.SEARCH_PAGES).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _land_batch(staging_path: str, snapshots_path: str, manifest_path: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        runs = [r[0] for r in batch.select("snapshot_ts").distinct().collect()]
        if not runs:
            return
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_ts", "batch_id")
         .parquet(staging_path))
        staged = (spark.read.schema(STAGED_SCHEMA).parquet(staging_path)
                  .where(F.col("snapshot_ts").isin(runs)).drop("batch_id")
                  .dropDuplicates(["page_id"]))
        snap.write_snapshot(snapshot_from_pages(staged), snapshots_path, manifest_path, runs=runs)
    return land


def start_listing_ingest(pages: DataFrame, out_path: str, checkpoint_path: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a page stream; output lands under ``out_path``."""
    writer = (pages.writeStream.foreachBatch(_land_batch(f"{out_path}/staged_pages",
                                                         f"{out_path}/job_snapshots",
                                                         f"{out_path}/snapshot_manifest"))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_snapshots(spark: SparkSession, out_path: str) -> DataFrame:
    """The snapshot rows landed by the stream so far."""
    return snap.read_snapshots(spark, f"{out_path}/job_snapshots")
