"""First and last seen dates per link from snapshot records read as a stream.

A stateful streaming aggregation keeps, per link, the earliest and latest
run date, the set of runs (so exact repeats count once) and the title of the
latest run. No watermark is set: runs that land late are still folded in,
never dropped. Each micro-batch emits the links it updated ('update' mode);
the sink writes them under their batch id, replacing that batch's earlier
output if it is re-executed, and a reader takes each link's row from its
latest batch. State and progress live in the checkpoint, so a restart resumes
without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobscope import schemas


def read_snapshot_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                         files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.JOB_SNAPSHOTS).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def seen_state(snapshots: DataFrame) -> DataFrame:
    """Per-link aggregate state over the records seen so far."""
    ts = F.col("snapshot_ts")
    return (snapshots.where(F.col("link").isNotNull()).groupBy("link").agg(
        F.min(F.to_date(ts)).alias("first_seen"),
        F.max(F.to_date(ts)).alias("last_seen"),
        F.collect_set(ts).alias("runs"),
        F.max_by("title", ts).alias("last_title"),
    ))


def _write_updates(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out_path))
    return write


def start_seen_history(snapshots: DataFrame, out_path: str, checkpoint_path: str,
                       available_now: bool = True) -> StreamingQuery:
    writer = (seen_state(snapshots).writeStream.outputMode("update")
              .foreachBatch(_write_updates(out_path)).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_seen_history(spark: SparkSession, out_path: str) -> DataFrame:
    """Each link's newest state: ``(link, first_seen, last_seen, runs_seen, last_title)``."""
    updates = spark.read.parquet(out_path)
    row = F.struct("first_seen", "last_seen", "runs", "last_title")
    latest = updates.groupBy("link").agg(F.max_by(row, "batch_id").alias("r"))
    return latest.select("link", "r.first_seen", "r.last_seen",
                         F.size("r.runs").cast("bigint").alias("runs_seen"), "r.last_title")
