"""Shuffles a corpus into shards in two passes.

The first pass scatters the documents by seeded hashes: each shard is cut into
buckets that fit in a task's memory. The second shuffles each bucket (Spark's
``shuffle`` is a Fisher-Yates shuffle) and writes it. A document's place is
then uniformly random, though no task ever holds more than a few buckets.

A document's shard depends on its id and the number of shards alone. It is
the shard with the highest hash for that id, so one more shard takes
documents only into itself and moves none between the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: Bytes per document besides its text.
ROW_BYTES = 8


def shard_of(id_col: Column, shards: int) -> Column:
    """Number of the shard, from 0; rows without an id share one shard."""
    draws = [F.struct(F.xxhash64(id_col, F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text, none for null, and those of its row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_BYTES


def write_shards(docs: DataFrame, folder: str, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                 bucket_bytes: int = 16 << 20, seed: int = 1) -> None:
    """Write ``docs`` to ``folder/rows``, one sub-folder per shard, in random order.

    The rows lie in a column ``row`` with all columns of ``docs``, beside
    their ``shard``, ``bucket`` and ``position`` in the bucket. A small table
    ``folder/buckets`` says at which slot of its shard each bucket starts.

    Each shard has as many buckets as its bytes need. A row's bucket depends
    on its place in ``docs`` too, so copies of one row are spread over all
    buckets of their shard. ``docs`` should be a stored table, whose rows keep
    their places when a lost task is run again.
    """
    shard = shard_of(F.col(id_col), shards)
    sizes = {r["shard"]: r["size"] for r in
             docs.groupBy(shard.alias("shard")).agg(F.sum(text_size(F.col(text_col))).alias("size")).collect()}
    buckets = [max(1, -(-sizes.get(s, 0) // bucket_bytes)) for s in range(shards)]
    draw = F.xxhash64(F.monotonically_increasing_id(), F.col(id_col), F.lit(seed))
    scattered = (docs.select(shard.alias("shard"), draw.alias("draw"),
                             F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
                 .select("shard", F.pmod("draw", F.array(*map(F.lit, buckets))[F.col("shard")]).cast("int").alias("bucket"), "row")
                 .repartition(sum(buckets), "shard", "bucket")
                 .sortWithinPartitions("shard", "bucket", F.col("row")[id_col]))
    (scattered.groupBy("shard", "bucket").agg(F.collect_list("row").alias("rows"))
     .select("shard", "bucket", F.posexplode(F.shuffle("rows", seed)).alias("position", "row"))
     .write.partitionBy("shard").parquet(f"{folder}/rows"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    (_rows(docs.sparkSession, folder, docs.schema).groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
     .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
     .write.parquet(f"{folder}/buckets"))


def _rows(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*[StructField(c, IntegerType()) for c in ("shard", "bucket", "position")],
                                         StructField("row", schema)])).parquet(f"{folder}/rows")


def read_shards(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The shards' rows as ``(shard, slot, row)``; slots count from 0 in each shard without a gap.

    ``schema`` is that of the documents written.
    """
    return (_rows(spark, folder, schema).join(spark.read.parquet(f"{folder}/buckets"), ["shard", "bucket"])
            .select("shard", (F.col("start") + F.col("position")).alias("slot"), "row"))
