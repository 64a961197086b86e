"""The enriched posting pool as a versioned table.

Each enrichment run writes the whole pool as a new version; readers take the
newest complete one. A run never overwrites the version it read, so a failed
run leaves the previous pool intact. The postings lie in buckets by link, so a
daily merge shuffles only what is new (see ``jobscope.sources.bucketed``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope import schemas
from jobscope.sources.bucketed import BucketedTable


def pool_table(spark: SparkSession, path: str) -> BucketedTable:
    return BucketedTable.open(spark, path, schemas.MASTER_POOL)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete pool under ``path``; an empty pool on the first run.

    An unreadable version raises instead of being taken for an empty pool.
    """
    found = pool_table(spark, path).read(spark)
    return found if found is not None else spark.createDataFrame([], schemas.MASTER_POOL)


def write_master(pool: DataFrame, path: str, dealt: bool = False) -> DataFrame:
    """Store ``pool`` as the next version under ``path`` and return it as stored.

    Say ``dealt`` for a pool that was merged by link with the stored one.
    """
    return pool_table(pool.sparkSession, path).write(pool, dealt=dealt)
