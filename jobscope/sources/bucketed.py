"""Versioned tables that keep their rows dealt out by a key.

A version is stored in buckets: rows with one hash of the key lie in the same
file. A join or grouping by the key then reads each bucket in one task and
leaves the table where it is, and only what comes new is shuffled. That is
what a daily merge into a large stored table needs. Number of buckets and key
are part of a table's folder, so a reader can't mistake them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobscope.sources import versioned


@dataclass(frozen=True)
class BucketedTable:
    """The versions of a table under ``base``, each in ``buckets`` buckets by ``key``."""

    base: str
    schema: StructType
    key: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, base: str, schema: StructType, key: str = "link",
             buckets: int | None = None) -> BucketedTable:
        """The table under ``base`` with the number of buckets that it has.

        A new table gets ``buckets``, by default as many as a shuffle has
        partitions. A bucket is read by one task, so it should fit in a task's memory.
        """
        prefix = f"by-{key}-"
        found = [int(n.removeprefix(prefix)) for n in versioned.list_names(spark, base) if n.startswith(prefix)]
        new = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(base, schema, key, max(found, default=new))

    @property
    def folder(self) -> str:
        return f"{self.base.rstrip('/')}/by-{self.key}-{self.buckets}"

    def versions(self, spark: SparkSession, complete_only: bool = True) -> list[int]:
        return versioned.versions(spark, self.folder, complete_only)

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        """A version, by default the newest complete one; None if there is none."""
        if version is None:
            version = versioned.latest_version(spark, self.folder)
            if version is None:
                return None
        path = versioned.version_path(self.folder, version)
        name = f"bucketed_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (`{self.key}`) "
                  f"SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        return spark.table(name)

    def write(self, rows: DataFrame, version: int | None = None, dealt: bool = False) -> DataFrame:
        """Store ``rows`` as a version, by default the next one, and return it as stored.

        Say ``dealt`` if the rows come from a join or grouping by the key with
        this table: they then lie in its buckets already and aren't shuffled again.
        """
        spark = rows.sparkSession
        if version is None:
            version = max(self.versions(spark, complete_only=False), default=0) + 1
        path = versioned.version_path(self.folder, version)
        rows = rows.select(*self.schema.fieldNames())
        if not dealt:
            rows = rows.repartition(self.buckets, self.key)
        written = f"written_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        (rows.write.bucketBy(self.buckets, self.key).sortBy(self.key).option("path", path)
         .mode("errorifexists").saveAsTable(written))
        # Only the entry in the catalogue goes; the files belong to its path.
        spark.sql(f"DROP TABLE {written}")
        return self.read(spark, version)
