"""Alerts for postings that have vanished from the daily runs, as the runs come in.

A posting is gone when some run at least ``GONE_DAYS`` days after its last
sighting lacks it. Runs may land late, however late, and may refute or change
earlier alerts, so no watermark may drop them. What is kept per link is small
all the same: its stays, which are the periods without a gap long enough for
an alert. A sighting within a stay changes nothing, one next to it makes it
longer, and one between two stays may join them.

Each micro-batch merges its sightings into the stored stays and then compares
the alerts before and after. New ones, corrections and withdrawals are
written as that batch's changes. The stays lie in buckets by link, so a batch
shuffles only its own rows. A batch that runs again after a failure starts from the
state before it, and readers take its last complete attempt, so no alert is
lost or repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StringType, StructType, TimestampNTZType

from jobscope.sources import versioned
from jobscope.sources.bucketed import BucketedTable

GONE_DAYS = 3
SIGHTING = StructType().add("at", TimestampNTZType()).add("title", StringType()).add("company", StringType())
STAYS = ArrayType(StructType().add("first_at", TimestampNTZType()).add("last", SIGHTING))
STATE = StructType().add("link", StringType()).add("stays", STAYS)
ALERT = ["title", "company", "gone_at", "returned_at"]
#: Version numbers leave room for this many attempts of a batch.
ATTEMPTS = 100


def merge_stays(stays: Column) -> Column:
    """Stays of one link in time order, joined where no run between them could tell that the link was gone."""
    def add(done: Column, stay: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first_at"].alias("first_at"), F.greatest(last["last"], stay["last"]).alias("last"))
        near = F.to_date(stay["first_at"]) < F.date_add(F.to_date(last["last"]["at"]), GONE_DAYS)
        return F.when((F.size(done) > 0) & near,
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(stay)))

    return F.aggregate(F.array_sort(stays), F.array().cast(STAYS), add)


def sightings(records: DataFrame) -> DataFrame:
    """``(link, stays)`` of some snapshot records; rows of one link and run are copies."""
    seen = F.col("snapshot_ts")
    return (records.where(F.col("link").isNotNull()).groupBy("link", seen.alias("first_at"))
            .agg(F.max(F.struct(seen.alias("at"), "title", "company")).alias("last"))
            .groupBy("link").agg(F.collect_list(F.struct("first_at", "last")).alias("new_stays")))


def alerts_of(state: DataFrame, runs: DataFrame) -> DataFrame:
    """``(link, last_seen_at, title, company, gone_at, returned_at)`` for every absence that is long enough.

    ``runs`` has the time of every run, one row each, and is broadcast as one row per day.
    """
    days = runs.groupBy(F.to_date("snapshot_ts").alias("day")).agg(F.min("snapshot_ts").alias("first_run"))
    # The first run of all days that are late enough; there are as many rows as days with a run.
    later = (days.select(F.col("day").alias("seen_day")).join(days, F.col("day") >= F.date_add("seen_day", GONE_DAYS))
             .groupBy("seen_day").agg(F.min("first_run").alias("gone_at")))
    stay, after = F.col("stays")[F.col("at")], F.get("stays", F.col("at") + 1)
    absences = (state.select("link", "stays", F.explode(F.sequence(F.lit(0), F.size("stays") - 1)).alias("at"))
                .select("link", stay["last"].alias("last"), after["first_at"].alias("returned_at")))
    return (absences.join(F.broadcast(later), F.to_date("last.at") == F.col("seen_day"))
            .where(F.col("returned_at").isNull() | (F.col("gone_at") < F.col("returned_at")))
            .select("link", F.col("last.at").alias("last_seen_at"), "last.title", "last.company", "gone_at", "returned_at"))


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """What became of each alert: ``gone``, ``returned``, ``corrected`` or ``withdrawn``, with its new values.

    Alerts of one link are compared in one row, which keeps both sides in their buckets.
    """
    alert = F.struct("last_seen_at", *ALERT)
    sides = [d.groupBy("link").agg(F.collect_list(alert).alias(name)) for d, name in ((before, "old"), (after, "new"))]
    both = sides[0].join(sides[1], "link", "full_outer").select("link", *[
        F.coalesce(c, F.array().cast(sides[0].schema["old"].dataType)).alias(c) for c in ("old", "new")])
    now = F.transform("new", lambda a: F.struct(
        F.when(~F.exists("old", lambda b: b["last_seen_at"] == a["last_seen_at"]), "gone")
        .when(F.exists("old", lambda b: b == a), None)
        .when(F.exists("old", lambda b: (b["last_seen_at"] == a["last_seen_at"]) & b["returned_at"].isNull()
                       & a["returned_at"].isNotNull()), "returned").otherwise("corrected").alias("change"), a.alias("alert")))
    gone = F.transform(F.filter("old", lambda b: ~F.exists("new", lambda a: a["last_seen_at"] == b["last_seen_at"])),
                       lambda b: F.struct(F.lit("withdrawn").alias("change"), b.alias("alert")))
    return (both.select("link", F.explode(F.concat(now, gone)).alias("c")).where(F.col("c.change").isNotNull())
            .select("link", "c.change", "c.alert.*"))


@dataclass(frozen=True)
class AlertStore:
    """State, runs and changes of the alert stream under ``base``, one version per attempt of a batch."""

    base: str

    def stays(self, spark: SparkSession) -> BucketedTable:
        return BucketedTable.open(spark, f"{self.base}/stays", STATE)

    def complete(self, spark: SparkSession) -> list[int]:
        # The changes are written last.
        return versioned.versions(spark, f"{self.base}/changes")

    def state(self, spark: SparkSession, before_batch: int | None = None) -> tuple[DataFrame, DataFrame] | None:
        """Stays and runs of the newest complete version, or of the newest before a batch."""
        done = [v for v in self.complete(spark) if before_batch is None or v < (before_batch + 1) * ATTEMPTS]
        if not done:
            return None
        return self.stays(spark).read(spark, done[-1]), spark.read.parquet(versioned.version_path(f"{self.base}/runs", done[-1]))

    def apply(self, records: DataFrame, batch_id: int) -> None:
        """Merge a batch of records into the state and write which alerts it changed."""
        spark = records.sparkSession
        old = self.state(spark, batch_id) or (spark.createDataFrame([], STATE),
                                              spark.createDataFrame([], "snapshot_ts timestamp_ntz"))
        first = (batch_id + 1) * ATTEMPTS
        taken = [v for part in ("runs", "changes") for v in versioned.versions(spark, f"{self.base}/{part}", False)]
        taken += self.stays(spark).versions(spark, complete_only=False)
        number = max([first, *[v + 1 for v in taken if v // ATTEMPTS == first // ATTEMPTS]])
        runs_path = versioned.version_path(f"{self.base}/runs", number)
        old[1].unionByName(records.select("snapshot_ts")).distinct().coalesce(1).write.parquet(runs_path)
        runs = spark.read.parquet(runs_path)
        merged = old[0].join(sightings(records), "link", "full_outer").select("link", F.when(
            F.col("new_stays").isNull(), F.col("stays")).otherwise(merge_stays(F.concat(
                F.coalesce("stays", F.array().cast(STAYS)), "new_stays"))).alias("stays"))
        stays = self.stays(spark).write(merged, number, dealt=len(self.complete(spark)) > 0)
        (changes_between(alerts_of(*old), alerts_of(stays, runs))
         .write.parquet(versioned.version_path(f"{self.base}/changes", number)))

    def alerts(self, spark: SparkSession) -> DataFrame:
        """All alerts that hold after the newest batch."""
        state = self.state(spark)
        return alerts_of(*(state or (spark.createDataFrame([], STATE),
                                     spark.createDataFrame([], "snapshot_ts timestamp_ntz"))))

    def changes(self, spark: SparkSession) -> DataFrame:
        """Every batch's changes, with the ``batch`` that made them."""
        last = {v // ATTEMPTS - 1: v for v in self.complete(spark)}
        parts = [spark.read.parquet(versioned.version_path(f"{self.base}/changes", v)).withColumn("batch", F.lit(b))
                 for b, v in last.items()]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def start_gone_alerts(records: DataFrame, store: AlertStore, available_now: bool = True) -> StreamingQuery:
    """Start the alert stream over snapshot records; its progress is kept beside the state."""
    writer = records.writeStream.foreachBatch(store.apply).option("checkpointLocation", f"{store.base}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
