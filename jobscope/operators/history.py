"""The posting history: which links are new, refreshing known ones, and the
seen-history fold over many runs.

The history of a link is a fold over runs that is associative: first and
last run, count of runs, and the latest non-empty status and modification
date (each carried with the run it came from). That lets any set of runs be
summarised in one grouped aggregation and merged into the stored state with
one full outer join on ``link``, instead of replaying runs one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope import vocab

SNAPSHOT_RECORD = [
    "link", "title", "company", "location", "remote_status", "chiffrenummer", "modification_date",
    "external_url", "published_at",
]

TRACKED_FIELDS = ["title", "company", "location", "remote_status", "modification_date", "published_at"]

STATE_SCHEMA = (
    "link string, pool_first_seen date, pool_last_seen date, pool_remote_status string, "
    "pool_modification_date string, first_run_ts timestamp_ntz, last_run_ts timestamp_ntz, "
    "remote_status string, remote_status_ts timestamp_ntz, modification_date string, "
    "modification_date_ts timestamp_ntz, times_seen bigint"
)


def one_row_per_link(rows: DataFrame, columns=SNAPSHOT_RECORD) -> DataFrame:
    """One row per link; rows of one run and link are copies, so any is fine.

    A deterministic ``min`` over the record struct picks it, as an aggregate
    that combines copies before the shuffle.
    """
    rest = [c for c in columns if c != "link"]
    picked = rows.groupBy("link").agg(F.min(F.struct(*rest)).alias("r"))
    return picked.select("link", *[F.col("r")[c].alias(c) for c in rest])


def detect_new_links(snapshot: DataFrame, pool: DataFrame) -> DataFrame:
    """Snapshot links the pool has never seen (exact match); NULL and empty
    links are dropped first. One row per link."""
    usable = snapshot.where(F.col("link").isNotNull() & (F.col("link") != ""))
    deduped = one_row_per_link(usable)
    return deduped.join(pool.select("link").where(F.col("link").isNotNull()), "link", "left_anti")


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def refresh_seen(pool: DataFrame, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """Known pool postings updated from a snapshot; the row count never changes.

    Links present in the snapshot get ``last_seen = as_of`` and take the
    snapshot's remote status and modification date when those are non-empty
    (a sentinel like 'Not specified' is non-empty and overwrites).
    ``first_seen`` never changes.
    """
    seen = one_row_per_link(snapshot.where(F.col("link").isNotNull()),
                            ["link", "remote_status", "modification_date"]).select(
        "link", F.lit(True).alias("_seen"), F.col("remote_status").alias("_rs"),
        F.col("modification_date").alias("_md"))
    joined = pool.join(seen, "link", "left")
    hit = F.coalesce(F.col("_seen"), F.lit(False))
    updated = {
        "last_seen": F.when(hit, F.lit(as_of)).otherwise(F.col("last_seen")),
        "remote_status": F.when(hit & _nonempty(F.col("_rs")), F.col("_rs")).otherwise(F.col("remote_status")),
        "modification_date": F.when(hit & _nonempty(F.col("_md")), F.col("_md"))
                              .otherwise(F.col("modification_date")),
    }
    return joined.select(*[updated.get(c, F.col(c)).alias(c) for c in pool.columns])


def pool_metadata(pool: DataFrame, as_of: dt.datetime, source: str = vocab.POOL_SOURCE) -> DataFrame:
    """One row: source, update time and total postings (also for an empty pool)."""
    return pool.agg(F.count(F.lit(1)).alias("total_jobs")).select(
        F.lit(source).alias("source"), F.lit(as_of).cast("timestamp_ntz").alias("last_updated_at"),
        "total_jobs")


def initial_state(pool: DataFrame) -> DataFrame:
    """History state holding only what the pool knows."""
    return pool.select(
        "link",
        F.col("first_seen").alias("pool_first_seen"), F.col("last_seen").alias("pool_last_seen"),
        F.col("remote_status").alias("pool_remote_status"),
        F.col("modification_date").alias("pool_modification_date"),
        *[F.lit(None).cast(t).alias(n) for n, t in [
            ("first_run_ts", "timestamp_ntz"), ("last_run_ts", "timestamp_ntz"),
            ("remote_status", "string"), ("remote_status_ts", "timestamp_ntz"),
            ("modification_date", "string"), ("modification_date_ts", "timestamp_ntz")]],
        F.lit(0).cast("bigint").alias("times_seen"),
    )


def summarize_runs(snapshots: DataFrame) -> DataFrame:
    """Per link over the given runs: first and last run, distinct runs, and the
    latest non-empty status and modification date with their runs."""
    ts = F.col("snapshot_ts")
    rs_ts = F.when(_nonempty(F.col("remote_status")), ts)
    md_ts = F.when(_nonempty(F.col("modification_date")), ts)
    return snapshots.where(F.col("link").isNotNull()).groupBy("link").agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
        F.count_distinct(ts).alias("runs"),
        F.max_by("remote_status", rs_ts).alias("rs"), F.max(rs_ts).alias("rs_ts"),
        F.max_by("modification_date", md_ts).alias("md"), F.max(md_ts).alias("md_ts"),
    )


def _newer(value_new: Column, ts_new: Column, value_old: Column, ts_old: Column) -> Column:
    take_new = ts_new.isNotNull() & (ts_old.isNull() | (ts_new > ts_old))
    return F.when(take_new, value_new).otherwise(value_old)


def merge_runs(state: DataFrame, summary: DataFrame) -> DataFrame:
    """Fold a summary of new runs into the history state (full outer on link)."""
    s, b = state.alias("s"), summary.alias("b")
    j = s.join(b, F.col("s.link") == F.col("b.link"), "full_outer")
    return j.select(
        F.coalesce(F.col("s.link"), F.col("b.link")).alias("link"),
        "s.pool_first_seen", "s.pool_last_seen", "s.pool_remote_status", "s.pool_modification_date",
        F.least(F.col("s.first_run_ts"), F.col("b.first_ts")).alias("first_run_ts"),
        F.greatest(F.col("s.last_run_ts"), F.col("b.last_ts")).alias("last_run_ts"),
        _newer(F.col("b.rs"), F.col("b.rs_ts"), F.col("s.remote_status"), F.col("s.remote_status_ts"))
        .alias("remote_status"),
        F.greatest(F.col("s.remote_status_ts"), F.col("b.rs_ts")).alias("remote_status_ts"),
        _newer(F.col("b.md"), F.col("b.md_ts"), F.col("s.modification_date"), F.col("s.modification_date_ts"))
        .alias("modification_date"),
        F.greatest(F.col("s.modification_date_ts"), F.col("b.md_ts")).alias("modification_date_ts"),
        (F.coalesce(F.col("s.times_seen"), F.lit(0)) + F.coalesce(F.col("b.runs"), F.lit(0)))
        .cast("bigint").alias("times_seen"),
    )


def history_view(state: DataFrame) -> DataFrame:
    """Each link's seen history from the state."""
    return state.select(
        "link",
        F.coalesce(F.col("pool_first_seen"), F.to_date("first_run_ts")).alias("first_seen"),
        F.coalesce(F.to_date("last_run_ts"), F.col("pool_last_seen")).alias("last_seen"),
        F.coalesce(F.col("remote_status"), F.col("pool_remote_status")).alias("remote_status"),
        F.coalesce(F.col("modification_date"), F.col("pool_modification_date")).alias("modification_date"),
        "times_seen",
    )


def daily_link_flow(pool: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per run: links new to all earlier history, links seen again, links missing.

    The pool counts as history before the first run. Everything is derived
    from one (link, run) table: each link's first run gives the new links of
    each run, and the running total of new links gives what was known before.
    """
    pairs = snapshots.where(F.col("link").isNotNull()).select("link", "snapshot_ts").distinct()
    pool_links = pool.select("link").where(F.col("link").isNotNull()).distinct()
    n_pool = pool_links.agg(F.count(F.lit(1))).scalar()
    firsts = (pairs.groupBy("link").agg(F.min("snapshot_ts").alias("snapshot_ts"))
              .join(pool_links, "link", "left_anti")
              .groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("new_links")))
    per_run = pairs.groupBy("snapshot_ts").agg(F.count(F.lit(1)).alias("present"))
    # One row per run: the window runs over the run list, not over links.
    before = Window.orderBy("snapshot_ts").rowsBetween(Window.unboundedPreceding, -1)
    new = F.coalesce(F.col("new_links"), F.lit(0))
    flow = per_run.join(firsts, "snapshot_ts", "left").select(
        "snapshot_ts", new.alias("new_links"), "present",
        (n_pool + F.coalesce(F.sum(new).over(before), F.lit(0))).alias("known_before"))
    returning = F.col("present") - F.col("new_links")
    return flow.select("snapshot_ts", F.col("new_links").cast("bigint"), returning.cast("bigint").alias("returning_links"),
                       (F.col("known_before") - returning).cast("bigint").alias("missing_links"))


def snapshot_changes(snapshots: DataFrame, fields=TRACKED_FIELDS) -> DataFrame:
    """Change records between consecutive sightings of each link.

    The window is partitioned by link and holds one row per run of that
    link, so its size is bounded by the number of runs.
    """
    rows = snapshots.select("link", "snapshot_ts", *fields).distinct()
    w = Window.partitionBy("link").orderBy("snapshot_ts")
    prev = rows.select("*", F.lag("snapshot_ts").over(w).alias("prev_ts"),
                       *[F.lag(c).over(w).alias(f"prev_{c}") for c in fields])
    diffs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in fields]))
    return (prev.where(F.col("prev_ts").isNotNull())
            .select("link", "prev_ts", "snapshot_ts", F.array_sort(diffs).alias("changed"),
                    F.datediff(F.to_date("snapshot_ts"), F.to_date("prev_ts")).alias("gap_days"))
            .where(F.size("changed") > 0))


def posting_reappearance(snapshots: DataFrame) -> DataFrame:
    """Links that drop out of the daily runs and come back later.

    Runs are numbered in time order; for each link, consecutive sightings
    more than one run apart form a gap. One row per link with at least one
    gap: runs seen, number of gaps, runs missed in gaps and the longest gap.
    The run numbering window holds one row per run; the per-link window one
    row per run of that link.
    """
    pairs = snapshots.where(F.col("link").isNotNull()).select("link", "snapshot_ts").distinct()
    runs = pairs.select("snapshot_ts").distinct()
    numbered = runs.select("snapshot_ts", F.row_number().over(Window.orderBy("snapshot_ts")).alias("run_no"))
    seen = pairs.join(numbered, "snapshot_ts")
    w = Window.partitionBy("link").orderBy("run_no")
    gaps = seen.select("link", (F.col("run_no") - F.lag("run_no").over(w) - 1).alias("missed"))
    return (gaps.groupBy("link").agg(
        F.count(F.lit(1)).alias("runs_seen"),
        F.count_if(F.col("missed") > 0).alias("gaps"),
        F.coalesce(F.sum(F.when(F.col("missed") > 0, F.col("missed"))), F.lit(0)).cast("bigint").alias("missed_runs"),
        F.coalesce(F.max("missed"), F.lit(0)).cast("bigint").alias("longest_gap"))
        .where(F.col("gaps") > 0))


def posting_versions(pool: DataFrame, snapshots: DataFrame, fields=TRACKED_FIELDS) -> DataFrame:
    """``(link, valid_from, valid_to, *fields)``: each state of a posting's listing and the period in which it held.

    A pool row is a sighting at the start of its ``first_seen`` day, unless a
    snapshot has that time. ``valid_to`` is null for the newest state. A
    link has one sighting per run at most, which bounds the window.
    """
    values = F.struct(*fields)
    seen = (pool.select("link", F.col("first_seen").cast("timestamp_ntz").alias("at"), F.lit(0).alias("rank"), values.alias("v"))
            .unionByName(snapshots.select("link", F.col("snapshot_ts").alias("at"), F.lit(1).alias("rank"), values.alias("v")))
            .where(_nonempty(F.col("link")) & F.col("at").isNotNull())
            .groupBy("link", "at").agg(F.max(F.struct("rank", "v"))["v"].alias("v")))
    order = Window.partitionBy("link").orderBy("at")
    starts = (seen.select("*", F.lag("v").over(order).alias("before"))
              .where(F.col("before").isNull() | ~F.col("v").eqNullSafe(F.col("before"))))
    return starts.select("link", F.col("at").alias("valid_from"), F.lead("at").over(order).alias("valid_to"), "v.*")


def as_of(events: DataFrame, versions: DataFrame, key: str, at: str) -> DataFrame:
    """``events`` with the version of their link that held at their time; events before the first version get nulls.

    ``key`` and ``at`` are the columns of ``events`` with the link and the time.
    """
    held = (F.col(key) == F.col("link")) & (F.col(at) >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    return events.join(versions, held, "left")


def pool_as_of(versions: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of every posting known at a point in time."""
    moment = F.lit(at).cast("timestamp_ntz")
    return versions.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
