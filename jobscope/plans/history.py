"""History jobs over the landed snapshots and the stored pool under ``root``.

* ``replay_history`` folds landed runs into a versioned history state.
  Each call applies only runs not applied before (whatever their landing
  order), writes the new state as a new version, and resumes from the newest
  complete version after a stop. Replaying a run twice changes nothing.
* ``merge_snapshot_into_pool`` is the daily enrichment job: refresh known
  postings, enrich new links from their pages, and store a new pool version
  with its metadata row. ``rebuild_pool`` is the reset mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope import schemas
from jobscope.operators import history as h
from jobscope.operators import metrics
from jobscope.operators.enrich import enrich_new_postings
from jobscope.session import job_dir
from jobscope.sources import snapshots as snap
from jobscope.sources import tables, versioned
from jobscope.sources.pool import pool_table, read_master, write_master

RUNS_SCHEMA = "snapshot_ts timestamp_ntz"


def detect_new_links(spark: SparkSession, root: str) -> DataFrame:
    """Links of the newest run that the stored pool has never seen."""
    snapshots = tables.job_snapshots(spark, root)
    latest = snap.read_latest_snapshot(snapshots)
    return h.detect_new_links(latest, tables.master_pool(spark, root)).select(*h.SNAPSHOT_RECORD)


DETECT_NEW_LINKS_SQL = """
SELECT DISTINCT link, title, company, location, remote_status, chiffrenummer, modification_date,
       external_url, published_at
FROM job_snapshots
WHERE snapshot_ts = (SELECT MAX(snapshot_ts) FROM job_snapshots)
  AND link IS NOT NULL AND link <> ''
  AND link NOT IN (SELECT link FROM master_pool WHERE link IS NOT NULL)
"""


def refresh_seen(spark: SparkSession, root: str) -> DataFrame:
    """Pool postings with last-seen date, status and modification date refreshed from the newest run."""
    snapshots = tables.job_snapshots(spark, root)
    run = snap.latest_run(snapshots)
    latest = snap.read_latest_snapshot(snapshots, run)
    refreshed = h.refresh_seen(tables.master_pool(spark, root), latest, run.date())
    return refreshed.select("link", "first_seen", "last_seen", "remote_status", "modification_date")


REFRESH_SEEN_SQL = """
WITH r AS (SELECT MAX(snapshot_ts) AS ts FROM job_snapshots),
s AS (SELECT DISTINCT link, remote_status, modification_date FROM job_snapshots, r WHERE snapshot_ts = r.ts)
SELECT p.link, p.first_seen,
       CASE WHEN s.link IS NOT NULL THEN (SELECT CAST(ts AS DATE) FROM r) ELSE p.last_seen END AS last_seen,
       CASE WHEN s.link IS NOT NULL AND COALESCE(s.remote_status, '') <> '' THEN s.remote_status
            ELSE p.remote_status END AS remote_status,
       CASE WHEN s.link IS NOT NULL AND COALESCE(s.modification_date, '') <> '' THEN s.modification_date
            ELSE p.modification_date END AS modification_date
FROM master_pool p LEFT JOIN s ON s.link = p.link
"""


def pool_update_time(pool: DataFrame) -> dt.datetime | None:
    """When the stored pool was last enriched: its latest ``processed_at``."""
    return pool.agg(F.max("processed_at")).first()[0]


def pool_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Metadata of the stored pool, stamped with its latest processing time."""
    pool = tables.master_pool(spark, root)
    return h.pool_metadata(pool, pool_update_time(pool))


POOL_METADATA_SQL = """
SELECT 'job portal search, enriched' AS source, MAX(processed_at) AS last_updated_at, COUNT(*) AS total_jobs
FROM master_pool
"""


def daily_link_flow(spark: SparkSession, root: str) -> DataFrame:
    """Per run: links new to all earlier history, links seen again and links missing."""
    return h.daily_link_flow(tables.master_pool(spark, root), tables.job_snapshots(spark, root))


DAILY_LINK_FLOW_SQL = """
WITH pairs AS (SELECT DISTINCT link, snapshot_ts FROM job_snapshots WHERE link IS NOT NULL),
runs AS (SELECT DISTINCT snapshot_ts FROM pairs),
known AS (SELECT DISTINCT link FROM master_pool WHERE link IS NOT NULL)
SELECT r.snapshot_ts,
  (SELECT COUNT(*) FROM pairs p WHERE p.snapshot_ts = r.snapshot_ts
     AND p.link NOT IN (SELECT link FROM known)
     AND p.link NOT IN (SELECT link FROM pairs q WHERE q.snapshot_ts < r.snapshot_ts)) AS new_links,
  (SELECT COUNT(*) FROM pairs p WHERE p.snapshot_ts = r.snapshot_ts
     AND (p.link IN (SELECT link FROM known)
          OR p.link IN (SELECT link FROM pairs q WHERE q.snapshot_ts < r.snapshot_ts))) AS returning_links,
  (SELECT COUNT(*) FROM (SELECT link FROM known UNION SELECT link FROM pairs q WHERE q.snapshot_ts < r.snapshot_ts) k
     WHERE k.link NOT IN (SELECT link FROM pairs p WHERE p.snapshot_ts = r.snapshot_ts)) AS missing_links
FROM runs r
"""


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which tracked fields changed between consecutive sightings of each link."""
    return h.snapshot_changes(tables.job_snapshots(spark, root))


SNAPSHOT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT link, snapshot_ts, title, company, location, remote_status, modification_date,
                           published_at FROM job_snapshots),
l AS (
  SELECT *, LAG(snapshot_ts) OVER w AS prev_ts, LAG(title) OVER w AS p_title, LAG(company) OVER w AS p_company,
         LAG(location) OVER w AS p_location, LAG(remote_status) OVER w AS p_remote_status,
         LAG(modification_date) OVER w AS p_modification_date, LAG(published_at) OVER w AS p_published_at
  FROM d WINDOW w AS (PARTITION BY link ORDER BY snapshot_ts)
), c AS (
  SELECT link, prev_ts, snapshot_ts,
         list_sort(list_filter([
           CASE WHEN title IS DISTINCT FROM p_title THEN 'title' END,
           CASE WHEN company IS DISTINCT FROM p_company THEN 'company' END,
           CASE WHEN location IS DISTINCT FROM p_location THEN 'location' END,
           CASE WHEN remote_status IS DISTINCT FROM p_remote_status THEN 'remote_status' END,
           CASE WHEN modification_date IS DISTINCT FROM p_modification_date THEN 'modification_date' END,
           CASE WHEN published_at IS DISTINCT FROM p_published_at THEN 'published_at' END], lambda x: x IS NOT NULL)) AS changed,
         CAST(date_diff('day', CAST(prev_ts AS DATE), CAST(snapshot_ts AS DATE)) AS INTEGER) AS gap_days
  FROM l WHERE prev_ts IS NOT NULL
)
SELECT * FROM c WHERE len(changed) > 0
"""


def _complete_versions(spark: SparkSession, state_root: str) -> list[int]:
    states = set(versioned.versions(spark, f"{state_root}/state"))
    return sorted(states & set(versioned.versions(spark, f"{state_root}/runs")))


def _write_state_version(state: DataFrame, runs: DataFrame, state_root: str) -> None:
    spark = state.sparkSession
    taken = versioned.versions(spark, f"{state_root}/state", complete_only=False) + \
        versioned.versions(spark, f"{state_root}/runs", complete_only=False)
    number = (max(taken) + 1) if taken else 1
    state.write.mode("errorifexists").parquet(versioned.version_path(f"{state_root}/state", number))
    # The applied-run list is written last: it marks the version complete.
    runs.coalesce(1).write.mode("errorifexists").parquet(versioned.version_path(f"{state_root}/runs", number))


def replay_history(snapshots: DataFrame, pool: DataFrame, state_root: str,
                   runs_per_version: int | None = None) -> DataFrame:
    """Fold every landed run not yet applied into the history under ``state_root``.

    Runs are applied in ascending ``snapshot_ts`` whatever their landing
    order, ``runs_per_version`` at a time (default: all pending runs in one
    step); each step is stored as a new version. Returns the history view of
    the newest version.
    """
    spark = snapshots.sparkSession
    done = _complete_versions(spark, state_root)
    if done:
        state = spark.read.schema(h.STATE_SCHEMA).parquet(versioned.version_path(f"{state_root}/state", done[-1]))
        applied_df = spark.read.schema(RUNS_SCHEMA).parquet(versioned.version_path(f"{state_root}/runs", done[-1]))
    else:
        state = h.initial_state(pool)
        applied_df = spark.createDataFrame([], RUNS_SCHEMA)
    # One value per landed run: the run list is small metadata, not posting rows.
    applied = {r[0] for r in applied_df.collect()}
    landed = sorted(r[0] for r in snapshots.select("snapshot_ts").distinct().collect())
    pending = [r for r in landed if r not in applied]
    step = runs_per_version or max(len(pending), 1)
    for start in range(0, len(pending), step):
        chunk = pending[start:start + step]
        summary = h.summarize_runs(snapshots.where(F.col("snapshot_ts").isin(chunk)))
        applied |= set(chunk)
        runs = spark.createDataFrame([(r,) for r in sorted(applied)], RUNS_SCHEMA)
        _write_state_version(h.merge_runs(state, summary), runs, state_root)
        number = _complete_versions(spark, state_root)[-1]
        state = spark.read.schema(h.STATE_SCHEMA).parquet(versioned.version_path(f"{state_root}/state", number))
    return h.history_view(state)


def history_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay all landed runs under ``root`` onto its stored pool, storing a
    version per month of runs (30) so a stop loses at most that much work."""
    return replay_history(tables.job_snapshots(spark, root), tables.master_pool(spark, root),
                          job_dir(spark, "history", root), runs_per_version=30)


HISTORY_REPLAY_SQL = """
WITH d AS (SELECT DISTINCT link, snapshot_ts, remote_status, modification_date FROM job_snapshots
           WHERE link IS NOT NULL),
s AS (
  SELECT link, MIN(snapshot_ts) AS first_ts, MAX(snapshot_ts) AS last_ts, COUNT(DISTINCT snapshot_ts) AS runs,
         arg_max(remote_status, snapshot_ts) FILTER (WHERE COALESCE(remote_status, '') <> '') AS rs,
         arg_max(modification_date, snapshot_ts) FILTER (WHERE COALESCE(modification_date, '') <> '') AS md
  FROM d GROUP BY link
)
SELECT COALESCE(p.link, s.link) AS link,
       COALESCE(p.first_seen, CAST(s.first_ts AS DATE)) AS first_seen,
       COALESCE(CAST(s.last_ts AS DATE), p.last_seen) AS last_seen,
       COALESCE(s.rs, p.remote_status) AS remote_status,
       COALESCE(s.md, p.modification_date) AS modification_date,
       COALESCE(s.runs, 0) AS times_seen
FROM master_pool p FULL OUTER JOIN s ON p.link = s.link
"""


def merge_snapshot_into_pool(pool: DataFrame, snapshot: DataFrame, pages: DataFrame,
                             run: dt.datetime, pool_path: str) -> DataFrame:
    """Refresh known postings, enrich new links, and store a new pool version.

    The metadata row of the new version is written beside it. Postings are
    never deleted and never enriched twice. Returns the stored pool.
    """
    refreshed = h.refresh_seen(pool, snapshot, run.date())
    new = enrich_new_postings(h.detect_new_links(snapshot, pool), pages, run, bulk=True)
    # The stored pool stays in its buckets; only the new postings are dealt out.
    buckets = pool_table(pool.sparkSession, f"{pool_path}/pool").buckets
    merged = refreshed.select(*schemas.MASTER_POOL.fieldNames()).unionByName(
        new.select(*schemas.MASTER_POOL.fieldNames()).repartition(buckets, "link"))
    return store_pool(merged, run, pool_path, dealt=True)


def store_pool(pool: DataFrame, as_of: dt.datetime, pool_path: str, dealt: bool = False) -> DataFrame:
    """Write ``pool`` as the next version under ``pool_path``, with its metadata row; returns it as stored."""
    spark = pool.sparkSession
    stored = write_master(pool, f"{pool_path}/pool", dealt)
    number = pool_table(spark, f"{pool_path}/pool").versions(spark)[-1]
    h.pool_metadata(stored, as_of).coalesce(1).write.mode("overwrite").parquet(
        versioned.version_path(f"{pool_path}/metadata", number))
    return stored


def current_pool(spark: SparkSession, pool_path: str, seed: DataFrame | None = None) -> DataFrame:
    """The newest complete pool version; at first ``seed``, which is stored as the first version, or an empty pool."""
    if seed is not None and not pool_table(spark, f"{pool_path}/pool").versions(spark):
        return write_master(seed, f"{pool_path}/pool")
    return read_master(spark, f"{pool_path}/pool")


def enrich_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """The daily enrichment of the newest landed run under ``root`` onto its pool."""
    snapshots = tables.job_snapshots(spark, root)
    run = snap.latest_run(snapshots)
    pool_path = job_dir(spark, "pool", root)
    pool = current_pool(spark, pool_path, seed=tables.master_pool(spark, root))
    return merge_snapshot_into_pool(pool, snap.read_latest_snapshot(snapshots, run),
                                    tables.page_html(spark, root), run, pool_path)


def rebuild_pool(snapshot: DataFrame, pages: DataFrame, run: dt.datetime, pool_path: str) -> DataFrame:
    """Reset mode: discard history and enrich the whole snapshot into a fresh pool."""
    empty = snapshot.sparkSession.createDataFrame([], schemas.MASTER_POOL)
    return merge_snapshot_into_pool(empty, snapshot, pages, run, pool_path)


def rebuild_master_reset(spark: SparkSession, root: str) -> DataFrame:
    """Reset mode: a fresh pool enriched from the newest run alone."""
    snapshots = tables.job_snapshots(spark, root)
    run = snap.latest_run(snapshots)
    return rebuild_pool(snap.read_latest_snapshot(snapshots, run), tables.page_html(spark, root), run,
                        job_dir(spark, "pool-reset", root))


def approx_distinct_links_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct links and companies per landed run (HyperLogLog++)."""
    return metrics.approx_distinct_links_per_day(tables.job_snapshots(spark, root))


STREAMING_SEEN_HISTORY_SQL = """
SELECT link, MIN(CAST(snapshot_ts AS DATE)) AS first_seen, MAX(CAST(snapshot_ts AS DATE)) AS last_seen,
       COUNT(DISTINCT snapshot_ts) AS runs_seen, arg_max(title, snapshot_ts) AS last_title
FROM job_snapshots WHERE link IS NOT NULL GROUP BY link
"""


def posting_reappearance(spark: SparkSession, root: str) -> DataFrame:
    """Links that drop out of the daily runs and come back, with their gaps."""
    return h.posting_reappearance(tables.job_snapshots(spark, root))


POSTING_REAPPEARANCE_SQL = """
WITH pairs AS (SELECT DISTINCT link, snapshot_ts FROM job_snapshots WHERE link IS NOT NULL),
runs AS (SELECT snapshot_ts, ROW_NUMBER() OVER (ORDER BY snapshot_ts) AS run_no FROM (SELECT DISTINCT snapshot_ts FROM pairs)),
g AS (SELECT link, run_no - LAG(run_no) OVER (PARTITION BY link ORDER BY run_no) - 1 AS missed
      FROM pairs JOIN runs USING (snapshot_ts))
SELECT link, COUNT(*) AS runs_seen, COUNT(*) FILTER (WHERE missed > 0) AS gaps,
       COALESCE(SUM(missed) FILTER (WHERE missed > 0), 0) AS missed_runs, COALESCE(MAX(missed), 0) AS longest_gap
FROM g GROUP BY link HAVING COUNT(*) FILTER (WHERE missed > 0) > 0
"""


def posting_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each posting's listing, with the period in which it held."""
    return h.posting_versions(tables.master_pool(spark, root), tables.job_snapshots(spark, root))


POSTING_VERSIONS_SQL = """
WITH pool AS (SELECT link, CAST(first_seen AS TIMESTAMP) AS seen_at, title, company, location, remote_status,
                     modification_date, published_at FROM master_pool),
snaps AS (SELECT DISTINCT link, snapshot_ts AS seen_at, title, company, location, remote_status, modification_date, published_at
          FROM job_snapshots),
seen AS (
  SELECT * FROM snaps WHERE link <> ''
  UNION ALL
  SELECT p.* FROM pool p WHERE p.link <> '' AND p.seen_at IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM snaps s WHERE s.link = p.link AND s.seen_at = p.seen_at)
),
marked AS (
  SELECT *, ROW_NUMBER() OVER w AS n,
         title IS DISTINCT FROM LAG(title) OVER w OR company IS DISTINCT FROM LAG(company) OVER w
         OR location IS DISTINCT FROM LAG(location) OVER w OR remote_status IS DISTINCT FROM LAG(remote_status) OVER w
         OR modification_date IS DISTINCT FROM LAG(modification_date) OVER w
         OR published_at IS DISTINCT FROM LAG(published_at) OVER w AS changed
  FROM seen WINDOW w AS (PARTITION BY link ORDER BY seen_at)
)
SELECT link, seen_at AS valid_from, LEAD(seen_at) OVER (PARTITION BY link ORDER BY seen_at) AS valid_to,
       title, company, location, remote_status, modification_date, published_at
FROM marked WHERE n = 1 OR changed
"""


def listing_at_fetch(spark: SparkSession, root: str) -> DataFrame:
    """What a posting's listing said when its page was fetched again, to tell page changes from listing changes."""
    fetches = tables.page_refetches(spark, root).select("url", "fetched_at", "status").distinct()
    return h.as_of(fetches, posting_versions(spark, root), "url", "fetched_at").select(
        "url", "fetched_at", "status", "valid_from", "title", "company", "modification_date")


LISTING_AT_FETCH_SQL = f"""
WITH versions AS ({POSTING_VERSIONS_SQL})
SELECT f.url, f.fetched_at, f.status, v.valid_from, v.title, v.company, v.modification_date
FROM (SELECT DISTINCT url, fetched_at, status FROM page_refetches) f
LEFT JOIN versions v ON v.link = f.url AND f.fetched_at >= v.valid_from AND (v.valid_to IS NULL OR f.fetched_at < v.valid_to)
"""
