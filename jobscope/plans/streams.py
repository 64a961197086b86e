"""Streaming jobs over the landed files under ``root``, run to completion.

Each job reads the table's files in ``root`` as a stream, processes every
new file (``availableNow``) into the job's shared folder, and returns the
result over all files so far as a batch DataFrame. The next run goes on where
the last one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.session import job_dir
from jobscope.sources import tables
from jobscope.streaming import gone_alerts, listing_ingest, seen_history

SNAPSHOT_KEY_ORDER = [
    "snapshot_ts", "link", "title", "company", "location", "remote_status", "chiffrenummer",
    "modification_date", "external_url", "published_at", "scraped_at", "source_term_match", "source_page",
]


def streaming_listing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every run's deduplicated snapshot, ingested from the landed pages as a stream."""
    out = job_dir(spark, "stream-ingest", root)
    pages = listing_ingest.read_page_stream(spark, *tables.files_of(spark, root, "search_pages"))
    listing_ingest.start_listing_ingest(pages, out, f"{out}/_checkpoint").awaitTermination()
    return listing_ingest.landed_snapshots(spark, out).select(*SNAPSHOT_KEY_ORDER)


def streaming_seen_history(spark: SparkSession, root: str) -> DataFrame:
    """First and last seen, runs seen and latest title per link, from a record stream."""
    out = job_dir(spark, "stream-seen", root)
    records = seen_history.read_snapshot_stream(spark, *tables.files_of(spark, root, "job_snapshots"))
    seen_history.start_seen_history(records, f"{out}/updates", f"{out}/_checkpoint").awaitTermination()
    return seen_history.read_seen_history(spark, f"{out}/updates")


def posting_gone_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Postings missing from the runs for three days or more, from a record stream; late runs correct earlier alerts."""
    store = gone_alerts.AlertStore(job_dir(spark, "stream-gone", root))
    records = seen_history.read_snapshot_stream(spark, *tables.files_of(spark, root, "job_snapshots"))
    gone_alerts.start_gone_alerts(records, store).awaitTermination()
    return store.alerts(spark).select("link", "title", "company", "last_seen_at", "gone_at", "returned_at")


POSTING_GONE_ALERTS_SQL = """
WITH days AS (SELECT CAST(snapshot_ts AS DATE) AS day, MIN(snapshot_ts) AS first_run FROM job_snapshots GROUP BY 1),
later AS (SELECT a.day, MIN(b.first_run) AS gone_at FROM days a JOIN days b ON b.day >= a.day + 3 GROUP BY 1),
seen AS (SELECT DISTINCT link, title, company, snapshot_ts FROM job_snapshots WHERE link IS NOT NULL),
spans AS (SELECT *, LEAD(snapshot_ts) OVER (PARTITION BY link ORDER BY snapshot_ts) AS returned_at FROM seen)
SELECT link, title, company, snapshot_ts AS last_seen_at, gone_at, returned_at
FROM spans JOIN later ON CAST(snapshot_ts AS DATE) = day
WHERE returned_at IS NULL OR gone_at < returned_at
"""
