"""Ingest jobs over the landed search pages under ``root``.

``ingest_search_snapshot`` is the daily landing job: one crawl run's pages
are capped, filtered, normalised and deduplicated into the raw snapshot,
which is landed partitioned by run together with its manifest row. The other
functions expose each step as a query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope import vocab
from jobscope.operators import ingest as ing
from jobscope.session import job_dir
from jobscope.sources import snapshots as snap
from jobscope.sources import tables, versioned


def _contains_any(col: str, words) -> str:
    return "(" + " OR ".join(f"contains({col}, '{w.replace(chr(39), chr(39) * 2)}')" for w in words) + ")"


# Listings of all pages in SQL, with crawl position and flat fields.
LISTINGS_CTE = """
WITH listings AS (
  SELECT page_id, snapshot_ts, search_area, term, term_rank, page,
         generate_subscripts(ergebnisliste, 1) AS position, unnest(ergebnisliste) AS l
  FROM search_pages
), flat AS (
  SELECT page_id, snapshot_ts, search_area, term, term_rank, page, CAST(position AS INTEGER) AS position,
         l.stellenangebotsTitel, l.firma, l.referenznummer, l.externeURL, l.homeofficemoeglich,
         l.chiffrenummer, l.aenderungsdatum, l.veroeffentlichungszeitraum.von AS published_from,
         l.stellenlokationen[1].adresse.plz AS loc_plz, l.stellenlokationen[1].adresse.ort AS loc_ort
  FROM listings
), titled AS (
  SELECT *, COALESCE(NULLIF(stellenangebotsTitel, ''), 'Data Professional') AS title FROM flat
), kept AS (
  SELECT * FROM titled
  WHERE """ + _contains_any("lower(title)", vocab.TITLE_ALLOW) + """
    AND NOT """ + _contains_any("lower(title)", vocab.TITLE_DENY) + """
), normalized AS (
  SELECT page_id, position, snapshot_ts, term_rank, title,
         COALESCE(NULLIF(firma, ''), 'Exciting Company') AS company,
         COALESCE('""" + vocab.DETAIL_URL_PREFIX + """' || NULLIF(referenznummer, ''), NULLIF(externeURL, ''), 'No Link') AS link,
         trim(COALESCE(loc_plz, '') || ' ' || COALESCE(loc_ort, 'Germany')) AS location,
         CASE WHEN homeofficemoeglich THEN 'Fully Remote / Home office possible'
              ELSE 'Not specified / On-site' END AS remote_status,
         COALESCE(NULLIF(chiffrenummer, ''), 'Not specified') AS chiffrenummer,
         COALESCE(NULLIF(aenderungsdatum, ''), 'Not specified') AS modification_date,
         COALESCE(NULLIF(externeURL, ''), 'No external URL') AS external_url,
         COALESCE(NULLIF(published_from, ''), 'Not specified') AS published_at,
         term AS source_term_match, page AS source_page, search_area
  FROM kept
)
"""


def explode_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed listing with its page, run, term and position."""
    return ing.explode_listing_pages(tables.search_pages(spark, root))


EXPLODE_LISTING_PAGES_SQL = LISTINGS_CTE + "SELECT * FROM flat"


def cap_pages_per_term(spark: SparkSession, root: str) -> DataFrame:
    """Pages the crawler reads under its per-term listing cap and empty-page stop."""
    kept = ing.cap_pages_per_term(tables.search_pages(spark, root))
    return kept.select("page_id", "snapshot_ts", "search_area", "term", "page", "n_listings")


CAP_PAGES_PER_TERM_SQL = """
WITH p AS (
  SELECT page_id, snapshot_ts, search_area, term, page, CAST(COALESCE(len(ergebnisliste), 0) AS INTEGER) AS n_listings
  FROM search_pages
), w AS (
  SELECT *, COALESCE(SUM(n_listings) OVER (PARTITION BY snapshot_ts, search_area, term ORDER BY page
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior,
            COALESCE(MAX(CASE WHEN n_listings = 0 THEN 1 ELSE 0 END) OVER (
                PARTITION BY snapshot_ts, search_area, term ORDER BY page
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_empty
  FROM p
)
SELECT page_id, snapshot_ts, search_area, term, page, n_listings FROM w WHERE prior < 2500 AND prior_empty = 0
"""


def filter_relevant_titles(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose title marks a data job, with the defaulted title."""
    kept = ing.filter_relevant_titles(ing.explode_listing_pages(tables.search_pages(spark, root)))
    return kept.select("page_id", "position", "title")


FILTER_RELEVANT_TITLES_SQL = LISTINGS_CTE + "SELECT page_id, position, title FROM kept"


def normalize_listings(spark: SparkSession, root: str) -> DataFrame:
    """Kept listings as flat snapshot fields with portal defaults, link and location."""
    return ing.normalized_listings(tables.search_pages(spark, root)).select(*ing.NORMALIZED_COLUMNS)


NORMALIZE_LISTINGS_SQL = LISTINGS_CTE + "SELECT * EXCLUDE (search_area) FROM normalized"


def dedup_listings(spark: SparkSession, root: str) -> DataFrame:
    """One row per run and link; the listing crawled last wins."""
    return ing.dedup_listings(ing.normalized_listings(tables.search_pages(spark, root)))


DEDUP_LISTINGS_SQL = LISTINGS_CTE + """
SELECT snapshot_ts, link, title, company, location, remote_status, chiffrenummer, modification_date,
       external_url, published_at, source_term_match, source_page
FROM normalized
QUALIFY ROW_NUMBER() OVER (PARTITION BY snapshot_ts, link
                           ORDER BY term_rank DESC, search_area DESC, source_page DESC, position DESC) = 1
"""


def ingest_page_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per page: listings, listings passing the title filter, valid listings without a link."""
    return ing.ingest_page_stats(tables.search_pages(spark, root))


INGEST_PAGE_STATS_SQL = LISTINGS_CTE + """
SELECT p.page_id, p.snapshot_ts, p.search_area, p.term, p.page,
       CAST(COALESCE(len(p.ergebnisliste), 0) AS INTEGER) AS n_listings,
       CAST((SELECT COUNT(*) FROM normalized n WHERE n.page_id = p.page_id) AS INTEGER) AS n_valid,
       CAST((SELECT COUNT(*) FROM normalized n WHERE n.page_id = p.page_id AND n.link = 'No Link') AS INTEGER) AS n_no_link
FROM search_pages p
"""


def cumulative_links_per_term(spark: SparkSession, root: str) -> DataFrame:
    """Distinct links new at each term rank and pooled so far, per run."""
    return ing.cumulative_links_per_term(ing.normalized_listings(tables.search_pages(spark, root)))


CUMULATIVE_LINKS_PER_TERM_SQL = LISTINGS_CTE + """
, firsts AS (SELECT snapshot_ts, link, MIN(term_rank) AS term_rank FROM normalized GROUP BY 1, 2),
ranks AS (SELECT snapshot_ts, term_rank, MIN(source_term_match) AS term FROM normalized GROUP BY 1, 2),
news AS (SELECT snapshot_ts, term_rank, COUNT(*) AS new_links FROM firsts GROUP BY 1, 2)
SELECT r.snapshot_ts, r.term_rank, r.term, COALESCE(n.new_links, 0) AS new_links,
       SUM(COALESCE(n.new_links, 0)) OVER (PARTITION BY r.snapshot_ts ORDER BY r.term_rank) AS total_links
FROM ranks r LEFT JOIN news n USING (snapshot_ts, term_rank)
"""


def term_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Links each pair of search terms both return in a run."""
    return ing.term_overlap(ing.normalized_listings(tables.search_pages(spark, root)))


TERM_OVERLAP_SQL = LISTINGS_CTE + """
, d AS (SELECT DISTINCT snapshot_ts, source_term_match AS term, link FROM normalized WHERE link <> 'No Link')
SELECT a.snapshot_ts, a.term AS term_a, b.term AS term_b, COUNT(*) AS shared_links
FROM d a JOIN d b ON a.snapshot_ts = b.snapshot_ts AND a.link = b.link AND a.term < b.term
GROUP BY 1, 2, 3
"""


def snapshot_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per landed run: source, extraction time and distinct links."""
    return ing.snapshot_manifest(tables.job_snapshots(spark, root))


SNAPSHOT_MANIFEST_SQL = """
SELECT snapshot_ts, 'job portal search' AS source, snapshot_ts AS extracted_at, COUNT(DISTINCT link) AS total_jobs
FROM job_snapshots GROUP BY snapshot_ts
"""


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records of the newest landed run; fails when none has landed."""
    return snap.read_latest_snapshot(tables.job_snapshots(spark, root))


READ_LATEST_SNAPSHOT_SQL = """
SELECT DISTINCT * FROM job_snapshots WHERE snapshot_ts = (SELECT MAX(snapshot_ts) FROM job_snapshots)
"""


def ingest_search_snapshot(pages: DataFrame, snapshots_path: str, manifest_path: str,
                           run: dt.datetime | None = None) -> DataFrame:
    """Land run ``run`` (default: the newest) of the landed pages.

    Returns the landed rows of that run. A rerun replaces the run's earlier
    landing; a run with no listings left ends empty.
    """
    spark = pages.sparkSession
    target = run or pages.agg(F.max("snapshot_ts")).first()[0]
    if target is None:
        raise snap.NoSnapshotError("no search pages have landed")
    rows = ing.snapshot_from_pages(pages.where(F.col("snapshot_ts") == F.lit(target)))
    snap.write_snapshot(rows, snapshots_path, manifest_path, runs=[target])
    if not versioned.exists(spark, snapshots_path):
        return rows.limit(0)
    return snap.read_snapshots(spark, snapshots_path).where(F.col("snapshot_ts") == F.lit(target))


def ingest_search_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the newest run of the pages under ``root`` into the job's shared folder."""
    base = job_dir(spark, "snapshots", root)
    return ingest_search_snapshot(tables.search_pages(spark, root), f"{base}/job_snapshots",
                                  f"{base}/snapshot_manifest")


INGEST_SEARCH_SNAPSHOT_SQL = LISTINGS_CTE.replace(
    "FROM search_pages\n), flat",
    """FROM (
    SELECT * FROM (
      SELECT *, COALESCE(SUM(COALESCE(len(ergebnisliste), 0)) OVER w, 0) AS prior,
                COALESCE(MAX(CASE WHEN COALESCE(len(ergebnisliste), 0) = 0 THEN 1 ELSE 0 END) OVER w, 0) AS prior_empty
      FROM search_pages WHERE snapshot_ts = (SELECT MAX(snapshot_ts) FROM search_pages)
      WINDOW w AS (PARTITION BY snapshot_ts, search_area, term ORDER BY page
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) WHERE prior < 2500 AND prior_empty = 0
  )
), flat""") + """
SELECT snapshot_ts, title, company, link, location, remote_status, chiffrenummer, modification_date,
       external_url, published_at, snapshot_ts AS scraped_at, source_term_match, source_page
FROM normalized
QUALIFY ROW_NUMBER() OVER (PARTITION BY snapshot_ts, link
                           ORDER BY term_rank DESC, search_area DESC, source_page DESC, position DESC) = 1
"""


# Every run of the landed pages, as the streaming ingest lands them.
STREAMING_LISTING_INGEST_SQL = """
SELECT snapshot_ts, link, title, company, location, remote_status, chiffrenummer, modification_date,
       external_url, published_at, scraped_at, source_term_match, source_page
FROM (""" + INGEST_SEARCH_SNAPSHOT_SQL.replace(
    "FROM search_pages WHERE snapshot_ts = (SELECT MAX(snapshot_ts) FROM search_pages)", "FROM search_pages") + ")"
