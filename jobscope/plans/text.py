"""Page-text queries over the stored pages and the pool under ``root``.

These expose each text-mining step (visible text, frame concatenation,
technology tags, requirement flags, salary, years, experience, the fallback
cascade) and the enrichment of new links as queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators import changes, enrich, pages
from jobscope.operators.history import detect_new_links as _detect_new_links
from jobscope.sources import snapshots as snap
from jobscope.sources import tables


def html_visible_text(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of each stored main page."""
    return pages.main_page_text(tables.page_html(spark, root))


def concat_frame_text(spark: SparkSession, root: str) -> DataFrame:
    """Each url's frames joined as the fallback reader sees them."""
    return pages.concat_frame_text(tables.page_html(spark, root))


def tag_page_technologies(spark: SparkSession, root: str) -> DataFrame:
    """Technology labels of each main page, or the fallback label."""
    return pages.tag_page_technologies(pages.main_page_text(tables.page_html(spark, root)))


def flag_page_requirements(spark: SparkSession, root: str) -> DataFrame:
    """The ten requirement flags of each main page."""
    return pages.flag_page_requirements(pages.main_page_text(tables.page_html(spark, root)))


def extract_page_salary(spark: SparkSession, root: str) -> DataFrame:
    """Salary band text found on each main page."""
    return pages.extract_page_salary(pages.main_page_text(tables.page_html(spark, root)))


def extract_page_years(spark: SparkSession, root: str) -> DataFrame:
    """Largest number of years of experience mentioned on each main page."""
    return pages.extract_page_years(pages.main_page_text(tables.page_html(spark, root)))


def classify_posting_experience(spark: SparkSession, root: str) -> DataFrame:
    """Experience level of each pool posting from its title and main page."""
    return enrich.classify_posting_experience(tables.master_pool(spark, root), tables.page_html(spark, root))


def needs_fallback_postings(spark: SparkSession, root: str) -> DataFrame:
    """Pool postings whose external page should be read, with the reason."""
    return enrich.needs_fallback_postings(tables.master_pool(spark, root), tables.page_html(spark, root))


def resolve_text_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Primary page or external fallback per pool posting, with its technologies."""
    return enrich.resolve_text_cascade(tables.master_pool(spark, root), tables.page_html(spark, root))


def posting_page_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes of technologies, salary and requirements between the fetches of a posting's page."""
    return changes.posting_page_changes(tables.page_html(spark, root), tables.page_refetches(spark, root))


def enrich_new_postings(spark: SparkSession, root: str) -> DataFrame:
    """Pool records for the links of the newest snapshot that the pool lacks."""
    snapshots = tables.job_snapshots(spark, root)
    run = snap.latest_run(snapshots)
    latest = snap.read_latest_snapshot(snapshots, run)
    new = _detect_new_links(latest, tables.master_pool(spark, root))
    return enrich.enrich_new_postings(new, tables.page_html(spark, root), run)
